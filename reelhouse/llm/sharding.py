"""Best-fit decreasing bin packing of documents into shards, without splitting document groups.

Spark computes each group's size and counts the groups by size. Only that histogram is collected and packed. The
groups are numbered within each size across the cluster and joined to their shard by that number. Sizes are integers,
so there are at most ``sqrt(2 * total)`` distinct sizes, each with only a few distinct row counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import quoted
from reelhouse.llm.best_fit import (
    ItemGroup,
    Placement,
    best_fit_decreasing,
    balanced_capacity,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ranking import add_running_totals
from reelhouse.storage import stage

# Number of equal-sized groups per range join bin. A row is joined only to the placements that overlap its bin.
_RANGE_JOIN_BIN_SIZE = 64


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte. Null text has size 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _join_placements(items: DataFrame, placements: DataFrame) -> DataFrame:
    """Range-join each ``item`` to its placement, using bins to avoid a cross product per (``size``, ``slots``)."""
    overlapping_bins = f"sequence(first_item DIV {_RANGE_JOIN_BIN_SIZE}, (first_item + bins * per_bin - 1) DIV {_RANGE_JOIN_BIN_SIZE})"
    binned_placements = stage(
        placements.selectExpr("*", f"explode({overlapping_bins}) AS stretch"), "runs"
    )
    binned_items = items.selectExpr("*", f"item DIV {_RANGE_JOIN_BIN_SIZE} AS stretch")
    candidates = lookup_join(
        binned_items, binned_placements, ["size", "slots", "stretch"]
    )
    return candidates.filter(
        "item >= first_item AND item < first_item + bins * per_bin"
    )


def _assign_first_slots(
    members: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Assign a ``shard`` and starting ``slot`` to each ``member``, given its row count ``n`` and total ``bytes``."""
    members = members.withColumn("group", F.col("member.group"))
    groups = stage(
        members.groupBy("group").agg(
            F.sum("bytes").alias("size"), F.sum("n").alias("slots")
        ),
        "groups",
    )
    histogram = groups.groupBy("size", "slots").count().toArrow()
    item_groups = [ItemGroup(*row) for row in zip(*histogram.to_pydict().values())]
    limits = (balanced_capacity(item_groups, shards), shards) if shards else (capacity,)
    plan = list(best_fit_decreasing(item_groups, *limits))
    placements = members.sparkSession.createDataFrame(
        pa.table(
            {
                name: pa.array(
                    [getattr(placement, name) for placement in plan], pa.int64()
                )
                for name in Placement._fields
            }
        )
    )

    numbered = add_running_totals(
        lookup_join(members, groups, ["group"]).drop("group"),
        ["size", "slots"],
        ["member"],
        ["n"],
    )
    # Groups with the same (size, slots) have equal row counts, so the row offset determines the group index.
    return (
        _join_placements(
            numbered.selectExpr("*", "(n_through - n) DIV slots AS item"), placements
        )
        .selectExpr(
            "*",
            "n_through - n - first_item * slots AS in_run",
            "per_bin * slots AS per_shard",
        )
        .selectExpr(
            "member",
            "int(first_bin + in_run DIV per_shard) AS shard",
            "first_slot + in_run % per_shard AS slot",
        )
    )


def _assign_slots(keyed_docs: DataFrame, first_slots: DataFrame) -> DataFrame:
    """Assign consecutive slots to the rows of each ``member`` in ``tie`` order, within the task that joins them."""
    slot_offset = F.row_number().over(Window.partitionBy("member").orderBy("tie")) - 1
    return keyed_docs.join(first_slots, "member").select(
        "doc", "shard", (F.col("slot") + slot_offset).alias("slot")
    )


def _assign_slots_distributed(
    keyed_docs: DataFrame, first_slots: DataFrame
) -> DataFrame:
    """Like :func:`_assign_slots`, but across many tasks. Rows are staged with unique ids to distinguish duplicates."""
    staged = stage(
        keyed_docs.withColumn("row", F.monotonically_increasing_id()), "repeats"
    )
    numbered = add_running_totals(
        staged.selectExpr("member", "tie", "row", "1 AS n"),
        ["member"],
        ["tie", "row"],
        ["n"],
    )
    slots = lookup_join(numbered, first_slots, ["member"]).selectExpr(
        "row", "shard", "slot + n_through - 1 AS slot"
    )
    return staged.join(slots, "row").select("doc", "shard", "slot")


def with_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    size: Column | None = None,
    repeats_per_task: int = 4096,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both numbered consecutively from 0.

    Pass either ``capacity``, to use as few shards as best-fit decreasing can, or ``shards``, to derive the capacity
    from an even split; any groups that then do not fit go to the least-loaded shard. Rows with the same ``group``
    (the text by default) are stored together in one shard. Nulls form one group, and a group that exceeds the
    capacity gets its own shard. ``size`` defaults to :func:`stored_size`; null or negative sizes are treated as 0.
    Every row gets a unique slot, including duplicates and rows with a null id. The result is deterministic.

    A group's rows are distributed across tasks by id. If more than ``repeats_per_task`` of them share an id
    (including null), those rows are also split across tasks to avoid skew. This does not affect the result.
    """
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    group = F.col("text") if group is None else group.cast("string")
    size = (
        stored_size("text")
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    member_key = F.struct(F.unhex(F.sha2(group, 256)).alias("group"), "doc_id").alias(
        "member"
    )
    members = stage(
        docs.groupBy(member_key).agg(
            F.count("*").alias("n"), F.sum(size).alias("bytes")
        ),
        "members",
    )
    first_slots = _assign_first_slots(members, capacity, shards)

    metadata_json = F.to_json(
        F.struct(*[quoted(column) for column in docs.columns if column != "text"])
    )
    doc_struct = F.struct(*map(quoted, docs.drop("shard", "slot").columns))
    keyed_docs = docs.select(
        member_key,
        F.xxhash64("text", metadata_json).alias("tie"),
        doc_struct.alias("doc"),
    )
    skewed_keys = members.filter(F.col("n") > repeats_per_task).select("member")
    if skewed_keys.isEmpty():
        return _assign_slots(keyed_docs, first_slots).select("doc.*", "shard", "slot")
    skewed_keys, first_slots = stage(skewed_keys, "crowded"), stage(
        first_slots, "placed"
    )
    regular_docs, skewed_docs = (
        lookup_join(keyed_docs, skewed_keys, ["member"], how)
        for how in ("left_anti", "left_semi")
    )
    return (
        _assign_slots(regular_docs, first_slots)
        .union(_assign_slots_distributed(skewed_docs, first_slots))
        .select("doc.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write :func:`with_shards` output to a new ``folder`` as Parquet, partitioned by shard with files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
