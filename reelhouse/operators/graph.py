"""Connected components and centrality for graphs given as edge lists or group memberships.

Members of the same group are all *partners* (neighbors) of each other. These pairs are never materialized for
large groups, so the cost scales with the number of memberships, regardless of the largest group's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join, union_all
from reelhouse.operators.ranking import add_running_totals
from reelhouse.storage import checkpoint


def _make_edge_contractor(
    chunk_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that maps each node to its component's root within each chunk of edges.

    The root is the node with the lowest hashed id; raw ids would shorten a sorted chain by only one
    node per iteration. The functions are nested so that they are serialized with the task.
    """

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        hashed_ids = endpoints * np.int64(-0x61C8864680B583EB)
        priority, first_index, inverse = np.unique(
            hashed_ids, return_index=True, return_inverse=True
        )
        root = np.arange(len(priority))
        left, right = np.split(inverse, 2)
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            unmerged = root[left] != root[right]
            left = root[left[unmerged]]
            right = root[right[unmerged]]
        nodes = endpoints[first_index]
        return pa.record_batch(
            {"node": nodes, "priority": priority[root], "root": nodes[root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return contract_partition


def _find_component_roots(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Map each ``node`` to a ``root`` that uniquely identifies its connected component.

    Each task contracts its own partition of the edges. A node seen by several tasks links their roots, and
    those links form the next, smaller graph. Edges are range-partitioned so that a high-degree node can span
    multiple tasks, and sorted so that task retries are deterministic.
    """
    levels = []
    while True:
        partitioned = edges.repartitionByRange("src", "dst").sortWithinPartitions(
            "src", "dst"
        )
        local_roots = partitioned.mapInArrow(
            _make_edge_contractor(chunk_size),
            "node bigint, priority bigint, root bigint",
        )
        roots = F.sort_array(F.collect_set(F.struct("priority", "root")))["root"]
        level = checkpoint(local_roots.groupBy("node").agg(roots.alias("roots")))
        levels.append(level.selectExpr("node", "roots[0] AS root"))
        boundary_nodes = level.filter("size(roots) > 1")
        if boundary_nodes.isEmpty():
            break
        edges = boundary_nodes.selectExpr(
            "explode(slice(roots, 2, size(roots))) AS src", "roots[0] AS dst"
        )

    resolved = levels.pop()
    for level in reversed(levels):
        joined = lookup_join(level, resolved.toDF("root", "final"), ["root"], "left")
        resolved = checkpoint(
            joined.select("node", F.coalesce("final", "root").alias("root"))
        )
    return resolved


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_size: int = 2_000_000
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the lowest node id in it) and ``component_size``.

    ``edges`` has ``src`` and ``dst`` columns. Each task holds about ``chunk_size`` edges in memory at a time.
    The number of iterations is logarithmic in the graph's size and does not grow with its diameter.
    """
    roots = _find_component_roots(
        edges.select("src", "dst").filter("src <> dst"), chunk_size
    )
    labeled = nodes.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )
    components = labeled.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labeled, components, ["root"]).drop("root")


def spanning_edges(memberships: DataFrame) -> DataFrame:
    """Return an edge from each ``member`` to the lowest member of its ``group``, which connects all partners."""
    bounds = memberships.groupBy("group").agg(
        F.min("member").alias("dst"), F.max("member").alias("highest")
    )
    group_roots = bounds.filter("dst < highest").drop("highest")
    return lookup_join(memberships, group_roots, ["group"]).select(
        F.col("member").alias("src"), "dst"
    )


def with_group_sizes(memberships: DataFrame) -> DataFrame:
    """Add ``group_size`` to already distinct memberships, keeping only groups with at least two members."""
    sizes = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(memberships, sizes, ["group"])


def _build_adjacency_bitmaps(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``member``'s ``class``, ``bucket`` and ``bit``, and each class's ``reach`` bitmap per bucket.

    Members with the same set of groups, identified by a 128-bit hash, form a class and share one adjacency bitmap: the
    union of those groups' bitmaps. Members get dense indices ordered by first group, so a group spans few buckets.
    """
    digest = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in range(2)]
    )
    members = memberships.groupBy("member").agg(
        F.min("group").alias("first"), digest.alias("class"), F.expr("1 AS n")
    )
    members = checkpoint(
        add_running_totals(members, [], ["first", "member"], ["n"]).selectExpr(
            "member",
            "class",
            "bitmap_bucket_number(n_through) AS bucket",
            "bitmap_bit_position(n_through) AS bit",
        )
    )
    indexed = lookup_join(memberships, members, ["member"])
    group_bitmaps = indexed.groupBy("group", "bucket").agg(
        F.bitmap_construct_agg("bit").alias("roster")
    )
    class_bitmaps = lookup_join(
        indexed.select("class", "group").distinct(), group_bitmaps, ["group"]
    )
    return members, checkpoint(
        class_bitmaps.groupBy("class", "bucket").agg(
            F.bitmap_or_agg("roster").alias("reach")
        )
    )


def partner_counts(
    memberships: DataFrame, small_group_threshold: int = 64
) -> DataFrame:
    """Count each member's distinct ``partners`` exactly, given the output of :func:`with_group_sizes`.

    Pairs are enumerated only for groups of at most ``small_group_threshold`` members. Partners in larger groups are
    counted with bitmaps, which are also used to avoid double-counting the enumerated pairs.
    """
    is_small = F.col("group_size") <= small_group_threshold
    groups = (
        memberships.filter(is_small)
        .groupBy("group")
        .agg(F.collect_list("member").alias("roster"))
    )
    pairs = groups.selectExpr("explode(roster) AS member", "roster").selectExpr(
        "member", "explode(roster) AS partner"
    )
    edges = pairs.filter("member <> partner").distinct()
    if memberships.filter(~is_small).isEmpty():
        return edges.groupBy("member").agg(F.count("*").alias("partners"))

    members, adjacency = _build_adjacency_bitmaps(memberships.filter(~is_small))
    class_degrees = adjacency.groupBy("class").agg(
        F.expr("sum(bitmap_count(reach)) - 1 AS partners")
    )
    positions = members.selectExpr("member AS partner", "bucket", "bit")
    probes = lookup_join(
        lookup_join(edges, members.select("member", "class"), ["member"]),
        positions,
        ["partner"],
    )
    byte_expr = "int(conv(hex(substr(reach, int(bit DIV 8) + 1, 1)), 16, 10))"
    double_counted = lookup_join(probes, adjacency, ["class", "bucket"]).filter(
        f"getbit({byte_expr}, int(bit % 8)) = 1"
    )
    return (
        union_all(
            [
                lookup_join(members, class_degrees, ["class"]).select(
                    "member", "partners"
                ),
                edges.selectExpr("member", "1L AS partners"),
                double_counted.selectExpr("member", "-1L AS partners"),
            ]
        )
        .groupBy("member")
        .agg(F.sum("partners").alias("partners"))
    )


class PartnerAggregator:
    """Repeatedly sums values over each member's partners without reshuffling the memberships.

    Inside a ``with`` block the memberships are cached twice, partitioned by member and by group. Skewed members and
    groups are salted into buckets of about ``rows_per_salt`` rows, and the value is replicated for each salt.
    """

    def __init__(
        self, memberships: DataFrame, members: DataFrame, rows_per_salt: int = 100_000
    ):
        """``memberships`` comes from :func:`with_group_sizes`; ``members`` has each member's number of ``groups``."""
        self._piece_size = rows_per_salt
        with_group_counts = lookup_join(
            memberships, members.select("member", "groups"), ["member"]
        )
        self._by_member = self._partitioned(with_group_counts, "member", "groups")
        self._by_group = self._partitioned(memberships, "group", "group_size")

    def __enter__(self) -> PartnerAggregator:
        for df in (self._by_member, self._by_group):
            # Spark only uses a cached table's partitioning once the cache is materialized.
            df.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in (self._by_member, self._by_group):
            df.unpersist()

    def _partitioned(
        self, memberships: DataFrame, key: str, size_col: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64(member, group), {size_col} DIV {self._piece_size} + 1) AS piece"
        num_partitions = int(
            memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted = memberships.selectExpr("member", "group", salt_expr)
        return salted.repartition(num_partitions, key, "piece").sortWithinPartitions(
            key, "piece"
        )

    def _sent(
        self, df: DataFrame, salted: DataFrame, key: str, size_col: str
    ) -> DataFrame:
        replicated = df.selectExpr(
            key,
            "value",
            f"explode(sequence(0L, {size_col} DIV {self._piece_size})) AS piece",
        )
        return salted.join(replicated, [key, "piece"])

    def added_to(self, members: DataFrame, value_col: str) -> DataFrame:
        """Add ``partner_sum``: the sum of ``value_col`` over a member's partners, counted once per shared group.

        Each group contributes its total minus the member's own value, which avoids enumerating pairs.
        """
        messages = self._sent(
            members.withColumn("value", F.col(value_col)),
            self._by_member,
            "member",
            "groups",
        )
        group_totals = messages.groupBy("group").agg(
            F.sum("value").alias("value"), F.count("*").alias("group_size")
        )
        sums = (
            self._sent(group_totals, self._by_group, "group", "group_size")
            .groupBy("member")
            .agg(F.sum("value").alias("sum"))
        )
        return members.join(sums, "member").selectExpr(
            *members.columns, f"sum - groups * {value_col} AS partner_sum"
        )


def weighted_pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute weighted PageRank, normalized to mean 1, from the output of :func:`with_group_sizes`.

    Returns ``member``, ``weight`` (weighted degree) and ``influence`` (PageRank score). An edge's weight is the
    number of groups its two members share. With ``x = influence / weight``, every member satisfies

        weight * x - damping * (sum of x over its partners) = 1 - damping.

    The system is symmetric, so the conjugate gradient method converges much faster than power iteration.
    This uses the Chronopoulos-Gear variant, with one checkpoint per iteration. ``residual`` is the error in a
    member's equation, ``correction`` is the preconditioned residual (``residual / weight``), and ``direction`` is
    the search direction. The ``_effect`` columns are the matrix-vector products: the left-hand side evaluated
    with that vector in place of ``x``.

    Iteration stops once the residuals guarantee that every value is within ``tolerance`` of the solution.
    """
    members = memberships.groupBy("member").agg(
        F.expr("sum(group_size - 1) AS weight"), F.count("*").alias("groups")
    )
    zeros = dict.fromkeys(["x", "direction", "direction_effect"], F.lit(0.0))
    state = checkpoint(members.withColumns({**zeros, "residual": F.lit(1 - damping)}))
    with PartnerAggregator(memberships, state) as aggregator:
        return _solve_pagerank(state, aggregator, damping, tolerance)


def _solve_pagerank(
    state: DataFrame, aggregator: PartnerAggregator, damping: float, tolerance: float
) -> DataFrame:
    reset_prob = 1 - damping
    alpha = 1.0
    prev_norm = float("inf")
    while True:
        state = state.withColumn("correction", F.col("residual") / F.col("weight"))
        state = aggregator.added_to(state, "correction")
        state = state.withColumn(
            "correction_effect", F.col("residual") - damping * F.col("partner_sum")
        )
        observation = Observation()
        state = checkpoint(
            state.drop("partner_sum").observe(
                observation,
                F.expr("sum(residual * correction) AS norm"),
                F.expr("sum(correction_effect * correction) AS curvature"),
                F.max(
                    (F.abs("residual") - reset_prob * tolerance / 2) / F.col("weight")
                ).alias("excess"),
                F.min("x").alias("lowest"),
            )
        )
        norm, curvature, excess, min_x = map(
            observation.get.get, ("norm", "curvature", "excess", "lowest")
        )
        # Residuals up to reset_prob * e cause a relative error of at most e, and a further e per unit of
        # weight changes any x by at most e / reset_prob. Each term gets half of the tolerance.
        if not norm or excess <= reset_prob * max(min_x, 0) * tolerance / 2:
            return state.selectExpr("member", "weight", "x * weight AS influence")

        beta = norm / prev_norm
        alpha = norm / (curvature - beta * norm / alpha)
        prev_norm = norm
        state = state.withColumns(
            {
                "direction": F.col("correction") + beta * F.col("direction"),
                "direction_effect": F.col("correction_effect")
                + beta * F.col("direction_effect"),
            }
        ).withColumns(
            {
                "x": F.col("x") + alpha * F.col("direction"),
                "residual": F.col("residual") - alpha * F.col("direction_effect"),
            }
        )
