"""Tests for best-fit-decreasing sharding, checked against a reference that packs one item at a time."""

import re
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.llm.best_fit import ItemGroup, best_fit_decreasing, balanced_capacity
from reelhouse.llm.sharding import with_shards, write_shards
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


def reference_bin_packing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def group_items_by_size(sizes):
    return [ItemGroup(size, 1, count) for size, count in Counter(sizes).items()]


@settings(max_examples=300)
@given(st.lists(st.integers(0, 25), max_size=80), st.integers(1, 40))
def test_bulk_packing_matches_reference(sizes, capacity):
    bins = defaultdict(list)
    for placement in best_fit_decreasing(group_items_by_size(sizes), capacity):
        for bin_index in range(
            placement.first_bin, placement.first_bin + placement.bins
        ):
            assert len(bins[bin_index]) == placement.first_slot
            bins[bin_index] += [placement.size] * placement.per_bin
    assert [bins[bin_index] for bin_index in range(len(bins))] == reference_bin_packing(
        sizes, capacity
    )


@settings(max_examples=300)
@example([7] * 100, 8)
@given(st.lists(st.integers(0, 60), max_size=50), st.integers(1, 9))
def test_bin_loads_differ_by_at_most_largest_item(sizes, num_bins):
    item_groups = group_items_by_size(sizes)
    loads = [0] * num_bins
    for placement in best_fit_decreasing(
        item_groups, balanced_capacity(item_groups, num_bins), num_bins
    ):
        for bin_index in range(
            placement.first_bin, placement.first_bin + placement.bins
        ):
            loads[bin_index] += placement.size * placement.per_bin
    assert sum(loads) == sum(sizes)
    assert max(loads) - min(loads) <= max(sizes, default=0)


def test_packs_billion_items_in_few_placements():
    placements = list(
        best_fit_decreasing(
            [ItemGroup(size, 1, 10**6) for size in range(1, 1001)], 100_000
        )
    )
    assert (
        len(placements) < 10_000
        and sum(placement.per_bin * placement.bins for placement in placements) == 10**9
    )


def group_sizes(sharded_rows):
    """Return each shard's group sizes in slot order, asserting that slots are contiguous and no group spans shards."""
    shards = defaultdict(list)
    for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.text)
    assert sum(len(set(texts)) for texts in shards.values()) == len(
        {row.text for row in sharded_rows}
    )
    return [
        [
            count * (len((text or "").encode()) + 1)
            for text, count in Counter(shards[shard_id]).items()
        ]
        for shard_id in range(len(shards))
    ]


def test_fixed_capacity_shards_match_reference(spark, like_a_cluster):
    texts = [
        generate_text(i % 150, i % 150 // 10) for i in range(200)
    ] + EDGE_CASE_TEXTS
    edge_case_rows = [
        (1, texts[1], "s"),
        (None, texts[20], "s"),
        (None, None, None),
        (None, None, None),
    ]
    docs_df = create_documents_df(
        spark,
        [*((doc_id, text, "s") for doc_id, text in enumerate(texts)), *edge_case_rows],
        "size string",
    )
    sharded_df = with_shards(docs_df.withColumn("slot", F.lit("old")), capacity=300)
    sharded_rows = sharded_df.collect()
    sizes = group_sizes(sharded_rows)
    assert sizes == reference_bin_packing(
        [size for shard in sizes for size in shard], 300
    )
    assert rows(sharded_df, *docs_df.columns) == rows(docs_df)
    assert rows(with_shards(docs_df.repartition(4), capacity=300)) == rows(sharded_df)


def test_equal_sized_groups_fill_remaining_capacity_across_shards(spark):
    texts = ["x" * size for size in range(210, 400, 3)] + [
        f"{i:03}" for i in range(900)
    ] * 2
    sizes = group_sizes(
        with_shards(
            create_documents_df(spark, enumerate(texts)), capacity=400
        ).collect()
    )
    assert sizes == reference_bin_packing([*range(211, 401, 3), *[8] * 900], 400)


def test_oversized_group_leaves_other_shards_balanced(spark, tmp_path):
    texts = [generate_text(i, 1 + i % 40) for i in range(400)] + [
        generate_text("copied", 20)
    ] * 200
    write_shards(
        with_shards(create_documents_df(spark, enumerate(texts)), shards=8),
        str(tmp_path / "shards"),
    )
    oversized_shard, *other_shards = group_sizes(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    )
    assert len(oversized_shard) == 1 and len(other_shards) == 7
    assert max(map(sum, other_shards)) - min(map(sum, other_shards)) < 40


@pytest.mark.parametrize("doc_id, text", [(7, "again"), (None, "again"), (None, None)])
def test_distributes_heavily_duplicated_row_across_tasks(
    spark, like_a_cluster, doc_id, text
):
    other_rows = [(i % 190, generate_text(i % 190, 3), -1) for i in range(200)]
    docs_df = create_documents_df(
        spark, [*other_rows, *((doc_id, text, i % 2) for i in range(100))], "row int"
    )
    sharded_df = with_shards(docs_df, shards=3, repeats_per_task=10)
    task_counts_df = (
        sharded_df.withColumn("task", F.spark_partition_id())
        .filter("row >= 0")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in task_counts_df.collect()) < 50
    assert rows(sharded_df) == rows(with_shards(docs_df, shards=3))


def test_selecting_shard_assignments_does_not_shuffle_text(
    spark, like_a_cluster, capsys
):
    with_shards(create_documents_df(spark, enumerate("abc")), shards=2).select(
        "doc_id", "shard", "slot"
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        re.search(r"\b(doc|text)#", columns) for columns in exchange_inputs
    )


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError):
        with_shards(create_documents_df(spark, []), **limits)
