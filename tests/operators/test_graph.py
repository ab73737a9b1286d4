"""Tests for graph operators against brute-force reference implementations."""

from __future__ import annotations

import random

import pytest

from reelhouse.operators import graph
from reelhouse.storage import checkpoint
from tests import brute_force
from tests.helpers import rows


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_connected_components_with_chain_hub_and_random_edges(spark, like_a_cluster):
    rng = random.Random(4)
    edges = [
        *((node, node + 1) for node in range(150)),
        *((1000, node) for node in range(200, 300)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)),
        (2**63 - 1, -(2**63)),
        (5, 5),
        (1, 0),
    ]
    nodes = {-7, *(node for edge in edges for node in edge)}
    components_df = graph.connected_components(
        spark.createDataFrame([(node,) for node in nodes], ["node"]),
        spark.createDataFrame(edges, ["src", "dst"]),
    )
    expected = [
        (node, min(component), len(component))
        for node, component in brute_force.connected_components(nodes, edges).items()
    ]
    assert rows(components_df) == sorted(expected)


def test_without_edges_every_node_is_its_own_component(spark):
    components_df = graph.connected_components(
        spark.range(2).toDF("node"), spark.createDataFrame([], "src long, dst long")
    )
    assert rows(components_df) == [(0, 0, 1), (1, 1, 1)]


@pytest.mark.parametrize("small_group", [1, 4, 100])
def test_partner_counts_are_exact_for_any_group_size_threshold(spark, small_group):
    rng = random.Random(6)
    groups = [
        rng.sample(range(60), size) for size in (1, 2, 2, 2, 3, 3, 4, 4, 5, 9, 20, 30)
    ]
    memberships_df = spark.createDataFrame(
        [(group, member) for group, members in enumerate(groups) for member in members],
        ["group", "member"],
    )
    expected = [
        (member, len(partners))
        for member, partners in brute_force.count_shared_groups(groups).items()
    ]
    assert rows(
        graph.partner_counts(graph.with_group_sizes(memberships_df), small_group)
    ) == sorted(expected)


def test_partner_counts_avoid_shuffling_all_pairs_of_large_overlapping_groups(
    spark, like_a_cluster
):
    rng = random.Random(1)
    groups = [
        rng.sample(range(-(10**6), 10**9, 10**6), 300) for _ in range(12)
    ] + [[0, 7], [7, 8]]
    memberships_df = checkpoint(
        graph.with_group_sizes(
            spark.createDataFrame(
                [
                    (group, member)
                    for group, members in enumerate(groups)
                    for member in members
                ],
                ["group", "member"],
            )
        )
    )
    bytes_before = get_shuffle_write_bytes(spark)
    actual = rows(graph.partner_counts(memberships_df))
    # Allow less than one byte per pair; shuffling a pair of IDs would take 16 bytes.
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < sum(len(members) ** 2 for members in groups)
    )
    assert actual == sorted(
        (member, len(partners))
        for member, partners in brute_force.count_shared_groups(groups).items()
    )


@pytest.mark.parametrize("piece_size", [100, 100_000])
def test_partner_sums_are_exact_and_do_not_shuffle_memberships(
    spark, like_a_cluster, piece_size
):
    rng = random.Random(2)
    groups = [[-1, *rng.sample(range(160), 130)] for _ in range(250)] + [[-1, 500]]
    membership_rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    memberships_df = checkpoint(
        graph.with_group_sizes(
            spark.createDataFrame(membership_rows, "group long, member long")
        )
    )
    members_df = checkpoint(
        memberships_df.groupBy("member").count().toDF("member", "groups")
    )
    with graph.PartnerAggregator(memberships_df, members_df, piece_size) as aggregator:
        bytes_before = get_shuffle_write_bytes(spark)
        actual = rows(
            aggregator.added_to(members_df, "member"), "member", "partner_sum"
        )
        # A compressed membership row is about six bytes, and a two-join approach would shuffle it twice.
        assert get_shuffle_write_bytes(spark) - bytes_before < 3 * len(membership_rows)
    assert actual == sorted(
        (
            member,
            sum(partner * shared_count for partner, shared_count in partners.items()),
        )
        for member, partners in brute_force.count_shared_groups(groups).items()
    )
