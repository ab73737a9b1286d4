"""Tests for source mixing, checked against manually computed targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.mixing import (
    cycled_weights,
    weights_from_table,
    mix_sources,
    compute_source_targets,
    with_copy_counts,
)
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents_df


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0.1, [12.5, 5, 2.5, 0]),
        # The first source is capped at 20. The second reaches its cap of 100 once the excess is redistributed.
        (1.5, [20, 100, 180, 0]),
        (5.0, [20, 100, 260, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, budget, expected):
    sources_df = spark.createDataFrame(
        [("a", 10, 5.0), ("b", 50, 2.0), ("c", 130, 1.0), ("d", 10, None)],
        "source string, source_size long, weight double",
    )
    assert [
        target for *_, target in rows(compute_source_targets(sources_df, budget, 2))
    ] == pytest.approx(expected)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, "w " * 80, source)
            for doc_id, source in enumerate([None, "é", "a", "B"])
        ],
        "source string",
    )
    targets = dict(
        with_copy_counts(docs_df, cycled_weights([5, 2, 1]), budget=13 / 32)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx({"B": 50, "a": 20, "é": 10, None: 50})


def test_mix_approximates_targets_without_python_udfs(spark, like_a_cluster):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 7)) AS text",
        "IF(id % 3 = 0, 'x', 'y') AS source",
    )
    weighting = weights_from_table(
        spark.createDataFrame([("x", 1), ("y", 1)], "source string, weight int")
    )
    copy_counts_df = with_copy_counts(docs_df, weighting)
    totals_df = copy_counts_df.groupBy("source").agg(
        F.max("target"),
        F.expr("sum(size * copies)"),
        F.sort_array(F.collect_set("copies")),
    )
    for (_, target, sampled_size, copies), expected_copies in zip(
        rows(totals_df), ([1, 2], [0, 1])
    ):
        assert (
            sampled_size == pytest.approx(target, rel=0.03)
            and copies == expected_copies
        )
    mixed_df = mix_sources(docs_df.repartition(7), weighting)
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        collect_by_doc_id(copy_counts_df, "copies")
    )
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (doc_id, text, "s", "kept") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *edge_case_rows,
            edge_case_rows[3],
            (None, "no id", None, "kept"),
            (50, "", "wordless", "kept"),
        ],
        "source string, size string",
    )
    sizes_df = (
        with_copy_counts(docs_df, cycled_weights([1])).filter("source = 's'").distinct()
    )
    assert list(dict(sorted(collect_by_doc_id(sizes_df, "size").items())).values()) == [
        0,
        0,
        0,
        1,
        2,
        3,
        4,
        1,
    ]
    doubled_df = mix_sources(docs_df, cycled_weights([1]), budget=2)
    nonempty_sources_df = docs_df.filter("NOT source <=> 'wordless'")
    assert doubled_df.columns == docs_df.columns and rows(doubled_df) == rows(
        nonempty_sources_df.union(nonempty_sources_df)
    )
