"""Tests for each pipeline stage in isolation, with nulls, duplicate rows, a very long text and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_text

CONFLICTING_COLUMNS = (
    "doc language rejected fingerprint group tie leaks size tokens target copies weight member n item count a.b"
).split()

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 200, lang), lang, "x")
    for doc_id, lang in enumerate(["aa", "bb"] * 12)
]
LONG_CONTAMINATED_ROW = (
    30,
    f"{generate_text('long', 2000) * 100} {BENCHMARK_TEXT}",
    None,
    "x",
)
NULL_ID_ROW = (None, generate_text("no id", 200), None, None)
EMPTY_TEXT_ROWS = [
    (40, None, "aa", "none"),
    (41, "", "bb", "none"),
    (42, " \n", None, "none"),
    (None, None, None, "none"),
]
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    LONG_CONTAMINATED_ROW,
    NULL_ID_ROW,
    *EMPTY_TEXT_ROWS,
]


@pytest.fixture
def apply(spark, tmp_path):
    """Return a function that runs a stage, writes its output and checks that conflicting columns are unchanged."""
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (1, BENCHMARK_TEXT), (None, None)],
        "item_id bigint, text string",
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = create_documents_df(
        spark, ROWS, "lang string, source string"
    ).withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})

    def run_stage(stage, *added_columns):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/result")
        result_df = spark.read.parquet(f"{tmp_path}/result")
        assert result_df.columns == [*docs_df.columns, *added_columns]
        result_rows = result_df.collect()
        assert all(
            row[name] == name for row in result_rows for name in CONFLICTING_COLUMNS
        )
        return result_rows

    return run_stage


def count_row_occurrences(records):
    return Counter(row[:4] for row in records)


def test_language_identification_drops_only_texts_without_letters(apply):
    assert count_row_occurrences(
        apply(corpus_pipeline.identify_languages)
    ) == count_row_occurrences(ROWS) - count_row_occurrences(EMPTY_TEXT_ROWS)


def test_deduplication_keeps_one_copy_of_duplicate_rows_and_empty_texts(apply):
    expected = [*CLEAN_ROWS, LONG_CONTAMINATED_ROW, NULL_ID_ROW, EMPTY_TEXT_ROWS[0]]
    assert count_row_occurrences(
        apply(corpus_pipeline.remove_near_duplicates)
    ) == count_row_occurrences(expected)


def test_decontamination_drops_only_document_ending_in_benchmark_text(apply):
    assert count_row_occurrences(
        apply(corpus_pipeline.remove_benchmark_leaks)
    ) == count_row_occurrences(ROWS) - count_row_occurrences([LONG_CONTAMINATED_ROW])


def test_mixing_upsamples_small_null_source_and_drops_empty_source(apply):
    copies = count_row_occurrences(apply(corpus_pipeline.mix_to_weights))
    assert set(copies) == set(ROWS) - set(EMPTY_TEXT_ROWS)
    assert (
        copies.pop(NULL_ID_ROW) == 2
        and copies.pop(CLEAN_ROWS[0]) in (2, 4)
        and set(copies.values()) == {1, 2}
    )


def test_sharding_assigns_unique_slot_to_each_row(apply):
    result_rows = apply(corpus_pipeline.pack_shards, "shard", "slot")
    assert count_row_occurrences(result_rows) == count_row_occurrences(ROWS)
    assert len({(row.shard, row.slot) for row in result_rows}) == len(ROWS)
    assert len({(row.text, row.shard) for row in result_rows}) == len(
        {row.text for row in result_rows}
    )
