"""Tests for the corpus jobs and pipeline, using the sample tables and small synthetic datasets."""

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import jobs, statements
from reelhouse.llm.__main__ import main
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import SYLLABLES, generate_text

COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "doc": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def write_data_folder(folder, **tables):
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (jobs.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["repeated_passages", "nearest_embeddings"],
)
def test_job_matches_reference_sql(spark, sample_tables, job, statement):
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        actual_df = job(spark, sample_tables)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "job, truth, hit",
    [
        (jobs.quality_scores, "labels", "predicted = quality"),
        (jobs.language_predictions, "documents", "lang_pred = lang AND NOT rejected"),
    ],
)
def test_held_out_accuracy_on_sample_tables(spark, sample_tables, job, truth, hit):
    held_out_df = (
        job(spark, sample_tables)
        .filter("held_out")
        .join(jobs.read(spark, sample_tables, truth), "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr(hit).cast("int"))).first()[0] > 0.95


def test_cli_writes_secret_findings_report(spark, tmp_path):
    # Both credentials are fake test values.
    folder = write_data_folder(
        tmp_path, documents=[(1, f"é {'0a' * 12} pwd='k9!xLq#2'"), (2, None)]
    )
    main(["secret_findings", "--data", folder, "--save", f"{folder}/report"])
    assert rows(spark.read.parquet(f"{folder}/report")) == [
        (
            1,
            0,
            0,
            1,
            hashlib.sha256(b"hex:2:26").hexdigest(),
            "hex:2:26,literal:32:40",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    ]


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_tables_produce_empty_result(spark, tmp_path, job):
    assert job(spark, write_data_folder(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    languages = list(SYLLABLES)
    item = generate_text("item", 30)
    clean_rows = [
        (
            n,
            generate_text(n, 300, languages[n % 3]),
            languages[n % 3],
            ["x", "y", None][n // 30],
            n,
        )
        for n in range(90)
    ]
    non_alphabetic_rows = [(100, None, "aa", "x"), (101, "1 2 3", None, "y")]
    duplicate_rows = [
        (110, clean_rows[0][1].upper(), "aa", "y"),
        (111, clean_rows[1][1], None, None),
        clean_rows[2],
    ]
    contaminated_rows = [(120, f"{generate_text('leaky', 200)} {item}", "aa", "x")]
    folder = write_data_folder(
        tmp_path,
        documents=clean_rows + non_alphabetic_rows + duplicate_rows + contaminated_rows,
        benchmark=[(1, item)],
    )

    result_df = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.columns for df in stage_dfs[:-1]] == [list(COLUMNS["documents"])] * 4
    identified_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        [doc_id for (doc_id,) in rows(df, "doc_id")] for df in stage_dfs
    )
    assert identified_ids == sorted([*range(90), 2, 110, 111, 120])
    assert deduplicated_ids == [*range(90), 120]
    assert decontaminated_ids == list(range(90))
    assert {Counter(mixed_ids)[doc_id] for doc_id in range(30)} == {2} and len(
        set(mixed_ids)
    ) < 90
    assert sharded_ids == mixed_ids and rows(result_df.select("shard").distinct()) == [
        (shard,) for shard in range(8)
    ]
