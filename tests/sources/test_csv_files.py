"""Tests for splitting CSV files into records. The malformed CSV data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import csv_records
from reelhouse.sources.csv_files import CHUNK_SETTING, read_chunks
from tests.helpers import get_physical_plan, rows


def read_csv_records(spark, folder, columns=(), **options):
    chunks_df = read_chunks(
        spark, [str(folder)], {"file": F.substring_index("path", "/", -1)}, **options
    )
    return csv_records.records_from_chunks(chunks_df, columns)


def in_pieces(lines_per_block: int) -> dict:
    """Return Spark settings that force even a tiny file to be read in multiple splits and blocks."""
    return {
        CHUNK_SETTING: 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_block,
        "spark.sql.files.maxPartitionBytes": 150,
        "spark.sql.files.maxPartitionNum": 6,
    }


@pytest.fixture(params=["whole", "in_pieces"])
def either_way(request, configure):
    if request.param == "in_pieces":
        configure(in_pieces(2))


def test_tracks_start_lines_and_isolates_records_with_unbalanced_quotes(
    spark, tmp_path, either_way
):
    text = '\ufeffid,t\n1,"a\n\n""b"""\n2,"open\n3,5" disk\n\n4,"x"\n5,"never\n6,end'
    (tmp_path / "a.csv").write_bytes(text.encode())
    (tmp_path / "b.csv").write_bytes(b'"i\r\nd",t\r\n1,"a\r\nb"\r\n2,c\r\n')
    (tmp_path / "c.csv").write_bytes(b"")
    assert rows(
        read_csv_records(spark, tmp_path), "file", "line_no", "record_text", "header"
    ) == [
        ("a.csv", 1, "id,t", ["id", "t"]),
        ("a.csv", 2, '1,"a\n\n""b"""', ["id", "t"]),
        ("a.csv", 5, '2,"open', ["id", "t"]),
        ("a.csv", 6, '3,5" disk', ["id", "t"]),
        ("a.csv", 7, "", ["id", "t"]),
        ("a.csv", 8, '4,"x"', ["id", "t"]),
        ("a.csv", 9, '5,"never', ["id", "t"]),
        ("a.csv", 10, "6,end", ["id", "t"]),
        ("b.csv", 1, '"i\r\nd",t', ["i\r\nd", "t"]),
        ("b.csv", 3, '1,"a\r\nb"', ["i\r\nd", "t"]),
        ("b.csv", 5, "2,c", ["i\r\nd", "t"]),
    ]


def test_csv_writer_output_round_trips(spark, tmp_path, either_way):
    rng = random.Random(3)
    values = [
        tuple(
            "".join(rng.choices('ab,"\n\\ é🎬', k=rng.randrange(1, 7)))
            for _ in range(3)
        )
        for _ in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([("a", "b", "c"), *values])
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode())
    df = csv_records.align_to_schema(
        read_csv_records(spark, tmp_path, ["a", "b", "c"]), ["a", "b", "c"], ["line_no"]
    )
    assert [row[1:] for row in rows(df)] == values


@pytest.mark.parametrize("lines_per_block", [1, 3])
def test_split_read_matches_whole_file_read_on_random_input(
    spark, tmp_path, configure, lines_per_block
):
    rng = random.Random(lines_per_block)
    for file_index in range(25):
        weights = [6, 3, 3, rng.choice([0.1, 1, 3]), rng.choice([0.1, 1]), 0.5, 0.3]
        text = "".join(
            rng.choices(["a", ",", "\n", '"', ',"', '",', "\r\n"], weights, k=400)
        )
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    expected = rows(
        read_csv_records(spark, tmp_path), "file", "line_no", "record_text", "header"
    )
    configure(in_pieces(lines_per_block))
    assert (
        rows(
            read_csv_records(spark, tmp_path),
            "file",
            "line_no",
            "record_text",
            "header",
        )
        == expected
    )


def test_large_file_is_chunked_without_shuffling_text(spark, tmp_path, configure):
    (tmp_path / "a.csv").write_text("id,t\n" + '1,"a\nb"\n' * 5000)
    configure({CHUNK_SETTING: 1000, "spark.sql.files.maxPartitionBytes": 8000})
    sizes_df = read_chunks(spark, [str(tmp_path)], {}).select(
        F.size(F.array_compact("lines"))
    )
    sizes = [size for (size,) in sizes_df.collect()]
    assert sum(sizes) == 5001
    assert max(sizes) < 1100
    assert "Exchange hashpartitioning" not in get_physical_plan(sizes_df)


def test_one_megabyte_field_is_not_truncated(spark, tmp_path):
    overview = 'a "b",\n' * 150_000
    (tmp_path / "a.csv").write_text(
        'id,overview\n1,"' + overview.replace('"', '""') + '"\n'
    )
    assert rows(
        csv_records.align_to_schema(
            read_csv_records(spark, tmp_path, ["overview"]), ["overview"], []
        )
    ) == [(overview,)]


def test_reads_gzip_file_from_path_with_glob_characters(spark, tmp_path):
    folder = tmp_path / "in [1] {a}"
    folder.mkdir()
    (folder / "a.csv.gz").write_bytes(gzip.compress(b"id\n1\n"))
    assert rows(read_csv_records(spark, folder, pattern="*.csv.gz"), "record_text") == [
        ("1",),
        ("id",),
    ]


def test_raises_when_no_csv_files_are_found(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("id\n1\n")
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="No CSV file"):
            read_csv_records(spark, folder)


def test_small_gzip_file_is_chunked_by_uncompressed_size(spark, tmp_path, configure):
    compressed = gzip.compress(b"id,t\n" + b'1,"a\nb"\n' * 5000)
    (tmp_path / "a.csv.gz").write_bytes(compressed)
    configure(
        {
            CHUNK_SETTING: 10 * len(compressed),
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
        }
    )
    chunks_df = read_chunks(spark, [str(tmp_path)], {}, pattern="*.gz")
    sizes = [
        size for (size,) in chunks_df.select(F.size(F.array_compact("lines"))).collect()
    ]
    assert sum(sizes) == 5001 and max(sizes) < 500
