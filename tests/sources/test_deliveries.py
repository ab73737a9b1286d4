"""Tests for reading delivered CSV files from an input directory."""

from __future__ import annotations

import datetime as dt
import os

from reelhouse.operators.csv_records import records_from_chunks
from reelhouse.sources.deliveries import (
    Inbox,
    scan_deliveries,
    scan_with_inferred_types,
)
from tests.helpers import DAY_1, DAY_2, at, write_delivery, get_physical_plan, rows


def test_files_align_by_exact_column_name(spark, tmp_path):
    write_delivery(
        tmp_path,
        DAY_1,
        1,
        'id,title,revenue\n1," A, ""B"" ",NA\n1," A, ""B"" ",NA\n2,too few\n',
    )
    write_delivery(tmp_path, DAY_1, 2, 'notes,title,ID,id,title\nx,"None",9,3,second\n')
    assert rows(scan_deliveries(spark, str(tmp_path), ["id", "title", "revenue"])) == [
        (1, "1", ' A, "B" ', None),
        (1, "1", ' A, "B" ', None),
        (2, "3", None, None),
    ]


def test_header_is_extracted_only_once(spark, tmp_path):
    plan = get_physical_plan(
        scan_deliveries(spark, write_delivery(tmp_path, DAY_1, 1, "id\n1\n"))
    )
    assert plan.count("regexp_extract(") == 1


def test_schema_inference_uses_all_values_across_files(spark, tmp_path):
    write_delivery(
        tmp_path,
        DAY_1,
        1,
        "id,score,day,adult,a.b\n1,1,2020-01-02,True,7\n2.0,2,NA,0,8\n",
    )
    write_delivery(tmp_path, DAY_1, 2, "ID,score,day,adult,a.b,none\nx,2.5,,,eight,\n")
    df = scan_with_inferred_types(spark, str(tmp_path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("ID_2", "string"),
        ("score", "double"),
        ("day", "date"),
        ("adult", "boolean"),
        ("a.b", "string"),
        ("none", "string"),
    ]
    assert rows(df) == [
        (None, "x", 2.5, None, None, "eight", None),
        (1, None, 1.0, dt.date(2020, 1, 2), True, "7", None),
        (2, None, 2.0, None, False, "8", None),
    ]


def test_missing_delivery_timestamp_falls_back_to_run_ts_then_mtime(spark, tmp_path):
    write_delivery(tmp_path, DAY_1, 1, "id\n")
    undated_file = tmp_path / "dataset.csv"
    undated_file.write_text("id\n")
    os.utime(
        undated_file, (0, at(DAY_2, 5).replace(tzinfo=dt.timezone.utc).timestamp())
    )
    folder = str(tmp_path)
    assert rows(Inbox(spark, folder).chunks(), "run_ts") == [
        (at(DAY_1, 2),),
        (at(DAY_2, 5),),
    ]
    assert rows(Inbox(spark, folder, run_ts=at(DAY_2, 9)).chunks(), "run_ts") == [
        (at(DAY_1, 2),),
        (at(DAY_2, 9),),
    ]
    assert rows(Inbox(spark, folder, since=DAY_2).chunks(), "run_ts") == [
        (at(DAY_2, 5),)
    ]
    assert rows(Inbox(spark, folder, since=DAY_2).runs(), "ingest_date", "bytes") == [
        (DAY_2, 3)
    ]


def test_multipart_file_preserves_part_order(spark, tmp_path):
    folder = tmp_path / "delivered_at=20240301T020000" / "file_id=7"
    folder.mkdir(parents=True)
    for part, text in {0: "a\nb", 2: "c", 10: "d"}.items():
        (folder / f"part={part}.csv").write_text(f"title\n{text}\n")
    records_df = records_from_chunks(Inbox(spark, str(tmp_path)).chunks()).filter(
        "NOT is_header AND file_id = 7"
    )
    assert [text for _, text in rows(records_df, "line_no", "record_text")] == [
        "a",
        "b",
        "c",
        "d",
    ]
