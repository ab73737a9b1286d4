"""Tests for versioned sets of tables that are published atomically."""

from __future__ import annotations

import shutil

import pytest

from reelhouse.sources.table_set import TableSet
from tests.helpers import DAY_1, DAY_2, DAY_3, rows

SCHEMAS = {
    "left": {"id": "bigint", "name": "string"},
    "right": {"id": "bigint", "name": "string"},
}


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path / "set"), SCHEMAS)


@pytest.fixture
def named(spark):
    def make_df(loaded_on, **ids_by_name):
        records = [
            (record_id, name, loaded_on) for name, record_id in ids_by_name.items()
        ]
        return spark.createDataFrame(
            records, "id int, name string, loaded_on date"
        ).coalesce(1)

    return make_df


def publish(tables, operation, name, df):
    draft = tables.draft()
    getattr(draft, operation)(name, df)
    return draft.publish()


def test_new_table_is_empty_with_declared_schema(tables):
    df = tables.state().table("left")
    assert df.dtypes == [("id", "bigint"), ("name", "string")]
    assert df.isEmpty()


def test_draft_changes_become_visible_atomically_on_publish(spark, tables, named):
    reader = TableSet(spark, tables.folder, SCHEMAS)
    draft = tables.draft()
    draft.append("left", named(DAY_1, a=1))
    draft.replace("right", named(DAY_1, b=2))
    assert [rows(reader.state().table(name)) for name in SCHEMAS] == [[], []]
    draft.publish(source="test")
    assert [rows(reader.state().table(name)) for name in SCHEMAS] == [
        [(1, "a")],
        [(2, "b")],
    ]
    assert reader.state().notes == {"source": "test"}


def test_previous_version_is_readable_while_retained(tables, named):
    initial_state = publish(tables, "replace", "left", named(DAY_1, a=1))
    publish(tables, "replace", "left", named(DAY_2, b=1))
    assert rows(tables.state(1).table("left")) == [(1, "a")]
    assert tables.unused_folders(keep_versions=2) == []
    assert tables.unused_folders(keep_versions=1) == initial_state.folders["left"]
    with pytest.raises(ValueError):
        tables.unused_folders(keep_versions=0)


def test_publish_raises_on_concurrent_write_conflict(tables, named):
    stale_draft = tables.draft()
    stale_draft.append("left", named(DAY_1, slow=1))
    publish(tables, "append", "left", named(DAY_1, fast=1))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert rows(tables.state().table("left")) == [(1, "fast")]


def test_update_upserts_by_key_without_rewriting_table(tables, named):
    initial_state = publish(tables, "update", "left", named(DAY_1, a=1, b=2))
    publish(tables, "update", "left", named(DAY_2, c=2, d=3))
    updated = publish(tables, "update", "left", named(DAY_3, e=3))
    expected = [(1, "a", DAY_1), (2, "c", DAY_2), (3, "e", DAY_3)]
    assert updated.folders["left"] == initial_state.folders["left"]
    assert rows(updated.table("left", lineage=True)) == expected
    assert rows(updated.table("left", narrow=lambda df: df.filter("id < 3"))) == [
        (1, "a"),
        (2, "c"),
    ]

    merged = tables.compact(max_folders=1, max_update_share=100)
    assert (merged.folders["left"], len(merged.updates["left"])) == (
        initial_state.folders["left"],
        1,
    )
    assert rows(merged.table("left", lineage=True)) == expected

    rewritten = tables.compact()
    assert rewritten.updates["left"] == []
    assert rows(rewritten.table("left", lineage=True)) == expected


def test_compaction_preserves_duplicates_and_publishes_only_if_needed(tables, named):
    for _ in range(3):
        publish(tables, "append", "left", named(DAY_1, a=1))
    assert tables.compact().version == 3
    compacted = tables.compact(max_folders=2)
    assert (compacted.version, len(compacted.folders["left"])) == (4, 2)
    assert rows(compacted.table("left")) == [(1, "a")] * 3


def test_copied_table_set_reads_from_new_location(spark, tables, named, tmp_path):
    publish(tables, "append", "left", named(DAY_1, a=1))
    shutil.copytree(tmp_path / "set", tmp_path / "copy")
    df = TableSet(spark, str(tmp_path / "copy"), SCHEMAS).state().table("left")
    assert rows(df) == [(1, "a")]
    assert all("/copy/" in path for path in df.inputFiles())
