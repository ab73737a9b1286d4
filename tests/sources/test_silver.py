"""Tests for the silver layer."""

from __future__ import annotations

import pytest

from reelhouse.sources.silver import SilverLayer, get_latest_per_movie
from tests.helpers import DAY_1, DAY_2, DAY_3, rows


@pytest.fixture
def layer(spark, tmp_path):
    return SilverLayer(spark, str(tmp_path / "silver"))


@pytest.fixture
def movies(spark):
    return lambda *records: spark.createDataFrame(
        records, "snapshot_date date, id long, row_id long, title string"
    )


def test_replace_days_preserves_other_partitions(layer, movies):
    layer.replace_days(
        movies((DAY_1, 1, 1, "a"), (DAY_2, 1, 2, "b"), (DAY_2, 2, 3, "c"))
    )
    layer.replace_days(movies((DAY_2, 1, 4, "d")))
    assert rows(layer.read(), "snapshot_date", "title") == [(DAY_1, "a"), (DAY_2, "d")]
    assert all(str(DAY_2) in path for path in layer.latest().inputFiles())


def test_replace_days_empties_requested_partitions_with_no_input_rows(layer, movies):
    layer.replace_days(movies((DAY_2, 1, 1, "old")))
    assert layer.replace_days(movies((DAY_1, 1, 1, "new")), [DAY_1, DAY_2, DAY_3]) == [
        DAY_2,
        DAY_3,
    ]
    layer.add_note(DAY_2, {"n": 2})
    assert layer.days() == [DAY_1, DAY_2, DAY_3]
    assert rows(layer.read(), "title") == [("new",)]
    assert layer.note(DAY_2) == {"n": 2}


def test_incremental_rows_are_visible_immediately_and_unchanged_by_compaction(
    spark, layer, movies
):
    layer.replace_days(movies((DAY_1, 1, 5, "kept"), (DAY_1, 2, 6, "displaced")))
    layer.add_arrivals(
        movies(
            (DAY_1, 1, 7, "too late"),
            (DAY_1, 2, 1, "earlier"),
            (DAY_2, 1, 8, "new day"),
        )
    )
    expected = [("earlier",), ("kept",), ("new day",)]
    assert layer.days() == [DAY_1, DAY_2]
    assert rows(layer.read(), "title") == expected

    assert layer.fold_arrivals() == [DAY_1, DAY_2]
    assert layer.fold_arrivals() == []
    assert (
        rows(layer.read(), "title")
        == rows(spark.read.parquet(layer.folder), "title")
        == expected
    )


def test_read_raises_when_layer_is_missing(layer):
    for read in (layer.latest, layer.read):
        with pytest.raises(FileNotFoundError, match="No silver layer"):
            read()


def test_get_latest_per_movie_selects_lowest_row_id_in_latest_snapshot(movies):
    silver_df = movies(
        (DAY_2, 1, 2, "repeat"),
        (DAY_2, 1, 1, None),
        (DAY_1, 1, 0, "old"),
        (DAY_3, None, 3, "no id"),
    )
    assert rows(get_latest_per_movie(silver_df, ["title"])) == [(1, DAY_2, None)]
