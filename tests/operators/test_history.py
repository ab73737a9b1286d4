"""Tests for change tracking across daily snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.operators import history
from tests.helpers import rows

DAYS = [dt.date(2024, 1, day) for day in (1, 2, 5, 6, 9)]


@pytest.fixture
def snapshots(spark):
    """Return snapshots of one movie that is missing on the second date, changes on the fourth and reverts on the fifth."""
    statuses = {0: "Planned", 2: "Planned", 3: None, 4: "Planned"}
    return spark.createDataFrame(
        [(1, DAYS[day], status) for day, status in statuses.items()],
        ["id", "day", "status"],
    )


def test_change_feed_reports_gap_as_removal_and_addition(snapshots):
    assert rows(history.change_feed(snapshots, "id", "day", ["status"], DAYS)) == [
        (DAYS[1], 1, "removed", None),
        (DAYS[2], 1, "added", None),
        (DAYS[3], 1, "changed", "status"),
        (DAYS[4], 1, "changed", "status"),
    ]


def test_version_spans_gap_and_reverted_value_starts_new_version(snapshots):
    assert rows(history.versions(snapshots, "id", "day", ["status"])) == [
        (1, 1, "Planned", DAYS[0], DAYS[3]),
        (1, 2, None, DAYS[3], DAYS[4]),
        (1, 3, "Planned", DAYS[4], None),
    ]


def test_field_transitions_measure_duration_in_calendar_days(snapshots):
    transitions_df = history.field_transitions(snapshots, "id", "day", "status")
    assert rows(transitions_df) == [(1, None, "Planned", 3), (1, "Planned", None, 5)]
