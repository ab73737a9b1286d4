"""Change tracking for entities across daily snapshots.

The input has one row per key and day, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import (
    join_with_commas,
    nested_literal,
    matching_labels,
)


def differing_fields(before_col: str, after_col: str, fields: Sequence[str]) -> Column:
    """Return the names of the ``fields`` that differ between two struct columns, using null-safe equality."""
    return matching_labels(
        {
            name: F.expr(f"NOT {before_col}.{name} <=> {after_col}.{name}")
            for name in fields
        }
    )


def change_feed(
    df: DataFrame,
    key: str,
    date_col: str,
    fields: Sequence[str],
    dates: Sequence[dt.date],
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` on each of ``dates`` since the previous snapshot."""
    date_array = nested_literal(list(dates), "array<date>")
    day_number = F.array_position(date_array, F.col(date_col)).cast("int")
    states = df.select(key, day_number.alias("_day"), F.struct(*fields).alias("_now"))
    window = Window.partitionBy(key).orderBy("_day")
    flagged = states.withColumns(
        {
            "_before": F.lag("_now").over(window),
            "_appears": F.lag("_day", 1, 0).over(window) < F.col("_day") - 1,
            "_vanishes": F.lead("_day", 1, len(dates) + 1).over(window)
            > F.col("_day") + 1,
        }
    )
    changed_fields = join_with_commas(differing_fields("_before", "_now", fields))
    events = flagged.withColumn(
        "_changed", F.when(F.expr("_day > 1 AND NOT _appears"), changed_fields)
    ).selectExpr(
        key,
        """stack(2,
                 _day, CASE WHEN _appears THEN 'added' WHEN _changed <> '' THEN 'changed' END, _changed,
                 _day + 1, CASE WHEN _vanishes THEN 'removed' END, NULL) AS (_on, change_kind, changed_fields)""",
    )
    return events.filter("change_kind IS NOT NULL").select(
        F.element_at(date_array, F.col("_on")).alias(date_col),
        key,
        "change_kind",
        "changed_fields",
    )


def versions(
    df: DataFrame, key: str, date_col: str, fields: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of unchanged ``fields``, valid until the next version starts.

    Days on which a key is absent neither close nor open a version.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state = F.struct(*fields)
    version_starts = df.withColumn(
        "_starts", ~F.equal_null(state, F.lag(state).over(window))
    ).filter("_starts")
    return version_starts.select(
        key,
        F.row_number().over(window).alias("version_no"),
        *fields,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(window).alias("valid_to"),
    )


def field_transitions(df: DataFrame, key: str, date_col: str, field: str) -> DataFrame:
    """Return one row per change of ``field``: ``from_value``, ``to_value`` and ``stay_days`` at the old value."""
    next_value = F.lead(field).over(Window.partitionBy(key).orderBy("valid_from"))
    transitions = versions(df, key, date_col, [field]).select(
        key,
        F.col(field).alias("from_value"),
        next_value.alias("to_value"),
        F.datediff("valid_to", "valid_from").alias("stay_days"),
    )
    return transitions.filter("stay_days IS NOT NULL")
