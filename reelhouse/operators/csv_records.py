"""Parse and validate CSV records against their file's header, whatever its schema.

The operators take a *records* DataFrame: one row per record with ``line_no``, ``record_text`` and ``is_header``,
plus its file's ``header`` (column names, empty if malformed), ``width`` (column count) and ``places``
(positions of the requested columns). Files with different headers are handled in the same scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import csv_text
from reelhouse.functions.columns import nested_literal
from reelhouse.functions.readings import (
    DATE,
    BOOLEAN,
    MISSING_TOKENS,
    NUMBER,
    TEXT,
    INTEGER,
    FieldType,
    as_text,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.storage import stage

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = (INTEGER, NUMBER, DATE, BOOLEAN)

MALFORMED_RECORDS_TYPE = "array<struct<line_no: bigint, record_text: string>>"


def _with_header_layout(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``width`` and ``places`` once per file. Missing columns get position -1; duplicates use their first position."""
    positions = F.transform(
        nested_literal(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return files_df.withColumns({"width": F.size("header"), "places": positions})


def records_from_chunks(chunks_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Explode file chunks into records, with the header positions of ``columns``."""
    # With a non-outer explode, Spark would split each chunk two more times just to check that it has lines.
    lines_df = _with_header_layout(chunks_df, columns).selectExpr(
        "*", "posexplode_outer(lines) AS (_line, record_text)"
    )
    records_df = lines_df.selectExpr(
        "*", "first_line + _line AS line_no", "has_header AND _line = 0 AS is_header"
    )
    return records_df.filter("record_text IS NOT NULL").drop(
        "lines", "_line", "first_line", "has_header"
    )


def records_from_lines(
    lines_df: DataFrame,
    file_col: str,
    columns: Sequence[str] = (),
    from_header: Sequence[str] = (),
) -> DataFrame:
    """Build records from a table of ``line_no`` and ``record_text``. A file's lowest ``line_no`` is its header.

    The ``from_header`` columns are copied from the header row to every record in the file. Headers are staged so
    that Spark knows their size and can broadcast them if small, which avoids shuffling the records.
    """
    first_line = F.min_by(
        F.struct("line_no", "record_text", *from_header), "line_no"
    ).alias("first")
    headers_df = (
        lines_df.groupBy(file_col)
        .agg(first_line)
        .select(
            file_col,
            F.col("first.line_no").alias("_header_line"),
            csv_text.parse_header(csv_text.strip_bom(F.col("first.record_text"))).alias(
                "header"
            ),
            *[f"first.{name}" for name in from_header],
        )
    )
    records_df = lookup_join(
        lines_df.drop(*from_header),
        stage(_with_header_layout(headers_df, columns), "headers"),
        [file_col],
    )
    return records_df.withColumn("is_header", F.expr("line_no = _header_line")).drop(
        "_header_line"
    )


def split_by_validity(chunks_df: DataFrame) -> DataFrame:
    """Separate each chunk's valid and malformed records without parsing them into fields.

    ``numbered_text`` concatenates the valid records, each preceded by a newline and with its line number appended
    as an extra field. ``misfits`` holds the malformed records.
    """

    def validate_record(record: Column, index: Column) -> Column:
        is_valid = F.when(
            ~F.col("has_header") | (index > 0),
            csv_text.has_field_count(record, F.size("header")),
        )
        return F.struct(
            (F.col("first_line") + index).alias("line_no"),
            record.alias("record_text"),
            is_valid.alias("fits"),
        )

    numbered_lines_sql = r"transform(_judged, each -> IF(each.fits, '\n' || each.record_text || ',' || each.line_no, NULL))"
    return chunks_df.withColumn(
        "_judged", F.transform("lines", validate_record)
    ).selectExpr(
        "* EXCEPT (lines, _judged)",
        f"array_join({numbered_lines_sql}, '') AS numbered_text",
        "filter(_judged, each -> NOT each.fits) AS misfits",
    )


def set_aside(validated_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return the records rejected by :func:`split_by_validity`, in the format of :func:`get_malformed_records`."""
    return get_malformed_records(
        validated_df.selectExpr(
            *keep_cols, "size(header) AS width", "false AS is_header", "inline(misfits)"
        ),
        keep_cols,
    )


def _parse_records(records_df: DataFrame) -> DataFrame:
    """Add ``fields`` (still quoted) and ``defect``, which is null for a valid record."""
    text = F.col("record_text")
    actual_count = F.size("fields")
    expected_count = F.col("width")
    parse_error = (
        F.when(
            (expected_count == 0) | ~csv_text.is_fully_parsed(F.col("fields"), text),
            "bad_quoting",
        )
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
    )
    # The explode blocks predicate pushdown, so each record is split once rather than once per reference.
    return records_df.withColumn(
        "fields", F.explode(F.array(csv_text.split_fields(text)))
    ).withColumn("defect", parse_error)


def _matches_header() -> Column:
    return csv_text.has_field_count(F.col("record_text"), F.col("width"))


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the well-formed records whose field count matches their header, excluding header rows."""
    return records_df.filter(~F.col("is_header") & _matches_header())


def get_malformed_records(records_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return the malformed records, with a ``reason`` and the expected and actual field counts where known.

    The reasons are ``bad_quoting`` (in the record or its header), ``too_few_fields`` and ``too_many_fields``.
    """
    return _parse_records(
        records_df.filter(~F.col("is_header") & ~_matches_header())
    ).selectExpr(
        *keep_cols,
        "line_no",
        "defect AS reason",
        "IF(defect = 'bad_quoting', NULL, width) AS expected_fields",
        "IF(defect = 'bad_quoting', NULL, size(fields)) AS found_fields",
        "record_text",
    )


def align_to_schema(
    records_df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Parse valid records into ``keep_cols`` followed by the requested fields named as ``columns``, null where missing.

    Values are processed as a single array. With one expression per column, codegen would produce a method too
    large for the JVM to optimise.
    """
    raw_values = F.transform(
        F.expr("transform(places, place -> get(fields, place))"), csv_text.unquote
    )
    values = F.transform(
        raw_values, lambda text: F.when(~text.isin(*MISSING_TOKENS), text)
    )
    valid_df = (
        _parse_records(records_df)
        .filter("NOT is_header AND defect IS NULL")
        .withColumn("_values", values)
    )
    return valid_df.selectExpr(
        *keep_cols, *[f"_values[{i}]" for i in range(len(columns))]
    ).toDF(*keep_cols, *columns)


def _unpivot_records(records_df: DataFrame, file_col: str) -> DataFrame:
    """Unpivot to one row per header field (``column_name``) and one per non-missing ``value`` in the valid records."""
    fields_df = (
        _parse_records(records_df)
        .filter("is_header OR defect IS NULL")
        .selectExpr(
            file_col,
            "is_header",
            "posexplode(IF(is_header, header, fields)) AS (place, field)",
        )
    )
    unquoted_df = fields_df.filter("is_header OR field <> ''").withColumn(
        "text", csv_text.unquote(fields_df.field)
    )
    name = F.when(fields_df.is_header, fields_df.field)
    value = F.when(~fields_df.is_header, as_text(unquoted_df.text))
    return unquoted_df.select(
        file_col, "place", name.alias("column_name"), value.alias("value")
    )


def _column_counts(
    records_df: DataFrame, file_col: str, field_types: Sequence[FieldType] = ()
) -> DataFrame:
    """Return the 1-based position (``place``), ``value_count`` and parseable counts by type, per file and column."""
    value = F.col("value")
    cols_to_count = {
        "value_count": value,
        **{
            f"{field_type.name}_count": field_type.read(F.col("candidate"))
            for field_type in field_types
        },
    }
    # Most strings are free text, so skip parsing when the first character rules out every candidate type.
    candidate = F.when(
        F.lit(" +-.0123456789tTfF").contains(F.substring(value, 1, 1)), value
    )
    partial_counts_df = (
        _unpivot_records(records_df, file_col)
        .withColumn("candidate", candidate)
        .groupBy(file_col, "place", "column_name")
        .agg(*[F.count(column).alias(name) for name, column in cols_to_count.items()])
    )
    position_counts_df = partial_counts_df.groupBy(
        file_col, (F.col("place") + 1).alias("place")
    ).agg(
        F.max("column_name").alias("column_name"),
        *[F.sum(name).alias(name) for name in cols_to_count],
    )
    return position_counts_df.groupBy(file_col, "column_name").agg(
        F.min("place").alias("place"),
        *[F.min_by(name, "place").alias(name) for name in cols_to_count],
    )


def infer_types(records_df: DataFrame, file_col: str, by: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that parses all of a column's values, or ``empty`` if it has no values.

    Set ``by`` to ``[file_col]`` to infer types per file, or leave it empty to infer them across all files.
    """
    count_cols = [
        "value_count",
        *[f"{field_type.name}_count" for field_type in INFERRED_TYPES],
    ]
    counts_df = (
        _column_counts(records_df, file_col, INFERRED_TYPES)
        .groupBy(*by, "column_name")
        .agg(
            F.min("place").alias("place"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )
    inferred_type = F.when(counts_df.value_count == 0, "empty")
    for field_type in INFERRED_TYPES:
        inferred_type = inferred_type.when(
            counts_df[f"{field_type.name}_count"] == counts_df.value_count,
            field_type.name,
        )
    return counts_df.withColumn("inferred_type", inferred_type.otherwise(TEXT.name))


def detect_header_drift(
    records_df: DataFrame, file_col: str, expected_cols: Sequence[str]
) -> DataFrame:
    """Report schema drift from ``expected_cols`` for each file and column, along with the column's value count."""
    expected_names = nested_literal(list(expected_cols))
    expected_df = (
        records_df.filter("is_header")
        .select(file_col, F.explode(expected_names).alias("column_name"))
        .distinct()
    )
    columns_df = _column_counts(records_df, file_col).join(
        expected_df, [file_col, "column_name"], "full"
    )
    expected_position = F.nullif(
        F.array_position(expected_names, F.col("column_name")), F.lit(0)
    ).cast("int")
    return columns_df.withColumn("expected_place", expected_position).selectExpr(
        file_col,
        "column_name",
        "expected_place",
        "place AS actual_place",
        """CASE WHEN place IS NULL THEN 'absent' WHEN expected_place IS NULL THEN 'extra'
                WHEN place = expected_place THEN 'same' ELSE 'moved' END AS drift""",
        "coalesce(value_count, 0) AS value_count",
    )
