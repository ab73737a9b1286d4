"""Parse names from multi-valued silver fields and report malformed values that would pollute the dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import matching_labels
from reelhouse.functions.lists import (
    parse_comma_separated_names,
    parse_json_names,
    list_names,
    looks_like_json,
    extract_names,
)
from reelhouse.model import LIST_FIELDS, NESTED_FIELDS
from reelhouse.sources.lake import open_silver
from reelhouse.sources.tables import read_table


def _read_list_texts(spark: SparkSession, folder: str) -> DataFrame:
    unpivoted = (
        open_silver(spark, folder)
        .read()
        .unpivot("row_id", LIST_FIELDS, "field", "list_text")
    )
    return unpivoted.filter("list_text IS NOT NULL")


def _explode_names(fields: DataFrame, names: Column | str) -> DataFrame:
    exploded = fields.select(
        "row_id", "field", F.posexplode(names).alias("place", "name")
    )
    return exploded.withColumn("place", exploded.place + 1)


def parse_list_text(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the three list fields into one row per name, whether encoded as JSON or comma-separated text."""
    return _explode_names(
        _read_list_texts(spark, folder), list_names(F.col("list_text"))
    )


def parse_list_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the array and struct fields of a silver extract into one row per name."""
    silver = read_table(spark, folder, "silver_movies")
    name_columns = {
        field: extract_names(silver[field], silver.schema[field].dataType)
        for field in NESTED_FIELDS
    }
    return _explode_names(
        silver.withColumns(name_columns).unpivot(
            "row_id", NESTED_FIELDS, "field", "names"
        ),
        "names",
    )


def list_parse_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Find list values with malformed JSON (which falls back to comma splitting), duplicate names or no names."""
    text = F.col("list_text")
    json_names = F.col("from_json")
    names = F.col("names")
    defects = matching_labels(
        {
            "broken_structure": looks_like_json(text) & json_names.isNull(),
            "repeated_name": F.size(F.array_distinct(names)) < F.size(names),
            "no_names": F.size(names) == 0,
        }
    )
    parsed = _read_list_texts(spark, folder).withColumn(
        "from_json", parse_json_names(text)
    )
    return parsed.withColumn(
        "names", F.coalesce(json_names, parse_comma_separated_names(text))
    ).select(
        "row_id",
        "field",
        F.explode(defects).alias("defect"),
        text,
        F.size(names).alias("name_count"),
    )
