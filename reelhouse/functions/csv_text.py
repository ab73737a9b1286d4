"""Strict parsing of individual CSV records.

Spark's CSV reader silently repairs broken quoting and pads short records. Such malformed records must
be quarantined instead, so records are parsed with regular expressions. The patterns never backtrack,
which keeps matching linear and avoids stack overflows on very long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content of a quoted field: any characters, with quotes escaped by doubling.
QUOTED_CONTENT_PATTERN = r'(?>[^"]*)(?:""(?>[^"]*))*+'

_FIELD_PATTERN = rf'(?>"{QUOTED_CONTENT_PATTERN}"|(?!")[^,\r\n]*)'


def has_field_count(record: Column, num_fields: Column) -> Column:
    """Check whether the record has exactly ``num_fields`` fields, all well-formed. Cheaper than splitting it."""
    pattern = F.concat(
        F.lit(rf"\A(?:{_FIELD_PATTERN},){{"), num_fields.cast("string"), F.lit(r"}+\z")
    )
    # Unlike rlike, regexp_instr recompiles a non-literal pattern only when it changes.
    return F.regexp_instr(F.concat(record, F.lit(",")), pattern) > 0


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them, stopping before the first malformed field."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def is_fully_parsed(fields: Column, record: Column) -> Column:
    """Check whether the ``fields`` returned by :func:`split_fields` cover the entire record."""
    return (F.size(fields) > 0) & (
        F.octet_length(F.array_join(fields, ",")) == F.octet_length(record)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = F.substr(field.cast("binary"), F.lit(2), F.octet_length(field) - 2).cast(
        "string"
    )
    return F.when(
        F.startswith(field, F.lit('"')), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def as_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only when necessary."""
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.rlike('[",\r\n]'), quoted_text).otherwise(text)


def strip_bom(text: Column) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM), if present."""
    return F.when(
        F.startswith(text, F.lit("\ufeff")), F.substr(text, F.lit(2))
    ).otherwise(text)


def parse_header(header: Column) -> Column:
    """Return the column names in a header record, or an empty array if it is malformed."""
    fields = split_fields(header)
    return F.when(
        is_fully_parsed(fields, header), F.transform(fields, unquote)
    ).otherwise(F.array())
