"""Extract names from multi-valued fields stored as delimited strings, JSON, arrays, structs or maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from reelhouse.functions.columns import nested_literal, evaluate_once

# Unicode whitespace and the four information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_NAME_CHAR_PATTERN = r"[^,\p{IsWhite_Space}\x1c-\x1f]"
_TRIMMED_ITEM_PATTERN = rf"{_NAME_CHAR_PATTERN}(?:[^,]*{_NAME_CHAR_PATTERN})?"
_JSON_START_PATTERN = r"\A[\p{IsWhite_Space}\x1c-\x1f]*+[\[{]"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def _empty_name_array() -> Column:
    return nested_literal([])


def _clean_names(raw_names: Column) -> Column:
    return F.filter(F.transform(raw_names, strip), lambda name: name != "")


def parse_comma_separated_names(text: Column) -> Column:
    """Split on commas into trimmed, non-blank names, preserving order and duplicates."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(_TRIMMED_ITEM_PATTERN), 0), _empty_name_array()
    )


def looks_like_json(text: Column) -> Column:
    """Check whether the string starts like a JSON array or object."""
    return text.rlike(_JSON_START_PATTERN)


def _parse_json_strict(text: Column) -> Column:
    """Parse a string as a variant, returning null unless the entire string is exactly one JSON value.

    Spark's parser ignores anything after the first value. The string is therefore wrapped in an array
    that ends with its own hash as a sentinel, which trailing content cannot imitate.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return evaluate_once(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def _extract_json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _extract_name_field(value: Column) -> Column:
    return F.try_variant_get(value, "$.name", "variant")


def _extract_variant_names(value: Column) -> Column:
    items = value.try_cast("array<variant>")
    item_names = _clean_names(
        F.transform(
            items, lambda x: _extract_json_string(F.coalesce(_extract_name_field(x), x))
        )
    )
    object_name = _extract_json_string(_extract_name_field(value))
    return F.coalesce(
        F.when(F.isnotnull(object_name), _clean_names(F.array(object_name))),
        evaluate_once(item_names, lambda names: F.when(F.size(names) > 0, names)),
    )


def parse_json_names(text: Column) -> Column:
    """Parse a JSON array of names or an object with a ``name``, else return null. Accepts single quotes."""
    json_text = F.replace(strip(text), F.lit("'"), F.lit('"'))
    return F.when(
        looks_like_json(text),
        evaluate_once(_parse_json_strict(json_text), _extract_variant_names),
    )


def list_names(text: Column) -> Column:
    """Parse the names in a list field as JSON, falling back to splitting on commas.

    The fallback treats the string literally, so ``[]`` is one name and ``Acme, Inc.`` is two.
    """
    return F.coalesce(parse_json_names(text), parse_comma_separated_names(text))


def _extract_name(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value
    if (
        isinstance(data_type, MapType)
        and data_type.keyType == data_type.valueType == StringType()
    ):
        return F.try_element_at(value, F.lit("name"))
    if isinstance(data_type, StructType) and "name" in data_type.names:
        if isinstance(data_type["name"].dataType, StringType):
            return value["name"]
    return F.lit(None).cast("string")


def extract_names(value: Column, data_type: DataType) -> Column:
    """Extract an array of names from a column of any type.

    Strings are parsed by :func:`list_names`. Arrays yield their strings or each element's ``name``, and
    structs and maps their ``name``; these are trimmed but never split. Other types yield an empty array.
    """
    if isinstance(data_type, StringType):
        return list_names(value)
    if isinstance(data_type, ArrayType):
        raw_names = F.transform(
            value, lambda item: _extract_name(item, data_type.elementType)
        )
    else:
        raw_names = F.array(_extract_name(value, data_type))
    return F.coalesce(_clean_names(raw_names), _empty_name_array())
