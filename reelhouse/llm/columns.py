"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelhouse.functions.columns import quoted
from reelhouse.llm.texts import chunks


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that does not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a uniform value in [0, 1) that is deterministic across reruns and task retries."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *keys), 11
    ) / float(1 << 53)


def with_arrow_columns(
    df: DataFrame, schema: str, func: Callable[..., Sequence], *input_cols: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``input_cols`` as Arrow arrays.

    ``func`` returns one sequence per output column and is called on chunks of about 1 MB of the first input. Only the
    input columns are sent to Python, and only once, regardless of how the new columns are filtered or used downstream.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        struct_arrays = []
        for chunk in chunks(arrays[0]):
            results = func(*(array[chunk] for array in arrays))
            field_arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            struct_arrays.append(
                pa.StructArray.from_arrays(field_arrays, fields=fields)
            )
        return pa.concat_arrays(struct_arrays)

    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in output_schema.names
    ]
    # The inline generator blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(process_batch, output_schema)(*input_cols))),
    )
