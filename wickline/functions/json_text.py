"""Strict parsing of JSON strings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from wickline.session import evaluate_once

_SENTINEL = "_seal"


def _sentinel_spec(
    schema: DataType,
) -> tuple[DataType, str, str, Callable[[Column], Column]]:
    """Return a common type for value and sentinel, and the sentinel's JSON prefix, suffix and getter."""
    if isinstance(schema, StructType):
        return (
            schema.add(_SENTINEL, "long"),
            f'{{"{_SENTINEL}":',
            "}",
            lambda item: item[_SENTINEL],
        )
    if isinstance(schema, ArrayType):
        return schema, "[", "]", lambda item: json_integer(F.get(item, 0))
    return schema, "", "", json_integer


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, schema: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``, giving null unless it is exactly one complete JSON value.

    ``schema`` is a struct, a variant or an array of variants. ``from_json`` ignores trailing
    content and partially parses truncated input, so the text is wrapped in a two-element array
    that ends with a sentinel. The sentinel is the text's own hash, which the text cannot contain,
    so the input cannot forge it and close the array early.
    """
    element_type, prefix, suffix, get_sentinel = _sentinel_spec(
        DataType.fromDDL(schema)
    )
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), sentinel, F.lit(f"{suffix}]")
    )
    items = F.from_json(
        wrapped, ArrayType(element_type), {"allowSingleQuotes": "false"}
    )
    is_complete = (F.size(output_col) == 2) & (
        get_sentinel(F.get(output_col, 1)) == F.col(_SENTINEL)
    )
    parsed_df = evaluate_once(df, **{output_col: items, _SENTINEL: sentinel})
    return parsed_df.withColumn(
        output_col, F.when(is_complete, F.get(output_col, 0))
    ).drop(_SENTINEL)


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a JSON integer from a variant, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
