"""Conform loosely typed input to a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from assayer.functions.json_text import json_field, parse_strict_json
from assayer.functions.parsing import TYPE_PARSERS, is_full_match, parse_boolean
from assayer.functions.text import blank_to_null
from assayer.operators.frames import with_computed_once
from assayer.tables import MissingColumnError, Table

LOADED = "loaded"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class DeclaredField:
    """A field of a delimited line, with its type and an optional regex that further restricts its values."""

    name: str
    type_name: str
    pattern: str | None = None

    def read(self, text: Column) -> Column:
        value = TYPE_PARSERS[self.type_name](text)
        return when(is_full_match(text, self.pattern), value) if self.pattern else value


def parse_lines(
    df: DataFrame,
    line_column: str,
    fields: Sequence[DeclaredField],
    separator: str = ",",
) -> DataFrame:
    """Split unquoted lines into typed fields and add ``status`` and ``reason`` columns.

    Empty fields become null and empty lines are dropped. A line with the wrong field count or an
    invalid value is quarantined, with all typed fields set to null.
    """
    split_df = df.filter(col(line_column) != "").withColumn(
        "_parts", split(line_column, rf"\Q{separator}\E", -1)
    )
    raw_values = {
        field.name: blank_to_null(get("_parts", index))
        for index, field in enumerate(fields)
    }
    parsed_values = struct(
        *[field.read(raw_values[field.name]).alias(field.name) for field in fields]
    )
    non_empty_count = size(array_remove("_parts", ""))
    typed_df = with_computed_once(
        split_df, _values=parsed_values, _filled=non_empty_count, _count=size("_parts")
    )

    valid_count = sum(
        col("_values")[name].isNotNull().cast("int") for name in raw_values
    )
    reason = when(col("_count") != len(fields), "field_count").when(
        valid_count < col("_filled"), "bad_value"
    )
    is_valid = col("reason").isNull()
    return typed_df.withColumn("reason", reason).select(
        *df.columns,
        when(is_valid, LOADED).otherwise(QUARANTINED).alias("status"),
        "reason",
        *[when(is_valid, col("_values")[name]).alias(name) for name in raw_values],
    )


_TEXT_READERS: dict[str, Callable[[Column], Column]] = {
    **TYPE_PARSERS,
    "boolean": lambda text: parse_boolean(text, ["true"], ["false"]),
}


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the given columns and nested fields, cast to the given types. Missing or invalid values become null.

    A single invalid value widens a column's inferred type. This recovers the valid values in the declared type.
    """
    table = Table("inferred", df)
    return df.select(
        *[
            _conform_column(table, name, dtype).alias(name.rpartition(".")[2])
            for name, dtype in types.items()
        ]
    )


def explode_with_position(
    df: DataFrame, array_column: str, position_column: str, element_column: str
) -> DataFrame:
    """Explode an array column with 1-based positions. Rows with a null or empty array are kept, with nulls.

    A column that was stored as a string, because most of its values are not arrays, is parsed as JSON.
    """
    dtype = df.schema[array_column].dataType if array_column in df.columns else None
    if not isinstance(dtype, ArrayType | StringType):
        return df
    values = (
        col(array_column)
        if isinstance(dtype, ArrayType)
        else parse_strict_json(col(array_column)).try_cast("array<string>")
    )
    return df.select(
        "*", posexplode_outer(values).alias(position_column, element_column)
    ).withColumn(position_column, col(position_column) + 1)


def _conform_column(table: Table, name: str, type_name: str) -> Column:
    try:
        column = table.column(name)
    except MissingColumnError:
        parent, _, field = name.partition(".")
        if field and (parent, "string") in table.frame.dtypes:
            return _TEXT_READERS[type_name](
                json_field(parse_strict_json(table.column(parent).value), field)
            )
        return lit(None).cast(type_name)
    value = column.value
    if column.type_name == type_name:
        return value
    if column.is_numeric and type_name == "double":
        return value.cast("double")
    if (column.is_numeric and type_name in ("int", "bigint")) or (
        column.is_timestamp and type_name == "date"
    ):
        return when(value.try_cast(type_name) == value, value.try_cast(type_name))
    return _TEXT_READERS[type_name](value.cast("string"))
