"""Read CSV files with strict type inference: a column is cast only if every value matches the type's format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, upper, when

from assayer.functions.numbers import is_finite
from assayer.functions.parsing import is_full_match, parse_day, parse_timestamp
from assayer.functions.sql_text import quote_name

# Leading zeros and plus signs indicate codes or phone numbers and would be lost in a numeric cast.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
_FLOAT_PATTERN = f"{_INTEGER_PATTERN}(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?"
_MAX_SAFE_INTEGER = 2**53

_FLAG, _INT, _LONG, _HUGE, _FRACTION, _DAY, _TIME, _TEXT = (
    1 << bit for bit in range(8)
)

# Candidate types from narrowest to widest, each with a bitmask of the value types it can store losslessly.
_TYPE_MASKS = {
    "boolean": _FLAG,
    "int": _INT,
    "bigint": _INT | _LONG | _HUGE,
    "double": _INT | _LONG | _FRACTION,
    "date": _DAY,
    "timestamp_ntz": _DAY | _TIME,
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header as string columns. Short rows are padded and long rows are truncated."""
    return spark.read.csv(path, header=True, escape='"', mode="PERMISSIVE")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read with :func:`read_csv_text` and cast each column to its narrowest lossless type, inferred in one pass.

    Spark's built-in inference would read ``007`` as 7, ``2.5d`` as 2.5 and ``2024-03`` as a date.
    """
    df = read_csv_text(spark, path)
    columns = {name: col(quote_name(name)) for name in df.columns}
    if not columns:
        return df
    type_flags = df.select(
        *[bit_or(_infer_type_flag(column)) for column in columns.values()]
    ).first()
    return df.withColumns(
        {
            name: _cast_to_inferred_type(columns[name], flags)
            for name, flags in zip(columns, type_flags, strict=True)
        }
    )


def _infer_type_flag(text: Column) -> Column:
    as_bigint = text.try_cast("bigint")
    integer_flag = (
        when(text.try_cast("int").isNotNull(), _INT)
        .when(as_bigint.between(-_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER), _LONG)
        .when(as_bigint.isNotNull(), _HUGE)
        .otherwise(_TEXT)
    )
    is_float = is_full_match(text, _FLOAT_PATTERN) & is_finite(text.try_cast("double"))
    return (
        when(text.isNull(), 0)
        .when(is_full_match(text, _INTEGER_PATTERN), integer_flag)
        .when(is_float | text.isin("NaN", "Infinity", "-Infinity"), _FRACTION)
        .when(is_full_match(text, "(?i)true|false"), _FLAG)
        .when(parse_day(text).isNotNull(), _DAY)
        .when(parse_timestamp(text).isNotNull(), _TIME)
        .otherwise(_TEXT)
    )


def _cast_to_inferred_type(text: Column, flags: int | None) -> Column:
    type_name = next(
        (name for name, mask in _TYPE_MASKS.items() if flags and not flags & ~mask),
        "string",
    )
    return (upper(text) if type_name == "timestamp_ntz" else text).cast(type_name)
