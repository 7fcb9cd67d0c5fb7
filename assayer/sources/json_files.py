"""Read JSON input whose part files are documents or JSON Lines, and whose records may differ in schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    schema_of_variant_agg,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from assayer.functions.json_text import json_elements, parse_strict_json_object
from assayer.operators.frames import with_computed_once
from assayer.session import pin

CORRUPT_RECORD = "_corrupt_record"
RESCUED_RECORD = "_rescued_record"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BIGINT_DIGITS = 18


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON into one row per record, inferring the schema from all records.

    A file that is a single JSON array or object is read as a document, and any other file line by line. A line or
    element that is not one complete object becomes a row of nulls with its raw text in ``_corrupt_record``.

    Each field takes its most common structure (object, array or scalar). If that is an object or array, mismatched
    values become null and the raw record is kept in ``_rescued_record``, so no data is silently dropped.
    """
    file_path = col("_metadata.file_path").alias("piece")
    raw_df = spark.read.text(path).select(file_path, "value")
    profile, candidate_paths = _profile_json(raw_df)
    if candidate_paths:
        raw_df = pin(
            raw_df.filter(~col("piece").isin(candidate_paths)).union(
                _read_document_records(spark, path, candidate_paths)
            )
        )
        profile, _ = _profile_json(raw_df)

    parsed_df = _parsed(raw_df)
    record = col("record")
    schema = _resolve_storage_type(
        _parse_variant_schema(profile.shape), parsed_df.select(record.alias("value"))
    )
    if not isinstance(schema, StructType):
        return parsed_df.select(
            when(record.isNull(), col("value")).alias(CORRUPT_RECORD)
        )
    error_columns = (
        {CORRUPT_RECORD: when(record.isNull(), col("value"))} if profile.broken else {}
    )
    if "VARIANT" in profile.shape:
        rescue_schema = StructType([*schema, StructField(RESCUED_RECORD, StringType())])
        reparsed = from_json(
            "value", rescue_schema, {"columnNameOfCorruptRecord": RESCUED_RECORD}
        )
        error_columns[RESCUED_RECORD] = when(
            record.isNotNull(), reparsed[RESCUED_RECORD]
        )
    return parsed_df.withColumns(
        {"fields": record.try_cast(schema), **error_columns}
    ).select("fields.*", *error_columns)


def _parsed(raw_df: DataFrame) -> DataFrame:
    """Drop blank rows and add a ``record`` variant column, which is null unless the text is one complete object."""
    text = col("value")
    record = when(text.contains("}"), parse_strict_json_object(text))
    return with_computed_once(raw_df.filter(text.rlike(r"\S")), record=record)


def _profile_json(raw_df: DataFrame) -> tuple[Row, list[str]]:
    """Return an overall profile and the paths of files that may be JSON documents, computed in one pass.

    The profile holds the merged schema of all objects (``shape``) and the corrupt record count (``broken``).
    No two adjacent lines of a document are complete objects, so only files of mostly corrupt lines are candidates.
    """
    scoped_df = _parsed(raw_df).withColumn("scope", explode(array("piece", lit(None))))
    stats_df = scoped_df.groupBy("scope").agg(
        F.count("record").alias("complete"),
        expr("count_if(record IS NULL) AS broken"),
        expr("schema_of_variant_agg(IF(scope IS NULL, record, NULL)) AS shape"),
    )
    stats_by_scope = {
        row.scope: row
        for row in stats_df.filter("scope IS NULL OR broken > complete").collect()
    }
    return stats_by_scope.pop(None, Row(broken=0, shape="VOID")), list(stats_by_scope)


def _read_document_records(
    spark: SparkSession, path: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read each file as raw records: the elements of a single array, a single object, or otherwise its lines.

    A document cannot be split before it is read, so its records are rebalanced across tasks right afterwards.
    """
    files_df = spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("piece"), "value"
    )
    text = col("value")
    documents_df = files_df.filter(col("piece").isin(file_paths)).withColumn(
        "value", btrim(text, lit("\ufeff \t\r\n"))
    )
    elements = transform(
        from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
        lambda element: coalesce(element, lit("null")),
    )
    contents = when(
        _is_single_json_value(text),
        when(text.startswith("["), elements).otherwise(array(text)),
    )
    records = explode(contents.otherwise(split(text, "[\r\n]")))
    return documents_df.select("piece", records.alias("value")).hint("rebalance")


def _is_single_json_value(text: Column) -> Column:
    """Validate like :func:`~assayer.functions.json_text.parse_strict_json`, without the variant size limit."""
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel


def _parse_variant_schema(ddl: str) -> DataType:
    return DataType.fromDDL(
        re.sub("(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", ddl)
    )


def _resolve_storage_type(dtype: DataType, df: DataFrame) -> DataType:
    """Return a storable type for the variants in ``value``. The data is rescanned only where types conflict."""
    value = col("value")

    def resolve_child(child_type: DataType, child: Column) -> DataType:
        return _resolve_storage_type(
            child_type,
            (
                df.select(child.alias("value"))
                if "variant" in child_type.simpleString()
                else df
            ),
        )

    if isinstance(dtype, VariantType):
        kind = regexp_extract(
            schema_of_variant(value), "^(OBJECT|ARRAY|VOID)", 1
        ).alias("kind")
        kind_stats_df = (
            df.groupBy(kind)
            .agg(F.count("*"), schema_of_variant_agg(value))
            .filter("kind != 'VOID'")
        )
        _, most_common_kind, ddl = max(
            (count, name, ddl) for name, count, ddl in kind_stats_df.collect()
        )
        return (
            _resolve_storage_type(_parse_variant_schema(ddl), df)
            if most_common_kind
            else StringType()
        )
    if isinstance(dtype, StructType):
        members = value.try_cast("map<string, variant>")
        fields = [
            StructField(field.name, resolve_child(field.dataType, members[field.name]))
            for field in dtype
        ]
        return StructType(fields) if fields else StringType()
    if isinstance(dtype, ArrayType):
        return ArrayType(
            resolve_child(dtype.elementType, explode(json_elements(value)))
        )
    if isinstance(dtype, DecimalType) and (
        dtype.scale or dtype.precision <= _BIGINT_DIGITS
    ):
        return DoubleType()
    return StringType() if isinstance(dtype, NullType) else dtype
