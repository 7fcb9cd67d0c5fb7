"""Build language model prompts as a DataFrame that any batch inference service can process.

The rest of this package reads the model's responses, which are stored with the same ``task``,
``table_name`` and ``column_name`` as their requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    count,
    expr,
    format_string,
    inline,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import StringType

from assayer.cleaning.calls import ALLOWED_CALLS
from assayer.operators.cells import (
    COLUMN_NO,
    with_column_names,
    lookup_text_by_column_no,
    pad_missing_columns,
)
from assayer.operators.distinct import compute_column_statistics
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.operators.sampling import adaptive_sample
from assayer.profiling.columns import sample_values
from assayer.profiling.roles import ROLES
from assayer.tables import Table, list_columns

TABLE_PROMPTS = {
    "schema": "Which SQL type suits each column best? Answer with a JSON array of {column_name, inferred_data_type}.",
    "labels": f"Which of {', '.join(ROLES)} is each column? Answer with a JSON array of {{column_name, label}}.",
}
COLUMN_PROMPTS = {
    "anomaly": (
        "Which is the most relevant anomaly of this column: nulls, outliers or unusual values? "
        "Answer with one JSON object {reason, severity, confidence_score}; severity is Low, Medium or High."
    ),
    "cleaning": (
        f"Which PySpark expression of col, lit, when, operators, {', '.join(ALLOWED_CALLS)} cleans this column, or None? "
        "Answer with one JSON object {column_name, cleaning_expression, description, reason_if_skipped}."
    ),
}

REQUEST_SCHEMA = "task string, table_name string, column_name string, request string"
SAMPLE_REQUEST_SCHEMA = """
    table_name string, column_name string, data_type string, table_rows bigint, sample_rows bigint, sample_json string,
    request string
"""
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def build_sample_requests(table: Table) -> DataFrame:
    """Build one anomaly detection request per column from an adaptive sample. An empty table yields no requests.

    ``sample_json`` holds one object per sampled row, in the same order for all columns, up to the sample size limit.
    """
    sample = adaptive_sample(table)
    columns = sample.table.columns()
    json_objects = array(
        *[
            to_json(struct(column.value.alias(column.name)), _LOSSLESS_JSON_OPTIONS)
            for column in columns
        ]
    )
    cells_df = sample.table.frame.select(json_objects.alias("objects")).select(
        sha2(array_join("objects", ""), 256).alias("place"),
        posexplode("objects").alias(COLUMN_NO, "value"),
    )
    by_column = pad_missing_columns(cells_df, columns).groupBy(COLUMN_NO)
    context_df = by_column.agg(
        lookup_text_by_column_no(column.type_name for column in columns).alias(
            "data_type"
        ),
        lit(sample.table_rows).cast("bigint").alias("table_rows"),
        count("value").alias("sample_rows"),
        expr(
            "concat_ws('', '[', listagg(value, ',') WITHIN GROUP (ORDER BY place), ']') AS sample_json"
        ),
    )
    prompt_template = f"{COLUMN_PROMPTS['anomaly']}\nColumn: %s\nType: %s\nSample: %s"
    request = format_string(prompt_template, "column_name", "data_type", "sample_json")
    return with_column_names(context_df.filter("table_rows > 0"), columns).withColumn(
        "request", request
    )


def model_requests(tables: Sequence[Table]) -> DataFrame:
    """Build one ``request`` per task and table or column: a prompt, followed by JSON context on the next line.

    Column context includes real sample values, so it is as confidential as the source table.
    """
    return union_all(
        [_build_table_requests(tables), _build_column_requests(tables)]
    ).select("task", "table_name", "column_name", "request")


def _build_table_requests(tables: Sequence[Table]) -> DataFrame:
    schemas_df = create_local_dataframe(
        tables[0].spark,
        [
            (
                table.name,
                [(column.name, column.type_name) for column in table.columns()],
            )
            for table in tables
        ],
        "table_name string, columns array<struct<column_name: string, data_type: string>>",
    )
    return schemas_df.select("table_name", _explode_requests(TABLE_PROMPTS))


def _build_column_requests(tables: Sequence[Table]) -> DataFrame:
    columns = list_columns(tables)
    scalar_columns = [
        col.derive(f"to_json({col.sql})", StringType()) if col.is_nested else col
        for col in columns
    ]
    profiles_df = compute_column_statistics(scalar_columns).join(
        sample_values(scalar_columns), COLUMN_NO
    )
    context_df = with_column_names(
        profiles_df.withColumn(
            "data_type",
            lookup_text_by_column_no(column.type_name for column in columns),
        ),
        columns,
    )
    return context_df.select(
        "table_name", "column_name", _explode_requests(COLUMN_PROMPTS)
    )


def _explode_requests(prompts: dict[str, str]) -> Column:
    context_json = to_json(struct("*"))
    requests = [
        struct(
            lit(task).alias("task"),
            concat(lit(f"{prompt}\n"), context_json).alias("request"),
        )
        for task, prompt in prompts.items()
    ]
    return inline(array(*requests))
