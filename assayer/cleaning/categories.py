"""Map spelling variants in categorical columns to their approved values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from assayer.functions.text import trim_and_lower
from assayer.operators.cells import COLUMN_NO
from assayer.operators.lookups import Lookup
from assayer.rules.lists import ApprovedValues
from assayer.tables import TableColumn


def standardise_categories(
    columns: Sequence[TableColumn], approved_values: ApprovedValues
) -> DataFrame:
    """Return the table with the given columns mapped to approved values and a ``<column>_state`` added for each.

    Matching ignores case and surrounding spaces, and approved values take precedence over aliases.
    The state is ok, missing, unknown or ambiguous. Unless it is ok, the value is set to null rather than guessed.
    """
    category_lookup = Lookup(
        _build_category_lookup(approved_values.entries_for(columns)),
        [COLUMN_NO, "spelling"],
    )
    df = columns[0].table.frame
    for column_no, column in enumerate(columns):
        state = when(column.value.isNull(), "missing").otherwise(
            coalesce("_state", lit("unknown"))
        )
        df = (
            category_lookup.join(
                df, "left", on=[lit(column_no), trim_and_lower(column.value)]
            )
            .withColumns({column.name: col("_approved"), f"{column.name}_state": state})
            .drop("_approved", "_state")
        )
    return df


def _build_category_lookup(entries_df: DataFrame) -> DataFrame:
    """Return one row per column and normalised spelling, with its approved value if the match is unambiguous."""
    aliases = (
        "coalesce(aliases, array())" if "aliases" in entries_df.columns else "array()"
    )
    spellings_df = entries_df.selectExpr(
        COLUMN_NO,
        "value",
        f"posexplode(array_prepend({aliases}, value)) AS (place, spelling)",
    )
    min_value, max_value = (
        expr(f"coalesce({agg}(value) FILTER (WHERE place = 0), {agg}(value))")
        for agg in ("min", "max")
    )
    return (
        spellings_df.filter("spelling IS NOT NULL")
        .groupBy(COLUMN_NO, trim_and_lower(col("spelling")).alias("spelling"))
        .agg(
            when(min_value == max_value, min_value).alias("_approved"),
            when(min_value == max_value, "ok").otherwise("ambiguous").alias("_state"),
        )
    )
