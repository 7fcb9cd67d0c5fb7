"""Check that a column is monotonically increasing or decreasing in a given sort order."""

from __future__ import annotations

from collections.abc import Sequence
from operator import ge, gt, le, lt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from assayer.operators.ordering import find_sequence_violations
from assayer.tables import TableColumn


def find_order_violations(
    column: TableColumn,
    along: Sequence[TableColumn],
    partition_by: Sequence[TableColumn] = (),
    decreasing: bool = False,
    strictly: bool = False,
) -> DataFrame:
    """Return the rows whose value breaks monotonicity relative to the previous row.

    Each ``partition_by`` group, or the whole table by default, is sorted by ``along``. Equal values pass
    unless ``strictly`` is set. Ties in ``along`` are sorted by value in the expected direction, and rows
    with a null or NaN in any of these columns are excluded. The result has the ``partition_by`` columns,
    ``table_name``, ``row_key``, ``failed_value``, ``previous_key`` and ``previous_value``.
    """
    table = column.table
    required_columns = dict.fromkeys([*partition_by, *along, column, table.row_key])
    aliases = {col: f"column_{i}" for i, col in enumerate(required_columns)}
    value_col = aliases[column]
    key_col = aliases[table.row_key]

    df = table.frame.select(*[col.value.alias(alias) for col, alias in aliases.items()])
    is_violation = (ge if strictly else gt) if decreasing else (le if strictly else lt)
    violations_df = find_sequence_violations(
        df.dropna(subset=[aliases[col] for col in (*partition_by, *along, column)]),
        keys=[aliases[col] for col in partition_by],
        order=[*[aliases[col] for col in along], value_col, key_col],
        offends=lambda previous: is_violation(F.col(value_col), previous[value_col]),
        descending=[value_col] if decreasing and column not in along else [],
    )
    return violations_df.select(
        *[F.col(aliases[col]).alias(col.name) for col in partition_by],
        lit(table.name).alias("table_name"),
        F.col(key_col).alias("row_key"),
        F.col(value_col).alias("failed_value"),
        F.col("previous")[key_col].alias("previous_key"),
        F.col("previous")[value_col].alias("previous_value"),
    )
