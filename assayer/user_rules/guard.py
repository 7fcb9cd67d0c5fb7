"""Statically validate user-defined SQL conditions without executing them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from assayer.functions.sql_text import (
    BACK_QUOTED,
    DOUBLE_QUOTED,
    SINGLE_QUOTED,
    quote_text,
)
from assayer.tables import Table

ACCEPTED = "accepted"

_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def _keyword_pattern(*keywords: str) -> str:
    return rf"(?<!{_WORD_CHAR})(?:{'|'.join(keywords)})(?!{_WORD_CHAR})"


_COMMENT_OR_SEMICOLON = r";|--|/\*"
_QUERY_KEYWORD = _keyword_pattern(
    "select", "from", "join", "having", "over", "union", r"(?:group|order)\s+by"
)
_SUBQUERY = (
    _keyword_pattern("select")
    + r"|\(\s*"
    + _keyword_pattern("from", "table", "values", "with")
)
_INDIRECT_CALL = _keyword_pattern("identifier", "reflect", "try_reflect", "java_method")


class ValidationPolicy(NamedTuple):
    """Regexes for ``forbidden`` syntax and for the quoted text that is treated as code when checking for it."""

    forbidden: str
    searched_quotes: str


# On submission, reject any query-level keyword outside single quotes.
SUBMISSION_POLICY = ValidationPolicy(
    f"{_COMMENT_OR_SEMICOLON}|{_QUERY_KEYWORD}", f"{DOUBLE_QUOTED}|{BACK_QUOTED}"
)
# On execution, reject all forms of subquery and Java calls, regardless of how the rule entered the table.
EXECUTION_POLICY = ValidationPolicy(
    f"{_COMMENT_OR_SEMICOLON}|{_SUBQUERY}|{_INDIRECT_CALL}", BACK_QUOTED
)
# Model-generated conditions are submitted and executed in one step, so both policies apply.
MODEL_OUTPUT_POLICY = ValidationPolicy(
    f"{SUBMISSION_POLICY.forbidden}|{EXECUTION_POLICY.forbidden}",
    SUBMISSION_POLICY.searched_quotes,
)

# A condition is encoded as a string of these token classes. Columns become "c" and all other tokens are dropped.
_TOKEN_CLASSES = {
    "(": ("(", "["),
    "(k": ("case",),
    ")": (")", "]", "end"),
    "=": ("<", ">", "=", "like", "ilike", "rlike", "regexp", "in", "distinct"),
    "b": ("between",),
    "a": ("and",),
    "w": ("when",),
    ",": (",", "or", "then", "else"),
}
_OPERAND = "[^(),aw]*"
# Matches columns on both sides of a comparison, or in both a CASE operand and one of its WHEN values.
_TWO_COLUMN_COMPARISON = f"c{_OPERAND}[=b]{_OPERAND}c|k{_OPERAND}c[^()]*w{_OPERAND}c"


def validate_rules(
    rules_df: DataFrame,
    tables: Sequence[Table],
    policy: ValidationPolicy = SUBMISSION_POLICY,
) -> DataFrame:
    """Add a ``verdict`` for each ``rule``: empty, forbidden, no_column, two_columns or accepted.

    Accepted rules also get the sorted, lower-case arrays ``required_columns`` and ``eligible_tables``.
    A rule with a ``table_name`` applies only to that table.
    Validation is case-insensitive and ignores single-quoted literals. It does not check syntax or types.
    """
    columns_by_table = {
        table.name.lower(): [name.lower() for name in table.frame.columns]
        for table in tables
    }
    known_columns = sorted(
        {name for names in columns_by_table.values() for name in names}
    )

    # Match all quote styles in one pass so that an apostrophe inside other quotes cannot hide the code after it.
    without_literals = regexp_replace(
        "rule", f"({policy.searched_quotes})|{SINGLE_QUOTED}|{DOUBLE_QUOTED}", "$1 "
    )
    words = regexp_extract_all("_code", lit(f"{_WORD_CHAR}+"), 0)
    verdict = (
        when(col("rule").isNull() | ~col("rule").rlike(r"\S"), "empty")
        .when(col("_code").rlike(policy.forbidden), "forbidden")
        .when(size("_used") == 0, "no_column")
        .when(_compares_two_columns(col("_code"), known_columns), "two_columns")
        .otherwise(ACCEPTED)
    )
    matching_tables_sql = ", ".join(
        f"IF(size(array_except(_used, {_string_array_sql(names)})) = 0, {quote_text(table)}, NULL)"
        for table, names in sorted(columns_by_table.items())
    )
    target_sql = (
        "coalesce(lower(table_name), _table)"
        if "table_name" in rules_df.columns
        else "_table"
    )
    eligible_tables = expr(
        f"filter(CAST(array({matching_tables_sql}) AS ARRAY<STRING>), _table -> _table = {target_sql})"
    )
    is_accepted = col("verdict") == ACCEPTED
    return (
        rules_df.withColumn("_code", lower(without_literals))
        .withColumn(
            "_used",
            sort_array(array_intersect(words, expr(_string_array_sql(known_columns)))),
        )
        .withColumn("verdict", verdict)
        .withColumn("required_columns", when(is_accepted, col("_used")))
        .withColumn("eligible_tables", when(is_accepted, eligible_tables))
        .drop("_code", "_used")
    )


def _string_array_sql(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(quote_text, values))}) AS ARRAY<STRING>)"


def _compares_two_columns(code: Column, known_columns: Sequence[str]) -> Column:
    """Check whether any comparison references a column in both operands.

    Brackets and CASE...END blocks are reduced innermost first: each is checked, then collapsed to a column token if it
    contained a column. A match is encoded as ``!``.
    """

    def classify_token(token: Column) -> Column:
        branches = [
            when(token.isin(*tokens), token_class)
            for token_class, tokens in _TOKEN_CLASSES.items()
        ]
        return coalesce(
            when(array_contains(expr(_string_array_sql(known_columns)), token), "c"),
            *branches,
        )

    def reduce_innermost(encoded: Column, _: Column | None = None) -> Column:
        normalized = regexp_replace(encoded, f"b({_OPERAND})a", "=$1")
        collapsed = regexp_replace(normalized, r"\([^()c]*+(c?)[^()]*+\)", "$1")
        return when(normalized.rlike(_TWO_COLUMN_COMPARISON), "!").otherwise(collapsed)

    token_classes = transform(
        regexp_extract_all(code, lit(rf"{_WORD_CHAR}+|->|\S"), 0), classify_token
    )
    reduced = aggregate(
        F.filter(token_classes, lambda x: x == ")"),
        array_join(token_classes, ""),
        reduce_innermost,
    )
    return transform(array(translate(reduced, "()", "")), reduce_innermost)[0] == "!"
