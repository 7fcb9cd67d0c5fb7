"""The small part of SQL that a cleaning expression may use.

Proposals come from people and from language models, so none is trusted: an expression is refused unless
every word in it is a column of the table, an allowed function, or part of CASE, an operator or a literal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from assayer.functions.sql_text import (
    BACK_QUOTED,
    DOUBLE_QUOTED,
    SINGLE_QUOTED,
    escape_variable_substitution,
)
from assayer.tables import Table, list_columns

# The allowed functions, and what runs in their place: a date that cannot be read becomes null.
ALLOWED_FUNCTIONS = {
    "trim": "trim",
    "lower": "lower",
    "upper": "upper",
    "regexp_replace": "regexp_replace",
    "coalesce": "coalesce",
    "round": "round",
    "to_date": "try_to_date",
    "try_to_date": "try_to_date",
}
_CASE_WORDS = "case when then else end"
_OPERATOR_WORDS = "and or not in is distinct from between like ilike rlike regexp escape div both leading trailing"
_LITERAL_WORDS = "null true false date timestamp timestamp_ntz interval"
_INTERVAL_UNITS = (
    "year years month months day days hour hours minute minutes second seconds"
)

_SYNTAX_KEYWORDS = frozenset(f"{_CASE_WORDS} {_OPERATOR_WORDS}".split())
_NON_CALLABLE_KEYWORDS = frozenset(f"{_LITERAL_WORDS} {_INTERVAL_UNITS}".split())

_TOKEN = re.compile(
    rf"{SINGLE_QUOTED}|{DOUBLE_QUOTED}|\b[0-9][\w.]*"
    r"|(?P<statement>;|--|/\*|::|\(\s*(?:from|select|table|values|with)\s+[\w`(*'\"])"
    rf"|(?P<word>\w+|{BACK_QUOTED})(?=(?P<call>\s*\()?)",
    re.IGNORECASE,
)


def is_noop_expression(text: str | None) -> bool:
    """Whether a proposal says that the column needs no cleaning."""
    return text is None or text.strip(" ").lower() == "none"


def checked_expression(text: str, table: Table) -> Column:
    """The expression as a column; raises ``ValueError`` if it reaches beyond the allowed SQL."""
    columns = list_columns([table], with_fields=True)
    names = {
        part.lower()
        for column in columns
        for part in (column.name, column.name.rpartition(".")[2])
    }

    def allowed(token: re.Match) -> str:
        if token["statement"]:
            raise ValueError(
                f"A cleaning expression cannot hold {token['statement']!r}"
            )
        word = (token["word"] or "").strip("`").lower()
        if not token["word"] or word in _SYNTAX_KEYWORDS:
            return token[0]
        if token["call"] and word not in ALLOWED_FUNCTIONS:
            raise ValueError(
                f"The function {word} is not one of {', '.join(ALLOWED_FUNCTIONS)}"
            )
        if (
            not token["call"]
            and word not in names
            and word not in _NON_CALLABLE_KEYWORDS
        ):
            raise ValueError(f"{table} has no column {word}")
        return ALLOWED_FUNCTIONS[word] if token["call"] else token[0]

    # As one of exactly three arguments, the text cannot be a list of expressions or carry an alias.
    return expr(
        f"IF(true, {escape_variable_substitution(_TOKEN.sub(allowed, text))}, NULL)"
    )
