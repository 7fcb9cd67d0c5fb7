"""Quoting helpers for generated SQL and regex patterns for parsing user-supplied SQL."""

from __future__ import annotations

import re

# Spark SQL string literals: raw literals end at the next quote, regular ones support backslash escapes.
SINGLE_QUOTED = r"\b[rR]'[^']*'|'(?:[^'\\]++|\\[\s\S])*+'"
DOUBLE_QUOTED = r'\b[rR]"[^"]*"|"(?:[^"\\]++|\\[\s\S])*+"'
BACK_QUOTED = r"`[^`]*`"


def quote_name(name: str) -> str:
    """Quote a column or table name as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote each part of a qualified ``schema.table`` name."""
    return ".".join(quote_name(part) for part in name.split("."))


def quote_name_if_needed(name: str) -> str:
    """Quote a column name only when necessary, to keep generated SQL readable."""
    return name if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) else quote_name(name)


def quote_text(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return escape_variable_substitution(
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def escape_variable_substitution(sql: str) -> str:
    """Escape ``${...}``, which Spark would replace with a config value or environment variable, even in a literal."""
    return sql.replace("${", "$\\{")


def to_double_literal(number: float) -> str:
    """Format a number as a SQL double that round-trips exactly, including NaN and infinities."""
    return f"CAST('{float(number)!r}' AS DOUBLE)"
