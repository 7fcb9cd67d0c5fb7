"""Cleaning expressions in PySpark's call form, such as ``when(amount < 0, None).otherwise(col("amount"))``.

Language models like to answer in this form. The text is parsed but never run as Python: each allowed piece of
syntax is looked up in the tables below, and anything else is refused.
"""

from __future__ import annotations

import ast
import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, positive, rlike, when

from assayer.cleaning.expressions import ALLOWED_FUNCTIONS
from assayer.tables import Table, TableColumn, list_columns

ALLOWED_CALLS = {
    name: runs
    for name, runs in ALLOWED_FUNCTIONS.items()
    if not name.startswith("try_")
}
ALLOWED_METHODS = ("when", "otherwise", "isNull", "isNotNull", "isin", "between")
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: operator.truediv,
    ast.Mod: operator.mod,
    ast.Pow: operator.pow,
    ast.USub: operator.neg,
    ast.UAdd: positive,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.BitAnd: operator.and_,
    ast.BitOr: operator.or_,
    ast.Invert: operator.invert,
}


def called_expression(text: str, table: Table) -> Column:
    """The expression as a column; raises ``ValueError`` or ``SyntaxError`` unless all of it is allowed."""
    columns = {
        column.name.lower(): column
        for column in list_columns([table], with_fields=True)
    }
    return _ast_to_column(ast.parse(text.strip(), mode="eval").body, columns)


def _ast_to_column(node: ast.expr, columns: Mapping[str, TableColumn]) -> Column:
    def each(*nodes: ast.expr) -> list[Column]:
        return [_ast_to_column(inner, columns) for inner in nodes]

    match node:
        case ast.Constant(str() | int() | float() | None as value):
            return lit(value)
        case ast.Name(name):
            if name.lower() not in columns:
                raise ValueError(f"There is no column {name}")
            return columns[name.lower()].value
        case ast.UnaryOp(sign, operand) if type(sign) in OPERATORS:
            return OPERATORS[type(sign)](*each(operand))
        case ast.BinOp(left, sign, right) | ast.Compare(left, [sign], [right]) if (
            type(sign) in OPERATORS
        ):
            return OPERATORS[type(sign)](*each(left, right))
        case ast.Call(ast.Attribute(ast.Name("F"), name), arguments, []):
            return _ast_to_column(ast.Call(ast.Name(name), arguments, []), columns)
        case ast.Call(ast.Name("col"), [ast.Constant(str(name))], []):
            return _ast_to_column(ast.Name(name), columns)
        case ast.Call(ast.Name("lit"), [value], []):
            return _ast_to_column(value, columns)
        case ast.Call(ast.Name("when"), [condition, value], []):
            return when(*each(condition, value))
        case ast.Call(ast.Name(name), [ast.Constant(str(first)), *others], []) if (
            first.lower() in columns
        ):
            # As in PySpark, trim("city") is about the column. Read as text, it would overwrite every value.
            return _ast_to_column(
                ast.Call(ast.Name(name), [ast.Name(first), *others], []), columns
            )
        case ast.Call(ast.Name(name), arguments, []) if name in ALLOWED_CALLS:
            return call_function(ALLOWED_CALLS[name], *each(*arguments))
        case ast.Call(ast.Attribute(owner, "cast"), [ast.Constant(str(type_name))], []):
            return _ast_to_column(owner, columns).cast(type_name)
        case ast.Call(ast.Attribute(owner, "rlike"), [pattern], []):
            return rlike(*each(owner, pattern))
        case ast.Call(
            ast.Attribute(owner, "isin"),
            [ast.List(values) | ast.Tuple(values) | ast.Set(values)],
            [],
        ):
            return _ast_to_column(owner, columns).isin(each(*values))
        case ast.Call(ast.Attribute(owner, name), arguments, []) if (
            name in ALLOWED_METHODS
        ):
            return getattr(_ast_to_column(owner, columns), name)(*each(*arguments))
    raise ValueError(f"A cleaning expression cannot hold {ast.unparse(node)}")
