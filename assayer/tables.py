"""Table and column abstractions used as inputs to rules, profiling and cleaning steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from assayer.functions.sql_text import quote_name

Item = TypeVar("Item")


class MissingColumnError(LookupError):
    """Raised when a table has no column with the requested name."""


@dataclass(frozen=True, eq=False)
class Table:
    """A DataFrame and the name used for it in reports.

    ``key`` is the column that identifies a row in reports. It defaults to the first column and need not be unique.
    """

    name: str
    frame: DataFrame
    key: str | None = None

    def __str__(self) -> str:
        return self.name

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def row_key(self) -> TableColumn:
        return self.column(self.key or self.frame.columns[0])

    def columns(self, *names: str) -> list[TableColumn]:
        """Return the named columns, or all top-level columns if no names are given."""
        return [self.column(name) for name in names] if names else list(self._top_level)

    def column(self, name: str, nested: bool = True) -> TableColumn:
        """Look up a column by case-sensitive name. With ``nested``, also resolve struct field paths like ``a.b``."""
        nested_fields = (
            field for parent in self._top_level if nested for field in parent.fields()
        )
        for column in chain(self._top_level, nested_fields):
            if column.name == name:
                return column
        raise MissingColumnError(f"Column {name} does not exist")

    @cached_property
    def _top_level(self) -> list[TableColumn]:
        return [
            TableColumn(self, field.name, field.dataType, quote_name(field.name))
            for field in self.frame.schema
        ]


@dataclass(frozen=True)
class TableColumn:
    """A table column or nested field, with the SQL expression that selects it."""

    table: Table
    name: str
    data_type: DataType
    sql: str

    def __str__(self) -> str:
        return f"{self.table.name}.{self.name}"

    @property
    def value(self) -> Column:
        return expr(self.sql)

    @property
    def label(self) -> tuple[str, str]:
        return self.table.name, self.name

    @property
    def type_name(self) -> str:
        """The declared type in lower case without spaces, such as ``decimal(12,2)``."""
        return self.data_type.simpleString().lower().replace(" ", "")

    @property
    def zoneless_type_name(self) -> str:
        """Like :attr:`type_name`, but with ``timestamp_ntz`` normalized to ``timestamp``."""
        return "timestamp" if self.is_timestamp else self.type_name

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType | VarcharType | CharType)

    @property
    def is_numeric(self) -> bool:
        return isinstance(self.data_type, NumericType)

    @property
    def is_timestamp(self) -> bool:
        return isinstance(self.data_type, TimestampType | TimestampNTZType)

    @property
    def is_temporal(self) -> bool:
        return self.is_timestamp or isinstance(self.data_type, DateType)

    @property
    def is_nested(self) -> bool:
        return isinstance(
            self.data_type, StructType | ArrayType | MapType | VariantType
        )

    def fields(self) -> list[TableColumn]:
        """Recursively list the fields of a struct column, named by their dotted paths."""
        if not isinstance(self.data_type, StructType):
            return []
        children = [
            TableColumn(
                self.table,
                f"{self.name}.{f.name}",
                f.dataType,
                f"{self.sql}.{quote_name(f.name)}",
            )
            for f in self.data_type.fields
        ]
        return [column for child in children for column in (child, *child.fields())]

    def require_text(self) -> TableColumn:
        if not self.is_text:
            raise TypeError(f"{self} is {self.type_name}, not text")
        return self

    def require_numeric(self) -> TableColumn:
        if not self.is_numeric:
            raise TypeError(f"{self} is {self.type_name}, not a number")
        return self

    def derive(self, sql: str, data_type: DataType) -> TableColumn:
        """Return a copy with a new SQL expression and data type, keeping the name used in reports."""
        return replace(self, sql=sql, data_type=data_type)

    def as_text(self) -> TableColumn:
        return self.derive(f"CAST({self.sql} AS STRING)", StringType())

    def as_double(self) -> TableColumn:
        return self.derive(f"CAST({self.sql} AS DOUBLE)", DoubleType())


def list_columns(
    tables: Iterable[Table], with_fields: bool = False
) -> list[TableColumn]:
    """Return all top-level columns in order. With ``with_fields``, each is followed by its nested fields."""
    top_level = [column for table in tables for column in table.columns()]
    return (
        [column for parent in top_level for column in (parent, *parent.fields())]
        if with_fields
        else top_level
    )


def group_by_key(items: Iterable[Item], key: Callable[[Item], object]) -> dict:
    """Group ``items`` by ``key``, preserving the input order of both groups and items."""
    groups: dict = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def parse_table_names(names: str | Iterable[str] | None) -> list[str]:
    """Return trimmed, deduplicated, non-empty table names from a comma-separated string or an iterable."""
    parts = names.split(",") if isinstance(names, str) else names or ()
    return list(dict.fromkeys(part.strip() for part in parts if part.strip()))
