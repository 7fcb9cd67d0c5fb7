"""Spark jobs for data quality in a medallion (bronze / silver / gold) data lake."""

from assayer.functions.numbers import Bounds
from assayer.runs import Run
from assayer.session import build_session
from assayer.sources.lake import Lake, SchemaNames
from assayer.tables import Table, TableColumn

__all__ = [
    "Bounds",
    "Lake",
    "Run",
    "SchemaNames",
    "Table",
    "TableColumn",
    "build_session",
]
