"""Access to the freight company's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.isolation import map_concurrently
from assayer.rules.lists import ApprovedValues
from assayer.sources.folders import escape_glob
from assayer.sources.lake import Schema
from assayer.streaming.feeds import read_file_stream
from assayer.tables import Table, TableColumn

CUSTOMERS, ORDERS, SCANS = BRONZE_TABLES = (
    "freight_customers",
    "freight_orders",
    "parcel_scans",
)


class FreightData:
    """Lazily loads tables from a directory and memoises them by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, Table] = {}

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> Table:
        if name not in self._opened:
            self._opened[name] = Table(
                name, self.spark.read.parquet(escape_glob(self.path(name)))
            )
        return self._opened[name]

    def tables(self, *names: str) -> list[Table]:
        return map_concurrently(self.spark, names, self.table)

    def bronze(self) -> list[Table]:
        """Return the bronze tables to validate: customers, orders and scans."""
        return self.tables(*BRONZE_TABLES)

    def frame(self, name: str) -> DataFrame:
        return self.table(name).frame

    def column(self, table_name: str, column_name: str) -> TableColumn:
        return self.table(table_name).column(column_name)

    def approved(self) -> ApprovedValues:
        return ApprovedValues(self.frame("approved_values"))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream. The braces make the path a glob, so it can match a file or a directory."""
        pattern = f"{escape_glob(self.data_dir)}/{{{name}.parquet}}"
        return read_file_stream(self.spark, pattern, self.frame(name).schema)

    def register_bronze(self, schema: Schema) -> Schema:
        """Register customers, orders and scans as tables in the schema without copying the data."""
        map_concurrently(
            self.spark,
            BRONZE_TABLES,
            lambda name: schema.register(name, self.path(name)),
        )
        return schema
