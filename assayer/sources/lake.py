"""Manage the lake's schemas and tables in the Spark catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from assayer.functions.sql_text import quote_name, quote_table, quote_text
from assayer.isolation import survivors
from assayer.runs import utc_now
from assayer.session import new_scratch_path
from assayer.sources.folders import (
    exists,
    has_partition_folders,
    list_entries,
    make_folder,
    move,
    qualify_folder_path,
)
from assayer.tables import Table, parse_table_names

TableNames = str | Iterable[str] | None

STAGED_FOLDER = "_staged"
REPLACED_FOLDER = "_replaced"

_OVERWRITE_MODE = "partitionOverwriteMode"
_STAGING_MARKER = "__staged_"


def sanitize_table_name(table: str) -> str:
    """Return a catalog-safe name: non-word ASCII characters become underscores, and non-ASCII ones code points."""
    return re.sub(
        r"\W",
        lambda match: "_" if match[0].isascii() else f"u{ord(match[0]):04x}",
        table,
        flags=re.ASCII,
    )


@dataclass(frozen=True)
class Schema:
    """A catalog schema, with methods to read and write its tables.

    Without ``location``, new tables are managed tables. Otherwise they are external tables stored at
    ``<location>/<table>``. ``row_keys`` maps a table to the column that identifies its rows in reports, which
    defaults to the first column.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    table_format: str = "parquet"
    row_keys: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        location_clause = (
            f" LOCATION {quote_text(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_table(self.name)}{location_clause}"
        )

    def sql_name(self, table: str) -> str:
        return f"{quote_table(self.name)}.{quote_name(sanitize_table_name(table))}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(table))

    def table_names(self) -> list[str]:
        """List table names in alphabetical order, excluding temporary views and staging tables."""
        rows = self.spark.sql(f"SHOW TABLES IN {quote_table(self.name)}").collect()
        return sorted(
            row.tableName
            for row in rows
            if not row.isTemporary and _STAGING_MARKER not in row.tableName
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.sql_name(table))

    def table(self, name: str) -> Table:
        return Table(name, self.read(name), self.row_keys.get(name))

    def open(self, names: TableNames = None) -> list[Table]:
        """Open the tables in a comma-separated list, or all tables by default. Failures are logged and skipped."""
        return survivors(
            self.spark, parse_table_names(names) or self.table_names(), self.table
        )

    def folder_of(self, table: str) -> str:
        """Return a table's storage location from the catalog."""
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name(table)}"
        ).collect()
        return [row.data_type for row in rows if row.col_name == "Location"][-1]

    def register(self, table: str, path: str, **options: str) -> None:
        """Register existing files as an external table, without copying them."""
        self.create()
        path, options[_OVERWRITE_MODE] = (
            qualify_folder_path(self.spark, path),
            "dynamic",
        )
        self.spark.catalog.createTable(
            self.sql_name(table), path, self.table_format, **options
        )
        if has_partition_folders(self.spark, path):
            self.spark.catalog.recoverPartitions(self.sql_name(table))

    def attach(self) -> None:
        """Register the tables that earlier sessions wrote to ``location``, for non-persistent catalogs."""
        self.create()
        self._finish_switches()
        folders = {
            name: f"{self.location}/{name}"
            for name in list_entries(self.spark, self.location)
        }
        unregistered = [
            name
            for name, folder in folders.items()
            if not self.has(name) and list_entries(self.spark, folder)
        ]
        # Merge schemas, because columns added to a table exist only in its newer files.
        survivors(
            self.spark,
            unregistered,
            lambda table: self.register(table, folders[table], mergeSchema="true"),
        )

    def create_table(
        self, table: str, columns: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not already exist."""
        self.create()
        clauses = [f"({columns.toNullable().toDDL()}) USING {self.table_format}"]
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
            )
            clauses.append(f"OPTIONS ({_OVERWRITE_MODE} 'dynamic')")
        if self.location:
            make_folder(self.spark, self._place(table))
            clauses.append(f"LOCATION {quote_text(self._place(table))}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} {' '.join(clauses)}"
        )

    def overwrite(self, table: str, frame: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, even if ``frame`` is empty, and return the stored table.

        The new data is staged and swapped in only once it is complete, so a failed write leaves the table
        unchanged. When ``location`` is set, the old files are kept in ``_replaced``, and files at the table's
        path are never touched unless they are registered as that table.
        """
        self.create()
        if (
            self.location
            and list_entries(self.spark, self._place(table))
            and not self.has(table)
        ):
            raise FileExistsError(
                f"{self._place(table)} holds files of no known table; attach the lake first"
            )
        if self.table_format == "delta":
            options = {"path": self._place(table)} if self.location else {}
            frame.write.saveAsTable(
                self.sql_name(table),
                "delta",
                "overwrite",
                overwriteSchema="true",
                **options,
            )
        elif self.location:
            self._switch_folder(table, frame)
        else:
            staging_table = self.sql_name(f"{table}{_STAGING_MARKER}{uuid.uuid4().hex}")
            frame.write.saveAsTable(staging_table, self.table_format)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")
            self.spark.sql(
                f"ALTER TABLE {staging_table} RENAME TO {self.sql_name(table)}"
            )
        return self.read(table)

    def append(self, table: str, frame: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if missing, and return the stored table.

        Columns are matched by name, case-insensitively. New columns are added to the table without
        rewriting existing files, and columns missing from ``frame`` are filled with null.
        """
        self.create_table(table, frame.schema)
        self._insert(table, frame, overwrite=False)
        return self.read(table)

    def replace_partitions(
        self, table: str, frame: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``frame`` (dynamic partition overwrite). This is idempotent."""
        self.create_table(table, frame.schema, partition_by)
        ddl = self.spark.sql(f"SHOW CREATE TABLE {self.sql_name(table)}").collect()[0][
            0
        ]
        if f"'{_OVERWRITE_MODE}' = 'dynamic'".lower() not in ddl.lower():
            raise ValueError(
                f"{self.name}.{table} lacks the option {_OVERWRITE_MODE}=dynamic and would be emptied"
            )
        self._insert(table, frame, overwrite=True)

    def _place(self, table: str) -> str:
        if not table:
            raise ValueError("A table needs a name")
        return f"{self.location}/{sanitize_table_name(table)}"

    def _switch_folder(self, table: str, frame: DataFrame) -> None:
        version = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}.{sanitize_table_name(table)}"
        table_path = self._place(table)
        staging_path = f"{self.location}/{STAGED_FOLDER}/{version}"
        frame.write.save(staging_path, self.table_format)
        if exists(self.spark, table_path):
            move(self.spark, table_path, f"{self.location}/{REPLACED_FOLDER}/{version}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")
        move(self.spark, staging_path, table_path)
        self.spark.catalog.createTable(
            self.sql_name(table), table_path, self.table_format, frame.schema
        )

    def _finish_switches(self) -> None:
        """Finish swaps interrupted between their two moves. A version both staged and replaced is fully written."""
        for version in list_entries(self.spark, f"{self.location}/{STAGED_FOLDER}"):
            table_path = self._place(version.partition(".")[2])
            if exists(
                self.spark, f"{self.location}/{REPLACED_FOLDER}/{version}"
            ) and not exists(self.spark, table_path):
                move(
                    self.spark, f"{self.location}/{STAGED_FOLDER}/{version}", table_path
                )

    def _insert(self, table: str, frame: DataFrame, overwrite: bool) -> None:
        self._aligned(table, frame).write.insertInto(self.sql_name(table), overwrite)
        # Streaming micro-batches use their own session, whose writes this session would miss without a refresh.
        self.spark.catalog.refreshTable(self.sql_name(table))

    def _aligned(self, table: str, frame: DataFrame) -> DataFrame:
        """Add any new columns to the table, then return ``frame`` in the table's column order."""
        table_schema = self.read(table).schema
        existing_names = {name.lower() for name in table_schema.names}
        new_columns = StructType(
            [
                column
                for column in frame.schema
                if column.name.lower() not in existing_names
            ]
        )
        if new_columns.fields:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
            )
            table_schema = self.read(table).schema
        input_columns = {name.lower(): quote_name(name) for name in frame.columns}
        return frame.select(
            *[
                input_columns.get(column.name.lower())
                or lit(None).cast(column.dataType)
                for column in table_schema
            ]
        )


@dataclass(frozen=True)
class SchemaNames:
    """The names of the lake's five schemas."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    metadata: str = "dq_metadata"
    validation: str = "dq_validation"

    def with_suffix(self, suffix: str) -> SchemaNames:
        """Return the names with an environment suffix, such as ``_testing``."""
        return SchemaNames(*(name + suffix for name in astuple(self)))


class Lake:
    """The five schemas that the jobs read and write, either catalog-managed or stored under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        names: SchemaNames | None = None,
        root: str | None = None,
        table_format: str = "parquet",
        row_keys: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        root = root and qualify_folder_path(spark, root)
        self.schemas = [
            Schema(
                spark,
                name,
                f"{root}/{name}" if root else None,
                table_format,
                row_keys or {},
            )
            for name in astuple(names or SchemaNames())
        ]
        self.bronze, self.silver, self.gold, self.metadata, self.validation = (
            self.schemas
        )

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Lake:
        """Return an empty lake with unique schema names in the session's shared scratch folder."""
        return cls(
            spark,
            SchemaNames().with_suffix(f"_{uuid.uuid4().hex[:12]}"),
            new_scratch_path(spark, "lake"),
        )

    def create_schemas(self) -> None:
        for schema in self.schemas:
            schema.create()

    def attach(self) -> None:
        """Register the tables that earlier sessions wrote under ``root``."""
        for schema in self.schemas:
            schema.attach()
