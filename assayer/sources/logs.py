"""Append-only log tables, indexed by file so that a run can read its records without scanning other runs' files."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from assayer.operators.frames import create_local_dataframe, union_all
from assayer.sources.lake import Schema

EXECUTION_ID_COLUMN = "Execution_ID"
LEDGER_SUFFIX = "_files"

_FILE_NAME_COLUMN = "_metadata.file_name"


@dataclass(frozen=True)
class RecordLog:
    """The log table ``name``, with a ledger table that maps each data file to the execution IDs it contains.

    Partitioning would give the same pruning, but would change the schema that dashboards rely on. A file missing
    from the ledger, such as after a crash or an external append, is always read until it has been indexed.
    """

    schema: Schema
    name: str

    def append(self, df: DataFrame) -> set[str]:
        """Append records and return the names of the files added to the ledger."""
        self.schema.append(self.name, df)
        new_files = self.files_missing_from(self._ledger)
        entries_df = (
            self.read(new_files)
            .select(col(_FILE_NAME_COLUMN).alias("file"), EXECUTION_ID_COLUMN)
            .distinct()
        )
        self.schema.append(
            self._ledger,
            union_all([entries_df, self.as_rows(new_files)]).hint("rebalance"),
        )
        return new_files

    def read(self, files: Collection[str]) -> DataFrame:
        """Read the records in the given data files. Spark prunes the other files during query planning."""
        return self.schema.read(self.name).filter(
            col(_FILE_NAME_COLUMN).isin(sorted(files))
        )

    def files_with(self, execution_ids_df: DataFrame) -> set[str]:
        """Return the files that may contain records for the given execution IDs."""
        files = self.files_missing_from(self._ledger)
        if self.schema.has(self._ledger):
            distinct_ids_df = execution_ids_df.toDF("sought").distinct()
            matched_df = self.schema.read(self._ledger).join(
                distinct_ids_df, expr(f"{EXECUTION_ID_COLUMN} <=> sought"), "left_semi"
            )
            files |= _collect_file_names(matched_df)
        return files

    def files_missing_from(self, ledger: str) -> set[str]:
        """Return the data files not listed in the ``file`` column of ``ledger``, a table in the same schema."""
        paths = (
            self.schema.read(self.name).inputFiles()
            if self.schema.has(self.name)
            else []
        )
        indexed_files = (
            _collect_file_names(self.schema.read(ledger))
            if self.schema.has(ledger)
            else set()
        )
        return {path.rpartition("/")[2] for path in paths} - indexed_files

    def as_rows(self, files: Collection[str]) -> DataFrame:
        return create_local_dataframe(self.schema.spark, zip(files), "file string")

    @property
    def _ledger(self) -> str:
        return self.name + LEDGER_SUFFIX


def _collect_file_names(ledger_df: DataFrame) -> set[str]:
    return {row.file for row in ledger_df.select("file").distinct().collect()}
