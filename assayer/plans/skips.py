"""Skip and log failed tables so that the rest of a job can continue."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import TypeVar

from assayer.isolation import attempt_each, get_root_cause_message
from assayer.operators.frames import create_local_dataframe
from assayer.runs import Run
from assayer.sources.lake import Schema, TableNames
from assayer.tables import Table, parse_table_names

SKIPPED_TABLES = "skipped_tables"
_SKIPPED_SCHEMA = (
    "job string, table_name string, error string, execution_id string, run_at string"
)

Item = TypeVar("Item", str, Table)
Result = TypeVar("Result")


@dataclass(frozen=True)
class SkipLog:
    """Appends the tables that a job skips to ``skipped_tables`` in the job's results schema."""

    results: Schema
    job: str
    run: Run = field(default_factory=Run)

    def open(self, source: Schema, names: TableNames = None) -> list[Table]:
        """Open the tables in a comma-separated list, or all tables by default, skipping any that fail.

        Raises ``LookupError`` if all of them fail, so that a mistyped name does not overwrite previous results.
        """
        table_names = parse_table_names(names) or source.table_names()
        opened_tables = self.survivors(table_names, source.table)
        if table_names and not opened_tables:
            raise LookupError(
                f"None of {', '.join(table_names)} can be opened; see {self.results.name}.{SKIPPED_TABLES}"
            )
        return opened_tables

    def survivors(
        self, tables: Iterable[Item], func: Callable[[Item], Result]
    ) -> list[Result]:
        """Apply ``func`` to each table, log any failures and return the successful results."""
        attempts = attempt_each(self.results.spark, tables, func)
        failures = [attempt for attempt in attempts if attempt.error is not None]
        if failures:
            run_metadata = (self.run.execution_id, self.run.iso_time)
            rows = [
                (
                    self.job,
                    str(failure.item),
                    get_root_cause_message(failure.error),
                    *run_metadata,
                )
                for failure in failures
            ]
            self.results.append(
                SKIPPED_TABLES,
                create_local_dataframe(self.results.spark, rows, _SKIPPED_SCHEMA),
            )
        return [attempt.result for attempt in attempts if attempt.error is None]
