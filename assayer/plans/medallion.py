"""End-to-end medallion pipeline (bronze, validation, silver, gold), resumable after any stage."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from assayer.cleaning.steps import CleaningProposal
from assayer.functions.verdicts import FAILED
from assayer.isolation import map_concurrently
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.plans.clean import CLEANING_LOG, clean_to_silver
from assayer.plans.gold import log_findings, read_execution_records
from assayer.plans.ingest import ingest_folder
from assayer.plans.validate import FAILED_TABLE, validate_specs
from assayer.rules.lists import ApprovedValues
from assayer.rules.specs import RuleSpec, build_standard_specs
from assayer.runs import Run
from assayer.sources.lake import Lake, TableNames
from assayer.tables import Table
from assayer.user_rules.conditions import USER_RULE_SCHEMA, apply_user_rules

log = logging.getLogger(__name__)

STAGES = ("bronze", "validation", "silver", "gold")
PROGRESS_TABLE = "medallion_progress"
_PROGRESS_SCHEMA = (
    "execution_id string, started timestamp_ntz, stage string, tables array<string>"
)


@dataclass(frozen=True)
class Medallion:
    """A medallion pipeline, defined by its source tables, target lake and per-stage configuration.

    ``sources`` may also be a landing folder, which is ingested with an audit log and optionally filtered by
    ``tables``. Files that fail to load are excluded from later stages. If ``specs`` is None, the standard rules apply.
    If ``proposals`` is None, cleaning proposals are derived from each table's profile.
    """

    lake: Lake
    sources: Sequence[Table] | str
    specs: Sequence[RuleSpec] | None = None
    proposals: DataFrame | Sequence[CleaningProposal] | None = ()
    user_rules: DataFrame | None = None
    approved: ApprovedValues | None = None
    tables: TableNames = None

    def run(self, execution_id: str | None = None, stop_after: str = STAGES[-1]) -> Run:
        """Run this execution's remaining stages. Each reads only the persisted output of earlier stages.

        A stage is checkpointed after its tables are written, and is safe to retry. A run interrupted
        at any point can therefore be resumed by passing its ``execution_id``.
        """
        run, completed_stages = self._progress(execution_id)
        stage_jobs = dict(
            zip(
                STAGES[1:],
                (self._validate, self._clean, self._log_findings),
                strict=True,
            )
        )
        table_names = self.loaded_tables(run) if completed_stages else self._load(run)
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            if stage not in completed_stages:
                if stage in stage_jobs:
                    stage_jobs[stage](run, table_names)
                checkpoint_df = create_local_dataframe(
                    self.lake.spark,
                    [(run.execution_id, run.started, stage, table_names)],
                    _PROGRESS_SCHEMA,
                )
                self.lake.metadata.append(PROGRESS_TABLE, checkpoint_df)
        return run

    def loaded_tables(self, run: Run) -> list[str]:
        """Return the names of the tables written by the run's bronze stage."""
        return self._notes(run.execution_id)[0].tables

    def report(self, run: Run) -> DataFrame:
        """Return per-table row and finding counts for each stage of a completed run, based on the stored tables."""
        lake = self.lake
        table_names = self.loaded_tables(run)
        one = lit(1)
        gold_records = read_execution_records(
            lake.gold,
            create_local_dataframe(lake.spark, [(run.execution_id,)], "id string"),
        )
        metric_sources = {
            "bronze_rows": [
                (lake.bronze.read(name), lit(name), one) for name in table_names
            ],
            "validation_failures": [
                (lake.validation.read(FAILED_TABLE), col("Table"), one)
            ],
            "silver_rows": [
                (lake.silver.read(name), lit(name), one) for name in table_names
            ],
            "cleaned_values": [
                (
                    lake.metadata.read(CLEANING_LOG),
                    col("table_name"),
                    col("changed_rows"),
                )
            ],
            "gold_failures": [
                (gold_records.filter(col("Status") == FAILED), col("Table"), one)
            ],
        }
        metric_dfs = [
            df.select(table_name.alias("table_name"), value.alias(metric))
            for metric, sources in metric_sources.items()
            for df, table_name, value in sources
        ]
        all_tables_df = create_local_dataframe(
            lake.spark, [(name,) for name in table_names], "table_name string"
        )
        totals = [zeroifnull(F.sum(metric)).alias(metric) for metric in metric_sources]
        return (
            union_all([all_tables_df, *metric_dfs]).groupBy("table_name").agg(*totals)
        )

    def _notes(self, execution_id: str) -> list[Row]:
        if not self.lake.metadata.has(PROGRESS_TABLE):
            return []
        return (
            self.lake.metadata.read(PROGRESS_TABLE)
            .filter(col("execution_id") == execution_id)
            .collect()
        )

    def _progress(self, execution_id: str | None) -> tuple[Run, set[str]]:
        """Return the run, with the start time of its first attempt, and its completed stages."""
        if execution_id is None:
            return Run(), set()
        checkpoints = self._notes(execution_id)
        return (
            Run(execution_id, checkpoints[0].started)
            if checkpoints
            else Run(execution_id)
        ), {row.stage for row in checkpoints}

    def _load(self, run: Run) -> list[str]:
        bronze = self.lake.bronze
        if not isinstance(self.sources, str):
            map_concurrently(
                bronze.spark,
                self.sources,
                lambda table: bronze.overwrite(table.name, table.frame),
            )
            return [table.name for table in self.sources]
        audit_rows = ingest_folder(
            self.sources, bronze, run=run, tables=self.tables
        ).collect()
        for row in audit_rows:
            if row.error:
                log.error("Left out %s: %s", row.file_name, row.error)
        if all(row.error for row in audit_rows):
            raise ValueError(f"No file of {self.sources} could be loaded")
        return [
            row.table_name.rpartition(".")[2] for row in audit_rows if not row.error
        ]

    def _validate(self, run: Run, table_names: Sequence[str]) -> None:
        bronze = self.lake.bronze
        specs = (
            build_standard_specs(list(map(bronze.table, table_names)))
            if self.specs is None
            else self.specs
        )
        applicable_specs = [spec for spec in specs if spec.table_name in table_names]
        validate_specs(
            bronze, self.lake.validation, applicable_specs, self.approved, run
        )

    def _clean(self, run: Run, table_names: Sequence[str]) -> None:
        schemas = (self.lake.bronze, self.lake.silver, self.lake.metadata)
        options = {
            "profile_skipped": False,
            "must_succeed": True,
            "approved": self.approved,
        }
        clean_to_silver(*schemas, self.proposals, table_names, run, **options)

    def _log_findings(self, run: Run, table_names: Sequence[str]) -> None:
        rules = (
            create_local_dataframe(self.lake.spark, [], USER_RULE_SCHEMA)
            if self.user_rules is None
            else self.user_rules
        )
        result = apply_user_rules(rules, list(map(self.lake.silver.table, table_names)))
        log_findings(self.lake.gold, result, run, as_one_execution=True)
