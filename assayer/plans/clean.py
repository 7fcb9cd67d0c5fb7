"""Clean bronze tables and write them to the silver layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from assayer.cleaning.proposals import preserve_approved_spellings, propose_cleaning
from assayer.cleaning.steps import (
    LOG_SCHEMA,
    CleaningProposal,
    clean_table,
    build_cleaning_log,
    measure,
    read_proposals,
)
from assayer.isolation import map_concurrently, run_concurrently
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.plans.skips import SkipLog
from assayer.replies.proposals import get_latest_cleaning_proposals
from assayer.rules.lists import ApprovedValues
from assayer.runs import Run
from assayer.sources.lake import Schema, TableNames
from assayer.tables import Table

CLEANING_LOG = "data_cleaning_log"


def clean_to_silver(
    source: Schema,
    silver: Schema,
    metadata: Schema,
    proposals: DataFrame | Sequence[CleaningProposal] | None = None,
    tables: TableNames = None,
    run: Run | None = None,
    profile_skipped: bool = True,
    must_succeed: bool = False,
    approved: ApprovedValues | None = None,
) -> DataFrame:
    """Clean each table and overwrite it in silver, even if unchanged, then overwrite and return the cleaning log.

    If ``proposals`` is None, they are derived from each table's profile, preserving ``approved`` spellings. A column
    whose expression fails is left unchanged. A table that fails is logged and skipped; with ``must_succeed`` its error
    is raised after the other tables are written. ``profile_skipped=False`` avoids computing expensive statistics for
    columns with no cleaning expression.
    """
    spark, run = source.spark, run or Run()
    skip_log = SkipLog(metadata, "clean", run)
    source_tables = skip_log.open(source, tables)
    supplied_proposals = (
        read_proposals(proposals, source_tables)
        if isinstance(proposals, DataFrame)
        else proposals
    )

    def clean_and_write(table: Table) -> DataFrame:
        table_proposals = (
            _propose_from_profile(table, approved)
            if supplied_proposals is None
            else supplied_proposals
        )
        target_columns = {
            (proposal.table_name, proposal.column_name)
            for proposal in table_proposals
            if proposal.cleaning_expression
        }
        cleaning_result, stats_before = run_concurrently(
            spark,
            lambda: clean_table(
                table, table_proposals, lambda df: silver.overwrite(table.name, df)
            ),
            lambda: measure(
                [
                    column
                    for column in table.columns()
                    if profile_skipped or column.label in target_columns
                ]
            ),
        )
        return build_cleaning_log(cleaning_result, stats_before, run)

    logs = (
        map_concurrently(spark, source_tables, clean_and_write)
        if must_succeed
        else skip_log.survivors(source_tables, clean_and_write)
    )
    return metadata.overwrite(
        CLEANING_LOG, union_all([create_local_dataframe(spark, [], LOG_SCHEMA), *logs])
    )


def clean_from_replies(
    source: Schema,
    silver: Schema,
    metadata: Schema,
    replies: DataFrame,
    tables: TableNames = None,
) -> DataFrame:
    """Run :func:`clean_to_silver` with the latest model reply per column, logging the reply ID as ``proposal_id``."""
    return clean_to_silver(
        source, silver, metadata, get_latest_cleaning_proposals(replies), tables
    )


def _propose_from_profile(
    table: Table, approved: ApprovedValues | None
) -> list[CleaningProposal]:
    proposals = propose_cleaning(table.columns())
    return read_proposals(
        (
            preserve_approved_spellings(proposals, approved.entries)
            if approved
            else proposals
        ),
        [table],
    )
