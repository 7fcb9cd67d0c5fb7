"""Tests for lake writes: appends, merges, validation tables, the dashboard and the resumable pipeline."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from assayer import Bounds, Lake, SchemaNames
from assayer.freight.data import FreightData
from assayer.freight.equivalents import load_equivalent_sql
from assayer.freight.lake.batches import medallion_counts, build_status_pipeline
from assayer.plans import gold, validate
from assayer.plans.medallion import PROGRESS_TABLE, STAGES
from assayer.plans.skips import SKIPPED_TABLES
from assayer.rules import rows
from assayer.rules.history import summarise_runs
from assayer.rules.lists import ApprovedValues
from assayer.session import pin
from assayer.sources import lake as lake_module
from assayer.sources.merges import ShardedTable, range_shard, upsert_by_key
from tests.comparison import assert_rows_equal, run_sql


def test_append_matches_columns_by_name_and_evolves_schema(lake, make_table):
    lake.gold.append("log", make_table("a int, b string", [(1, "x")]).frame)
    stored_df = lake.gold.append("log", make_table("c double, A int", [(0.5, 2)]).frame)
    assert stored_df.columns == ["a", "b", "c"]
    assert_rows_equal(stored_df, [(1, "x", None), (2, None, 0.5)])


def test_attach_reregisters_evolved_and_partitioned_tables(spark, make_table, tmp_path):
    lake = Lake(spark, SchemaNames().with_suffix("_attached"), str(tmp_path))
    lake.gold.append("log", make_table("a int", [1]).frame)
    lake.gold.append("log", make_table("a int, b int", [(2, 3)]).frame)
    lake.gold.replace_partitions(
        "days", make_table("a int, day int", [(1, 1), (2, 2)]).frame, ["day"]
    )
    for table_name in lake.gold.table_names():
        spark.sql(f"DROP TABLE {lake.gold.sql_name(table_name)}")

    lake.attach()
    lake.gold.replace_partitions(
        "days", make_table("a int, day int", [(9, 2)]).frame, ["day"]
    )
    assert_rows_equal(lake.gold.read("log").select("a", "b"), [(1, None), (2, 3)])
    assert_rows_equal(lake.gold.read("days"), [(1, 1), (9, 2)])


def test_overwrite_rejects_location_with_unrelated_files(spark, tmp_path):
    lake = Lake(spark, SchemaNames().with_suffix("_foreign"), str(tmp_path))
    notes_path = tmp_path / lake.gold.name / "log" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        lake.gold.overwrite("log", spark.range(1))
    assert notes_path.read_text() == "keep"


@pytest.mark.parametrize("managed", [False, True])
def test_failed_overwrite_preserves_existing_rows(spark, tmp_path, managed):
    lake = Lake(
        spark,
        SchemaNames().with_suffix(f"_failing_{managed}".lower()),
        None if managed else str(tmp_path),
    )
    for count in (2, 3):
        lake.gold.overwrite("log", spark.range(count))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.gold.overwrite(
            "log", spark.range(0, 9, 1, 3).selectExpr("1 / (id - 8) AS other")
        )
    if not managed:
        spark.sql(f"DROP TABLE {lake.gold.sql_name('log')}")
        lake.attach()
    assert lake.gold.table_names() == ["log"]
    assert_rows_equal(
        lake.gold.overwrite("log", lake.gold.read("log").filter("id > 0")), [(1,), (2,)]
    )


def test_attach_completes_overwrite_interrupted_between_moves(spark, lake, monkeypatch):
    def fail_on_move_from_staging(
        spark, source, target, original_move=lake_module.move
    ):
        if lake_module.STAGED_FOLDER in source:
            raise OSError("crash")
        original_move(spark, source, target)

    lake.gold.overwrite("log", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(lake_module, "move", fail_on_move_from_staging)
        lake.gold.overwrite("log", spark.range(5))
    lake.attach()
    assert lake.gold.read("log").count() == 5


def test_next_job_recovers_shard_lost_during_merge_commit(
    spark, lake, tmp_path, monkeypatch
):
    initial_df = spark.range(4).selectExpr("id", "1 AS version")
    updates_df = spark.range(1).selectExpr("id", "2 AS version")

    def open_table():
        return ShardedTable(
            lake.silver, "things", initial_df.schema, range_shard(col("id"), 2)
        )

    def remove_shard_and_fail(*_):
        lake_module.move(
            spark, f"{lake.silver.folder_of('things')}/shard=0", f"{tmp_path}/lost"
        )
        raise OSError("crash")

    open_table().merge(initial_df, upsert_by_key(["id"]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(lake_module.Schema, "replace_partitions", remove_shard_and_fail)
        open_table().merge(updates_df, upsert_by_key(["id"]))
    assert_rows_equal(open_table().read(), enumerate([2, 1, 1, 1]))


def test_unknown_table_is_logged_and_previous_results_are_preserved(spark, lake):
    lake.bronze.overwrite("things", spark.range(3).selectExpr("string(id) AS code"))
    assert (
        validate.validate_tables(lake.bronze, lake.validation, "things,thigns").count()
        == 4
    )
    with pytest.raises(LookupError, match="thigns"):
        validate.validate_tables(lake.bronze, lake.validation, "thigns")
    assert lake.validation.read(validate.PASSED_TABLE).count() == 4
    assert_rows_equal(
        lake.validation.read(SKIPPED_TABLES).select("job", "table_name"),
        [("validate", "thigns")] * 2,
    )


def test_validates_single_table_with_large_contract_and_approved_values(
    spark, lake, make_table
):
    lake.bronze.overwrite("things", make_table("code string", ["A", "b"]).frame)
    target_entries = [
        ("things", "code", "A"),
        ("things", "size", None),
        ("THINGS", "SIZE", None),
    ]
    unrelated_df = spark.range(200_000).selectExpr(
        "concat('table', id)", "'code'", "'b'"
    )
    entries_df = make_table(
        "table_name string, column_name string, approved_value string", target_entries
    ).frame.union(unrelated_df)
    results_df = validate.validate_tables(
        lake.bronze, lake.validation, "things", entries_df, ApprovedValues(entries_df)
    )
    failures_df = results_df.filter("Status = 'Failed'").select(
        "Column", "Failure_Type"
    )
    assert_rows_equal(
        failures_df, [("SIZE", "Schema"), ("code", "RowLevel"), ("code", "RowLevel")]
    )


def test_replace_partitions_raises_if_table_would_be_truncated(lake, make_table):
    df = make_table("a int, day int", [(1, 1), (2, 2)]).frame
    lake.gold.create()
    df.write.saveAsTable(lake.gold.sql_name("days"), partitionBy="day")
    with pytest.raises(ValueError, match="would be emptied"):
        lake.gold.replace_partitions("days", df.filter("day = 1"), ["day"])
    assert_rows_equal(lake.gold.read("days"), df)


def test_each_validation_record_is_written_to_exactly_one_table(lake, make_table):
    lake.bronze.overwrite(
        "things",
        make_table("id bigint, code string", [(1, "A"), (2, "b"), (3, None)]).frame,
    )
    contract_df = make_table(
        "table_name string, column_name string",
        [("THINGS", "CODE"), ("things", "size")],
    ).frame
    approved = ApprovedValues.of(lake.spark, {("things", "code"): ["A", None]})
    for _ in range(2):
        results_df = validate.validate_tables(
            lake.bronze, lake.validation, " things ,absent", contract_df, approved
        )

    failure_columns = ("Column", "Failure_Type", "Failed_Value", "Failed_Row_ID")
    assert lake.validation.read(validate.PASSED_TABLE).count() == 5
    assert_rows_equal(
        lake.validation.read(validate.FAILED_TABLE).select(*failure_columns),
        [("code", "RowLevel", "b", "2")] * 2,
    )
    assert_rows_equal(
        lake.validation.read(validate.ERRORS_TABLE).select(*failure_columns),
        [
            ("id", "TypeMismatch", "bigint", "Aggregate"),
            ("size", "Schema", "Column size does not exist", "N/A"),
        ],
    )
    assert_rows_equal(
        results_df.groupBy("Execution_ID", "Run_Timestamp").count().select("count"),
        [(9,)],
    )


def test_failed_row_id_uses_configured_row_key(lake, make_table):
    bronze = replace(lake.bronze, row_keys={"things": "id"})
    bronze.overwrite("things", make_table("code string, id int", [("b", 7)]).frame)
    approved = ApprovedValues.of(lake.spark, {("things", "code"): ["A"]})
    results_df = validate.validate_tables(bronze, lake.validation, approved=approved)
    assert_rows_equal(
        results_df.filter("Status = 'Failed'").select("Failed_Row_ID"), [("7",)] * 2
    )


def test_each_input_row_is_either_accepted_or_quarantined(lake, make_table):
    table = make_table(
        "id int, size int", [(1, 5), (1, 5), (None, -1), (2, -1), (3, None)]
    )
    checks = {
        "size": rows.between(table.column("size"), Bounds(0)),
        "id": rows.not_null(table.column("id")),
    }
    quarantined_df = validate.quarantine_rows(checks, lake.silver, lake.validation)
    assert_rows_equal(lake.silver.read("things"), [(1, 5), (1, 5), (3, None)])
    assert_rows_equal(quarantined_df, [(None, -1, "id,size", 2), (2, -1, "size", 1)])


def test_dashboard_load_is_incremental_and_idempotent(spark, lake, odd_dir):
    log_df = FreightData(spark, odd_dir).frame("rule_log")
    is_before_cutoff = col("run_timestamp") < "2024-05"
    for batch_df in (
        log_df.filter(is_before_cutoff),
        log_df.filter(~is_before_cutoff),
        log_df.filter(~is_before_cutoff),
    ):
        dashboard_df = gold.load_dashboard(lake, batch_df)
    assert (
        dashboard_df.count()
        == log_df.filter("metric = 'User Generated Rule'").distinct().count()
    )
    assert all(spark.catalog.databaseExists(schema.name) for schema in lake.schemas)


@pytest.mark.parametrize(
    "batches", [["abc"], ["c", "a", "b", "c"], ["ab", "ab", "c", "a"]]
)
def test_rule_statuses_are_independent_of_batching(lake, make_table, batches):
    records = [
        ("a", "01-01", "Failed"),
        ("b", "01-03", "Passed"),
        ("c", "01-02", "Failed"),
        ("c", "01-03", "Passed"),
    ]
    log_df = make_table(
        "execution_id string, run_timestamp string, status string", records
    ).frame
    log_df = log_df.withColumns({"table_name": lit("t"), "rule": lit("r")})
    for batch in batches:
        stored_df = gold.merge_rule_statuses(
            lake.gold, summarise_runs(log_df.filter(log_df.execution_id.isin(*batch)))
        )
    current_df = stored_df.select(
        "execution_id", "status", "previous_status", "regressed"
    )
    assert_rows_equal(current_df, [("c", "Failed", "Passed", True)])


def test_resumed_pipeline_matches_uninterrupted_run(spark, lake, odd_dir):
    pipeline = build_status_pipeline(FreightData(spark, odd_dir), lake)
    for stage in STAGES:
        pipeline.run("nightly", stop_after=stage)
    progress_df = lake.metadata.read(PROGRESS_TABLE)
    assert_rows_equal(progress_df.select("stage"), zip(STAGES))

    # Simulate a crash while appending to the gold log: a partial write with no progress record.
    lake.metadata.overwrite(PROGRESS_TABLE, pin(progress_df.filter("stage != 'gold'")))
    lake.gold.overwrite(gold.GOLD_LOG, pin(lake.gold.read(gold.GOLD_LOG).limit(3)))
    assert_rows_equal(
        pipeline.report(pipeline.run("nightly")),
        run_sql(load_equivalent_sql(medallion_counts), odd_dir)[1],
    )
