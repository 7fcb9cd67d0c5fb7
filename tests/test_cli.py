"""End-to-end CLI tests, from landing directory ingestion to the dashboard."""

import uuid
from dataclasses import asdict

import pytest

from assayer import SchemaNames
from assayer.cli import main
from assayer.plans.gold import COVERAGE_LOG
from assayer.plans.metadata import ANOMALY_REQUESTS


@pytest.fixture
def assayer(spark, tmp_path, capsys):
    """Provide a CLI runner for an isolated lake with sample landing data. Each run returns stdout with spaces removed."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "Orders.csv").write_text(
        "order_id,status,amount\n1,NEW,5.5\n2, new,-1\n3,LOST,7\n"
    )
    (tmp_path / "approved.csv").write_text(
        "table_name,column_name,approved_value\norders,status,NEW\n"
    )
    schema_names = asdict(SchemaNames().with_suffix(f"_{uuid.uuid4().hex}"))

    def run_cli(*args: str) -> str:
        schema_options = [f"--{layer}={name}" for layer, name in schema_names.items()]
        main(
            [
                f"--root={tmp_path}/lake",
                *schema_options,
                *[arg.format(tmp_path) for arg in args],
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_jobs_run_individually(assayer):
    assert "expect_column_to_exist" in assayer("setup")
    assert "|csv|orders|" in assayer("files", "{}/landing")
    assert "|Success|3|" in assayer("ingest", "{}/landing")
    assert "|orders|amount|3|double|" in assayer("describe")
    assert "|orders|amount|3|0|3|-1.0|7.0|" in assayer("profile")
    assert "|orders|Failed|RowLevel|4|" in assayer(
        "validate", "--approved={}/approved.csv"
    )
    assert "|order_id|primary_key|" in assayer("roles", "--tables=orders")
    assert "|Cleaned|lower(trim(status))|" in assayer("clean")
    assert "|orders|Failed|1|" in assayer(
        "rule", "--sentence=Amounts are never negative"
    )
    assert "|orders|Passed|0|" in assayer("rule", "--condition=status = 'NEW'")
    assert "|2|1|0|1|0.5|" in assayer("dashboard")


def test_loads_configuration_from_csv_files(assayer, tmp_path):
    specs = [
        "spec_id,table_name,column_name,rule,max_value,argument",
        "1,orders,amount,expect_column_quantile_values_to_be_between,6,0.5",
        "2,orders,order_id,expect_column_kl_divergence_to_be_less_than,1,",
    ]
    shares = [
        "table_name,column_name,approved_value,expected_share",
        *[f"orders,order_id,{n},0.3" for n in (1, 2, 3)],
    ]
    (tmp_path / "specs.csv").write_text("\n".join(specs))
    (tmp_path / "shares.csv").write_text("\n".join(shares))
    assayer("ingest", "{}/landing")
    assert "|orders|Passed|NULL|2|" in assayer(
        "validate", "--specs={}/specs.csv", "--approved={}/shares.csv"
    )


def test_rule_is_skipped_without_silver_tables(assayer):
    assert "|Skipped|NULL|no_column|" in assayer("rule", "--condition=amount < 0")


def test_stream_ingests_only_new_files(spark, assayer, tmp_path):
    for total in (5, 10):
        spark.range(5).write.parquet(str(tmp_path / "inbox"), mode="append")
        assert f"|{total}|" in assayer(
            "stream",
            "{}/inbox",
            "ids",
            "--columns=id bigint",
            "--checkpoint={}/progress",
        )


def test_full_pipeline_with_orc_format(assayer, tmp_path):
    options = "--approved={}/approved.csv", "--auto-clean", "--condition=status = 'NEW'"
    assert "|orders|3|4|3|1|2|" in assayer(
        "--format=orc", "run", "{}/landing", *options
    )
    assert {path.suffix for path in (tmp_path / "lake").rglob("part-*")} == {".orc"}
    with pytest.raises(SystemExit, match="no condition"):
        assayer("rule", "--sentence=Make it nice")


def test_pipeline_audits_corrupt_file_preserves_spellings_and_logs_rule_error(
    spark, assayer, tmp_path
):
    (tmp_path / "landing" / "torn.parquet").write_text("deliberately corrupted")
    rules = [
        "rule_id,rule,rule_display_name,rule_description",
        "1,status = 'LOST',a,b",
        "2,status > 5,c,d",
    ]
    (tmp_path / "rules.csv").write_text("\n".join(rules))
    assert "|orders|3|0|3|0|1|" in assayer("run", "{}/landing", "--rules={}/rules.csv")
    audit_df = spark.read.json(str(tmp_path / "landing" / "_audit" / "audit_log_*"))
    assert dict(audit_df.select("file_name", "status").collect()) == {
        "Orders.csv": "Success",
        "torn.parquet": "Failed",
    }
    coverage_df = spark.read.parquet(str(tmp_path / "lake" / "gold*" / COVERAGE_LOG))
    assert dict(coverage_df.select("rule_id", "status").collect()) == {
        1: "Failed",
        2: "Error",
    }


def test_skipped_table_fails_command_after_other_tables_are_processed(
    spark, assayer, tmp_path
):
    assayer("ingest", "{}/landing")
    with pytest.raises(SystemExit, match="Left out odrers"):
        assayer("ask", "--with-samples", "--tables=orders,odrers")
    assert (
        spark.read.parquet(
            str(tmp_path / "lake" / "dq_metadata*" / ANOMALY_REQUESTS)
        ).count()
        == 3
    )
