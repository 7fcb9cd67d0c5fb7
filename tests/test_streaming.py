"""Streaming results match batch results despite out-of-order data, restarts and micro-batch replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from assayer.freight.data import ORDERS, SCANS, FreightData
from assayer.freight.equivalents import load_equivalent_sql
from assayer.freight.lake import streams
from assayer.sources.merges import range_shard
from assayer.streaming.feeds import Schedule, read_file_stream
from assayer.streaming.tables import append_to_bronze, upsert_latest
from tests.comparison import assert_rows_equal, run_sql

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Provide a helper that streams a table in random batches, restarts the job for each, and returns its output."""

    def run_in_batches(table: str, start_job):
        source_table = pq.read_table(Path(odd_dir) / f"{table}.parquet")
        input_dir = tmp_path / "inbox"
        indices = random.Random(9).sample(range(len(source_table)), len(source_table))
        input_dir.mkdir()
        stream = read_file_stream(
            spark,
            str(input_dir),
            FreightData(spark, odd_dir).frame(table).schema,
            files_per_batch=1,
        )
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                source_table.take(indices[batch_id::NUM_BATCHES]),
                input_dir / f"{batch_id}.parquet",
            )
            output_df = start_job(
                stream, Schedule(str(tmp_path / "checkpoint"))
            ).finish()
            if batch_id == 1:
                # Simulate a crash after the batch is written but before it is committed to the checkpoint.
                for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
                    commit_file.unlink()
        return output_df

    return run_in_batches


@pytest.fixture
def expected(odd_dir):
    return lambda query: run_sql(load_equivalent_sql(query), odd_dir)[1]


def test_bronze_append_is_exactly_once_with_one_audit_record_per_batch(
    spark, lake, odd_dir, feed, tmp_path
):
    def start_job(stream, schedule):
        return append_to_bronze(stream, lake.bronze, lake.metadata, "scans", schedule)

    scans_df = FreightData(spark, odd_dir).frame(SCANS)
    assert_rows_equal(feed(SCANS, start_job), scans_df)
    audit_rows = lake.metadata.read("scans_audit").collect()
    assert (len(audit_rows), sum(row.records for row in audit_rows)) == (
        NUM_BATCHES,
        scans_df.count(),
    )

    second_stream = FreightData(spark, odd_dir).stream(SCANS)
    assert (
        start_job(second_stream, Schedule(str(tmp_path / "another"))).finish().count()
        == 2 * scans_df.count()
    )


def test_processing_time_trigger_upserts_latest_versions(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    schedule = Schedule(str(tmp_path / "checkpoint"), "100 milliseconds")
    input_dir.mkdir()
    stream = read_file_stream(spark, str(input_dir), "id bigint, version int")
    job = upsert_latest(
        stream,
        lake.silver,
        "things",
        ["id"],
        ["version"],
        range_shard(col("id"), 2),
        schedule,
    )
    try:
        for version, id_range in {2: (0, 4), 1: (3, 6), 3: (0, 1)}.items():
            spark.range(*id_range).withColumn("version", lit(version)).write.parquet(
                str(input_dir), mode="append"
            )
            job.query.processAllAvailable()
        assert_rows_equal(job.read(), enumerate([3, 2, 2, 2, 1, 1]))
    finally:
        job.query.stop()


def test_violations_are_logged_exactly_once(spark, lake, odd_dir, feed, expected):
    approved = FreightData(spark, odd_dir).approved()
    log_df = feed(
        SCANS,
        lambda stream, schedule: streams.start_scan_rules(
            stream, approved, lake.validation, schedule
        ),
    )
    assert_rows_equal(log_df, expected(streams.streamed_violations))


@pytest.mark.parametrize(
    ("table", "start", "query"),
    [
        (SCANS, streams.start_depot_quality, streams.streamed_depot_quality),
        (ORDERS, streams.start_order_watch, streams.streamed_repeated_orders),
        (ORDERS, streams.start_silver_orders, streams.streamed_silver_orders),
    ],
)
def test_streaming_merges_process_each_row_exactly_once(
    lake, feed, expected, table, start, query
):
    assert_rows_equal(
        feed(table, lambda stream, schedule: start(stream, lake.silver, schedule)),
        expected(query),
    )
