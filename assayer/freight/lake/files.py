"""Views and reconciliation totals for the bronze tables loaded from the company's landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    char_length,
    col,
    count,
    count_if,
    to_date,
    zeroifnull,
)

from assayer.operators.distinct import bitmap_distinct_count, bitmap_bucket
from assayer.plans.ingest import ingest_csv
from assayer.sources.declared import conform_to_schema, explode_with_position
from assayer.sources.json_files import CORRUPT_RECORD
from assayer.sources.lake import Schema
from assayer.sources.landing import LandingFile

CONSIGNMENT_TYPES = {
    "consignment_id": "bigint",
    "depot_code": "string",
    "booked_on": "date",
    "pieces": "int",
    "weight_kg": "double",
    "fragile": "boolean",
    "consignee": "string",
}
TRIP_STOP_TYPES = {
    "trip_id": "bigint",
    "vehicle.plate": "string",
    "vehicle.axles": "bigint",
    "km": "double",
    "co2_kg": "double",
    "stop_no": "int",
    "stop.depot": "string",
    "stop.minutes": "bigint",
}


def load_consignments(file: LandingFile, bronze: Schema) -> DataFrame:
    """Load consignments and return them cast to the expected types, regardless of the file's inferred schema."""
    return ingest_csv(file, bronze, CONSIGNMENT_TYPES)


def explode_trip_stops(trips: DataFrame) -> DataFrame:
    """Drop corrupt records and explode trips to one row per stop, keeping one row for a trip with no stops."""
    valid_df = (
        trips.filter(col(CORRUPT_RECORD).isNull())
        if CORRUPT_RECORD in trips.columns
        else trips
    )
    return conform_to_schema(
        explode_with_position(valid_df, "stops", "stop_no", "stop"), TRIP_STOP_TYPES
    )


def reconcile_scans(scans: DataFrame) -> DataFrame:
    """Compute per-depot control totals to detect loss of rows, timestamp precision, nested nulls or characters."""
    partial_agg_df = scans.groupBy("depot_code", bitmap_bucket(scans.scan_id)).agg(
        count("*").alias("rows"),
        bitmap_distinct_count(scans.scan_id).alias("scans"),
        F.max("received_at").alias("latest"),
        count_if(scans.device.isNull()).alias("no_device"),
        F.sum(array_size("flags")).alias("flags"),
        F.sum(char_length("note")).alias("characters"),
    )
    return partial_agg_df.groupBy("depot_code").agg(
        F.sum("rows").alias("row_count"),
        F.sum("scans").alias("distinct_scans"),
        F.max("latest").alias("last_received_at"),
        F.sum("no_device").alias("null_devices"),
        zeroifnull(F.sum("flags")).alias("flag_count"),
        zeroifnull(F.sum("characters")).alias("note_chars"),
    )


def summarise_daily_arrivals(scans: DataFrame) -> DataFrame:
    """Return the row count, distinct scan count and scan ID range for each received date."""
    partial_agg_df = scans.groupBy(
        to_date("received_at").alias("received_date"), bitmap_bucket(scans.scan_id)
    ).agg(
        count("*").alias("rows"),
        bitmap_distinct_count(scans.scan_id).alias("scans"),
        F.min("scan_id").alias("first"),
        F.max("scan_id").alias("last"),
    )
    return partial_agg_df.groupBy("received_date").agg(
        F.sum("rows").alias("row_count"),
        F.sum("scans").alias("distinct_scans"),
        F.min("first").alias("first_scan_id"),
        F.max("last").alias("last_scan_id"),
    )
