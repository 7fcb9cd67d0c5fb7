"""Status, failure type and severity labels for validation results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from assayer.functions.numbers import Bounds

PASSED = "Passed"
FAILED = "Failed"

# Failure types.
ROW_LEVEL = "RowLevel"
SCHEMA = "Schema"
TYPE_MISMATCH = "TypeMismatch"
AGGREGATE = "Aggregate"
UNKNOWN = "Unknown"
ERROR = "Error"
RULE_FAILED = "Rule Failed"

NO_ANOMALY = "No anomaly detected"

# Minimum fractions of affected rows for Medium and High anomaly severity.
MEDIUM_RATE_THRESHOLD = 0.01
HIGH_RATE_THRESHOLD = 0.05


def status(passed: Column) -> Column:
    """Return Passed if the condition is true, and Failed if it is false or null."""
    return when(passed, PASSED).otherwise(FAILED).alias("status")


def evaluate_bounds(observed: Column, bounds: Bounds) -> list[Column]:
    """Return ``status`` and ``failure_type`` columns for a bounds check. A null statistic fails as Unknown."""
    failure_type = when(observed.isNull(), UNKNOWN).when(
        bounds.outside(observed), AGGREGATE
    )
    return [status(failure_type.isNull()), failure_type.alias("failure_type")]


def severity(share: Column) -> Column:
    """Map the fraction of affected rows to Low, Medium or High severity. Null maps to Low."""
    return (
        when(share >= HIGH_RATE_THRESHOLD, "High")
        .when(share >= MEDIUM_RATE_THRESHOLD, "Medium")
        .otherwise("Low")
        .alias("severity")
    )
