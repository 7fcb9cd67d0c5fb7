"""Random sampling for quick inspection, and key-based sampling that keeps related rows together."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, md5, rand, xxhash64

from assayer.tables import Table

SAMPLE_FRACTION = 0.01
MAX_SAMPLE_ROWS = 10_000
SAMPLE_SEED = 42

_DIGEST_DIGITS = 4


@dataclass(frozen=True)
class Sample:
    """The sampled rows with all their columns, the sampling fraction, and the source table's row count."""

    table: Table
    fraction: float
    table_rows: int


def adaptive_sample(
    table: Table,
    fraction: float = SAMPLE_FRACTION,
    cap: int = MAX_SAMPLE_ROWS,
    seed: int = SAMPLE_SEED,
) -> Sample:
    """Sample rows without replacement, reducing the fraction if the expected sample size exceeds ``cap``.

    Any rows still over the cap are dropped at random, so the sample is not biased towards the start
    of the table.
    """
    row_count = table.frame.count()
    if int(row_count * fraction) > cap:
        fraction = cap / row_count
    sampled_df = table.frame.withColumn("_draw", _draw(table.frame, seed)).filter(
        col("_draw") < fraction
    )
    return Sample(
        replace(table, frame=sampled_df.orderBy("_draw").limit(cap).drop("_draw")),
        fraction,
        row_count,
    )


def _draw(df: DataFrame, seed: int) -> Column:
    """Return a pseudorandom value between 0 and 1 for each row. Duplicate rows get different values.

    For Parquet it is derived from the row's position in its file, so it does not depend on cluster size.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        position_hash = xxhash64(
            lit(seed), metadata.file_name, metadata.file_size, metadata.row_index
        )
        df.select(position_hash)
    except AnalysisException:
        return rand(seed)
    return position_hash / 2.0**64 + 0.5


def in_key_sample(key: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return whether a key is in the sample, based only on the MD5 digest of its string value.

    The same keys are therefore selected across tables, engines and file layouts. Null keys are never sampled.
    """
    if fraction >= 1:
        return key.isNotNull()
    hex_threshold = f"{int(fraction * 16**_DIGEST_DIGITS):0{_DIGEST_DIGITS}x}"
    return md5(key.cast("string")) < hex_threshold
