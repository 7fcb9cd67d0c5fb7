"""Run NumPy code on size-limited Arrow batches and add the results to the corresponding rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)

from assayer.functions.sql_text import quote_name
from assayer.operators.frames import unique_column_name

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

# Code that makes many passes over every character is fastest on slices that fit in the CPU cache.
CACHE_SLICE_BYTES = 96 << 10

# Multiplicative (Fibonacci) hashing constant: 2^64 divided by the golden ratio, odd and with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def top_level_col(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots."""
    return col(quote_name(name))


def sanitise_text(name: str) -> Column:
    """Read a text column, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(top_level_col(name).cast("string"), lit("")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names.

    The struct is passed through ``explode`` so that it is evaluated once, however often its fields are referenced.
    """
    temp_col = unique_column_name(df, "_results")
    exploded_df = df.withColumn(temp_col, explode(array(struct)))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and add this package to the workers' ``PYTHONPATH``."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[2])
    search_paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), import_root]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys(filter(None, search_paths))
    )


def apply_to_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    slice_size: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text or array column in slices of about ``slice_size`` bytes or elements.

    ``func`` is broadcast, so any model it references is sent to each worker once and reused across tasks.
    """
    configure_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(result_type)
    def apply_in_slices(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                broadcast_func.value(batch[rows])
                for rows in iter_slices(get_lengths(batch), slice_size)
            ]
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results

    return apply_in_slices(values)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the DataFrame's Arrow record batches."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (output for batch in batches for output in func(batch)), schema
    )


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flattened element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def iter_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices covering all rows. Each totals less than ``limit``, excluding its last row."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // limit)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(lengths)])
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and offsets, without copying the data."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text, then return the concatenated code points and the length of each text."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join([*strings, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    return code_points, np.fromiter(map(len, strings), np.int64, len(strings)) + 1


def translated(
    code_points: np.ndarray, rule: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``rule`` to every character, using a lookup table sized to cover the largest code point."""
    return _build_character_table(
        rule, dtype, int(code_points.max(initial=0xFF)).bit_length()
    ).take(code_points)


@cache
def _build_character_table(
    rule: Callable[[str], int], dtype: type, bits: int
) -> np.ndarray:
    return np.array(
        [rule(chr(code_point)) for code_point in range(min(1 << bits, 0x110000))], dtype
    )


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids as little-endian unsigned 32-bit integers."""
    return to_binary_array(
        ids.flatten().to_numpy().astype("<u4"), 4 * lengths_to_offsets(get_lengths(ids))
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    return to_list_array(data.view("<u4").astype(np.int32), offsets // 4)
