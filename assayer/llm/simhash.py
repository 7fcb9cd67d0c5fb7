"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Texts are read once and never shuffled. Fingerprints are deduplicated, vantage-point trees run an exact radius search
over them, and the connected components of the resulting edges form the near-duplicate groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from assayer.llm.batches import (
    apply_to_column,
    map_batches,
    top_level_col,
    sanitise_text,
    with_struct_fields,
)
from assayer.llm.fitting import bounded_sample
from assayer.llm.vantage_trees import Region, ShardTree, find_spanning_edges
from assayer.operators.components import connected_components
from assayer.operators.lookups import Lookup, lookup_join
from assayer.session import pin

# XXH64 seed, matching the one used by Spark's xxhash64.
HASH_SEED = 42

# Fingerprints sampled per shard to fit the shard tree, and the tree's maximum depth.
SAMPLE_PER_SHARD = 64
MAX_SHARD_DEPTH = 16

_SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles; fingerprints match at a Hamming distance up to ``max_distance``.

    ``shard_size`` is the approximate number of fingerprints per search task and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 50_000

    def fingerprints(self, texts: pa.Array) -> pa.Int64Array:
        return pa.array(
            map(self._fingerprint, texts.cast(pa.large_binary()).to_pylist()),
            pa.int64(),
        )

    def _fingerprint(self, text: bytes) -> int:
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*[islice(words, offset, None) for offset in range(shingle_size)]),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return (
            np.packbits(2 * bit_counts > len(words) - shingle_size + 1)
            .view(np.int64)
            .item()
        )


def with_fingerprints(
    documents: DataFrame, simhash: SimHash = SimHash(), text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, in which a bit is set if it is set in more than half of the text's shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated as
    a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    fingerprint = apply_to_column(
        documents.sparkSession, simhash.fingerprints, sanitise_text(text_col), "bigint"
    )
    return with_struct_fields(documents, struct(fingerprint.alias("fingerprint")))


def build_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return (``left``, ``right``) edges that connect two fingerprints if and only if a chain of matches does."""
    distinct = pin(fingerprints.select("fingerprint").dropna().distinct())
    radius = simhash.max_distance
    depth = min((distinct.count() // simhash.shard_size).bit_length(), MAX_SHARD_DEPTH)
    sample = bounded_sample(distinct, SAMPLE_PER_SHARD * ((1 << depth) - 1))
    tree = distinct.sparkSession.sparkContext.broadcast(
        ShardTree(sample.toArrow()["fingerprint"].to_numpy(), depth)
    )

    def assign_shards(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        assignments = tree.value.deal(batch["fingerprint"].to_numpy(), radius)
        return [
            pa.RecordBatch.from_pylist(
                [{"shard": shard, **vars(region)} for shard, region in assignments]
            )
        ]

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        region = Region(
            *[
                shard[name].combine_chunks().flatten().to_numpy()
                for name in ("residents", "visitors")
            ]
        )
        return pa.table(
            list(find_spanning_edges(region, radius)), names=["left", "right"]
        )

    shards = map_batches(
        distinct,
        assign_shards,
        "shard bigint, residents array<bigint>, visitors array<bigint>",
    )
    return shards.groupBy("shard").applyInArrow(
        find_shard_edges, "left bigint, right bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicates.

    ``component_id`` is the minimum id in the row's connected component, including its own. Texts with no words and
    rows with a null id are matched like any others; a group with only null ids has a null ``component_id``.
    """
    texts = documents.select(
        top_level_col(id_col).alias("doc_id"), top_level_col(text_col).alias("text")
    )
    fingerprints = pin(with_fingerprints(texts, simhash).drop("text"))
    roots = connected_components(
        build_fingerprint_edges(fingerprints, simhash)
    ).withColumnRenamed("node", "fingerprint")
    with_root = lookup_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = with_root.groupBy("root").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    with_canonical_id = lookup_join(
        with_root, groups.filter("members > 1").drop("members"), ["root"], "left"
    )
    return with_canonical_id.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the canonical (minimum id) document of each near-duplicate group, with all its columns.

    Rows that share an id, including a null id, are deduplicated by text and kept if any of them is canonical.
    """
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    by_id = find_near_duplicate_groups(documents, simhash, id_col, text_col).groupBy(
        "doc_id"
    )
    duplicates = pin(
        by_id.agg(F.max(is_canonical).alias("leads"), count("*").alias("rows")).filter(
            "rows > 1 OR NOT leads"
        )
    )
    unique_docs = Lookup(duplicates.select("doc_id"), ["doc_id"]).join(
        documents, "left_anti", on=[top_level_col(id_col)]
    )
    shared_ids = duplicates.filter("leads").select("doc_id")
    if shared_ids.isEmpty():
        return unique_docs
    shared_id_docs = Lookup(shared_ids, ["doc_id"]).join(
        documents, "left_semi", on=[top_level_col(id_col)]
    )
    return unique_docs.union(shared_id_docs.dropDuplicates([id_col, text_col]))
