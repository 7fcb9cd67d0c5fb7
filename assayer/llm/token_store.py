"""On-disk store of token ids, compressed per document with a shared Zstandard dictionary.

Short documents have too little redundancy to compress well on their own. A shared dictionary improves compression
while preserving random access to each document. A store is a folder containing:

- ``shard-NNNNNN.zst``: one Zstandard frame per document, holding its token ids as little-endian unsigned integers.
  Reading the shards in file name order yields the documents in ascending id order.
- ``dictionary.zdict``: the compression dictionary shared by all frames.
- ``index``: a Parquet table with each document's shard, frame offset and length, and token offset and count.
- ``manifest.json``: the token id width, the dictionary and tokeniser hashes, and each shard's starting token offset.
  It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, spark_partition_id, when, xxhash64
from tokenizers import Tokenizer

from assayer.llm.batches import (
    BATCH_BYTES,
    apply_to_column,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    top_level_col,
    pack_ids,
    get_lengths,
    iter_slices,
    sanitise_text,
)
from assayer.llm.fitting import bounded_sample
from assayer.llm.words import WordCache
from assayer.operators.frames import create_local_dataframe
from assayer.operators.lookups import lookup_join
from assayer.sources.folders import (
    list_entries,
    escape_glob,
    make_folder,
    qualify_folder_path,
)

DICTIONARY_FILE = "dictionary.zdict"
MANIFEST_FILE = "manifest.json"
INDEX_FOLDER = "index"

# Maximum size of the documents used to train the dictionary; longer ones gain little from it.
SHORT_DOCUMENT_MAX_BYTES = 16 << 10

_INDEX_COLUMNS = (
    "shard int, offset bigint, length bigint, start_in_shard bigint, n_tokens bigint"
)
_WORDS_PER_CALL = 64
_MAX_CACHED_WORDS = 500_000


class IdSerialiser:
    """Tokenises each text using a ``tokenizers`` file, appends ``end_id`` and serialises the ids to bytes.

    Special tokens, truncation and padding are disabled. Set ``by_words`` to cache token ids per word. This is only
    valid if the tokeniser splits on spaces and newlines and discards them, as the CLIP and BERT tokenisers do.
    """

    def __init__(self, tokenizer_path: str, end_id: int, by_words: bool = False):
        tokenizer_json = Path(tokenizer_path).read_bytes()
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            WordCache(self._encode_words, pa.list_(pa.int32()), _MAX_CACHED_WORDS)
            if by_words
            else None
        )
        self.end_id = end_id
        self.tokenizer_sha256 = hashlib.sha256(tokenizer_json).hexdigest()
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        if self._memo:
            ids = self._memo.concatenations(pc.replace_substring(texts, "\n", " "))
        else:
            ids = self._encode_texts(texts.to_pylist())
        lengths = get_lengths(ids)
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype(f"<u{self.id_bytes}"),
            lengths_to_offsets(lengths)[1:],
            self.end_id,
        )
        return to_binary_array(
            terminated_ids, self.id_bytes * lengths_to_offsets(lengths + 1)
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches to amortise call overhead, using token offsets to split the ids by word."""
        ids, word_starts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word if word[0] == " " else f" {word}"
                for word in words[start : start + _WORDS_PER_CALL]
            ]
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            char_offsets = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            word_starts.append(
                len(ids)
                + char_offsets.searchsorted(
                    list(accumulate(map(len, batch[:-1]), initial=0))
                )
            )
            ids += encoding.ids
        return to_list_array(
            pa.array(ids, pa.int32()), np.concatenate([*word_starts, [len(ids)]])
        )


def _locate(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark folder URI and a file name to an Arrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", f"{folder}/{name}"), safe="/:@")
    )


def _read_file(folder: str, name: str) -> bytes:
    filesystem, path = _locate(folder, name)
    with filesystem.open_input_file(path) as file:
        return file.read()


def _write_file(folder: str, name: str, content: bytes) -> None:
    filesystem, path = _locate(folder, name)
    with filesystem.open_output_stream(path, compression=None) as file:
        file.write(content)


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.zst"


@dataclass(frozen=True)
class Manifest:
    id_bytes: int
    end_id: int
    tokenizer_sha256: str
    dictionary_sha256: str
    shards: list[int]
    shard_starts: list[int]
    n_tokens: int


class TokenStore:
    """Reader for a completed store. Opening it fails if the dictionary hash does not match the manifest."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_folder_path(spark, folder)
        self.manifest = Manifest(**json.loads(_read_file(self.folder, MANIFEST_FILE)))
        self.dictionary = _read_file(self.folder, DICTIONARY_FILE)
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest.dictionary_sha256
        ):
            raise ValueError(
                f"The dictionary in {folder} does not belong to its shards"
            )

    def index(self) -> DataFrame:
        """Return one index row per document, with its global token offset in ``start``."""
        shard_starts = zip(
            self.manifest.shards, self.manifest.shard_starts, strict=True
        )
        index_df = self.spark.read.parquet(escape_glob(f"{self.folder}/{INDEX_FOLDER}"))
        joined_df = lookup_join(
            index_df,
            create_local_dataframe(self.spark, shard_starts, "shard int, start bigint"),
            ["shard"],
        )
        return joined_df.withColumn("start", col("start") + col("start_in_shard")).drop(
            "start_in_shard"
        )

    def read(self, where: Column | str = "true", packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the documents whose index rows match ``where``.

        Only matching frames are read. With ``packed``, ids are packed into bytes as little-endian uint32 values.
        """
        folder = self.folder
        dictionary = self.dictionary
        id_bytes = self.manifest.id_bytes

        def read_batch(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for rows in iter_slices(entries["n_tokens"].to_numpy(), BATCH_BYTES // 4):
                payloads = [
                    decompressor.decompress(frame)
                    for frame in _read_frames(folder, entries[rows])
                ]
                flat_ids = np.frombuffer(b"".join(payloads), f"<u{id_bytes}").astype(
                    np.int32
                )
                ids = to_list_array(
                    flat_ids, lengths_to_offsets(list(map(len, payloads))) // id_bytes
                )
                yield entries[rows].select(["doc_id", "start"]).append_column(
                    "ids", pack_ids(ids) if packed else ids
                )

        index_df = self.index().filter(where)
        ids_type = "binary" if packed else "array<int>"
        return map_batches(
            index_df,
            read_batch,
            f"{_id_column_ddl(index_df)}, start bigint, ids {ids_type}",
        )


def _id_column_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _read_frames(folder: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    locations = entries.select(["shard", "offset", "length"]).to_pylist()
    for shard, frames in groupby(locations, key=lambda location: location["shard"]):
        filesystem, path = _locate(folder, shard_name(shard))
        with filesystem.open_input_file(path) as file:
            yield from (
                file.read_at(frame["length"], frame["offset"]) for frame in frames
            )


def write_token_store(
    documents: DataFrame,
    folder: str,
    serialiser: IdSerialiser,
    key: str = "doc_id",
    text: str = "text",
    dictionary_bytes: int = 112 << 10,
    dictionary_documents: int = 2_000,
    level: int = 3,
) -> TokenStore:
    """Write all rows to a store in a new or empty folder, on a file system accessible to both Spark and Arrow.

    Rows are sorted by id (nulls first), then by text hash, and are not deduplicated. A null or empty text is stored
    as just the end id. The dictionary is trained on at most ``dictionary_documents`` short documents, and is left
    empty if there are too few. Texts are shuffled once, and each non-empty shuffle partition becomes a shard.
    """
    spark = documents.sparkSession
    if list_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    folder = qualify_folder_path(spark, folder)
    texts = documents.select(
        top_level_col(key).alias("doc_id"), sanitise_text(text).alias("text")
    )

    dictionary = _train_dictionary(
        texts, serialiser, dictionary_bytes, dictionary_documents
    )
    _write_file(folder, DICTIONARY_FILE, dictionary)
    index_df = _write_shards(texts, folder, serialiser, dictionary, level)
    index_df.write.parquet(f"{folder}/{INDEX_FOLDER}")

    stored_index_df = spark.read.parquet(escape_glob(f"{folder}/{INDEX_FOLDER}"))
    tokens_by_shard = dict(
        sorted(stored_index_df.groupBy("shard").sum("n_tokens").collect())
    )
    *shard_starts, n_tokens = accumulate(tokens_by_shard.values(), initial=0)
    hashes = serialiser.tokenizer_sha256, hashlib.sha256(dictionary).hexdigest()
    manifest = Manifest(
        serialiser.id_bytes,
        serialiser.end_id,
        *hashes,
        list(tokens_by_shard),
        shard_starts,
        n_tokens,
    )
    _write_file(folder, MANIFEST_FILE, json.dumps(asdict(manifest)).encode())
    return TokenStore(spark, folder)


def _train_dictionary(
    texts: DataFrame,
    serialiser: IdSerialiser,
    dictionary_bytes: int,
    max_documents: int,
) -> bytes:
    short_texts = texts.select(
        when(octet_length("text") <= SHORT_DOCUMENT_MAX_BYTES, col("text")).alias(
            "text"
        )
    )
    serialised_ids = apply_to_column(
        texts.sparkSession, serialiser, col("text"), "binary"
    )
    samples = (
        bounded_sample(short_texts, max_documents)
        .dropna()
        .select(serialised_ids)
        .toArrow()[0]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shards(
    texts: DataFrame,
    folder: str,
    serialiser: IdSerialiser,
    dictionary: bytes,
    level: int,
) -> DataFrame:
    """Return the index DataFrame. Evaluating it writes the shards as a side effect.

    Each shard is written to a temporary file and renamed once complete. Task retries are idempotent.
    """
    serialiser_bc = texts.sparkSession.sparkContext.broadcast(serialiser)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        shard = TaskContext.get().partitionId()
        byte_offset = 0
        token_offset = 0
        filesystem, path = _locate(folder, shard_name(shard))
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], batches):
                payloads = serialiser_bc.value(batch["text"])
                frames = [
                    compressor.compress(payload) for payload in payloads.to_pylist()
                ]
                file.write(b"".join(frames))
                lengths, token_counts = (
                    np.array(list(map(len, frames))),
                    get_lengths(payloads) // serialiser_bc.value.id_bytes,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "offset": byte_offset + lengths_to_offsets(lengths)[:-1],
                        "length": lengths,
                        "start_in_shard": token_offset
                        + lengths_to_offsets(token_counts)[:-1],
                        "n_tokens": token_counts,
                    }
                )
                byte_offset, token_offset = (
                    byte_offset + lengths.sum(),
                    token_offset + token_counts.sum(),
                )
        filesystem.move(temp_path, path)

    # Use the source partition id as the last range key, so heavily duplicated rows can spread across shards.
    keyed_df = texts.withColumns(
        {"content": xxhash64("text"), "source": spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "content", "source"
    ).sortWithinPartitions("doc_id", "content")
    return sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, f"{_id_column_ddl(texts)}, {_INDEX_COLUMNS}"
    )
