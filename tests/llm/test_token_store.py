"""Tests that the token store returns the same IDs as encoding each full text with the tokenizers library."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from assayer.llm import queries
from assayer.llm.token_store import (
    DICTIONARY_FILE,
    IdSerialiser,
    TokenStore,
    write_token_store,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_prose

TOKENIZER_PATH = queries.get_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text, end_id=1: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def serialiser() -> IdSerialiser:
    return IdSerialiser(TOKENIZER_PATH, 1, by_words=True)


@pytest.mark.parametrize(("by_words", "end_id"), [(True, 1), (False, 70_000)])
def test_edge_case_documents_round_trip_in_id_order(
    spark, tmp_path, as_if_large, ids_of, by_words, end_id
):
    reversed_df = documents(
        spark, EDGE_CASE_TEXTS[::-1], range(len(EDGE_CASE_TEXTS))[::-1]
    )
    store = write_token_store(
        reversed_df,
        f"{tmp_path}/a store",
        IdSerialiser(TOKENIZER_PATH, end_id, by_words),
    )
    expected = [ids_of(text, end_id) for text in EDGE_CASE_TEXTS]
    offsets = accumulate(map(len, expected), initial=0)
    assert len(store.manifest.shards) > 1
    assert sorted(store.read().collect()) == list(
        zip(range(len(expected)), offsets, expected)
    )


def test_word_boundaries_are_correct_when_normalisation_changes_length(
    ids_of, serialiser
):
    characters = "   \n\t\xa0\u2000ae's1.İ\u0301\u0323\u0344\u0958\u0f73\u1e69\u2adc\u212b\u1100\u1161\u11a8\ufb2c😀"
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 20))) for _ in range(5000)
    ]
    assert serialiser(pa.array(texts)).to_pylist() == [
        np.array(ids_of(text), "<u2").tobytes() for text in texts
    ]


def test_stores_duplicate_rows_and_null_ids(spark, tmp_path, ids_of, serialiser):
    store = write_token_store(
        documents(spark, ["b", "b", "a"], [5, 5, None]), str(tmp_path), serialiser
    )
    assert store.read().orderBy("start").collect() == [
        (None, 0, ids_of("a")),
        (5, 2, ids_of("b")),
        (5, 4, ids_of("b")),
    ]


def test_shards_are_standard_zstd_and_dictionary_improves_compression(
    spark, tmp_path, as_if_large, ids_of, serialiser
):
    texts = [make_prose(25, seed) for seed in range(1500)]
    store = write_token_store(
        documents(spark, texts), str(tmp_path), serialiser, dictionary_bytes=8 << 10
    )
    payloads = [np.array(ids_of(text), "<u2").tobytes() for text in texts]
    compressed = b"".join(map(Path.read_bytes, sorted(tmp_path.glob("*.zst"))))
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    assert decompressor.stream_reader(
        compressed, read_across_frames=True
    ).read() == b"".join(payloads)
    assert len(compressed) < 0.8 * sum(
        len(zstandard.compress(payload)) for payload in payloads
    )
    assert [
        row.ids
        for row in TokenStore(spark, str(tmp_path)).read("doc_id = 777").collect()
    ] == [ids_of(texts[777])]


def test_rejects_existing_store_and_mismatched_dictionary(spark, tmp_path, serialiser):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), serialiser)
        .read()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["a"]), str(tmp_path), serialiser)
    (tmp_path / DICTIONARY_FILE).write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(tmp_path))


def test_full_corpus_round_trips(spark, data_dir, ids_of):
    rows = sorted(queries.read_table(spark, data_dir, "documents").collect())
    id_arrays = [np.array(ids_of(row.text), "<u4") for row in rows]
    offsets = accumulate(map(len, id_arrays), initial=0)
    expected = [
        (row.doc_id, offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, id_arrays)
    ]
    assert sorted(queries.round_trip_token_store(spark, data_dir).collect()) == expected
