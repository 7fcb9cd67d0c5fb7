"""Tests for word splitting, token counts and byte-level BPE against their reference libraries."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from assayer.llm import queries
from assayer.llm.batches import iter_slices
from assayer.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    with_decoded_bytes,
    with_token_ids,
)
from assayer.llm.token_counts import UnigramCounter, with_token_counts
from assayer.llm.words import WordCache, split_words
from assayer.operators.frames import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_doc_id, documents, make_prose

TRICKY_TEXTS = st.lists(
    st.text(st.sampled_from("ab e's1.\n\t\xa0\x85\x1c\u2003é日😀"), max_size=30),
    max_size=8,
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def to_arrow_strings(texts) -> pa.Array:
    return pa.array(texts, pa.string())


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_rank_file(queries.get_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = (
        Path(queries.get_tokenizer_path(queries.BYTE_RANKS)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_unigram_counter(scores: dict[str, float], byte_fallback: bool):
    """Return a reference token counter backed by the tokenizers library's unigram model."""
    byte_pieces = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    )
    tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback
        )
    )
    return lambda text: (
        len(tokenizer.encode(f" {text}".replace(" ", "▁"))) if text else 0
    )


def test_slices_cover_all_rows_and_split_at_target_size():
    assert [
        (rows.start, rows.stop)
        for rows in iter_slices(np.array([4, 4, 4, 50, 0, 1]), 10)
    ] == [(0, 3), (3, 4), (4, 6)]


def test_splits_words_before_spaces_not_preceded_by_whitespace():
    words, offsets = split_words(
        to_arrow_strings(["skipped", "да нет  x\xa0 y", "", " z"])[1:]
    )
    assert (words.to_pylist(), offsets.tolist()) == (
        ["да", " нет", "  x\xa0 y", " z"],
        [0, 3, 3, 4],
    )


def test_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array(map(len, words), pa.int64()), pa.int64(), size=5
    )
    for seed in range(5):
        texts = [make_prose(40, (seed, i)) for i in range(5)]
        assert cache.sums(to_arrow_strings(texts)).to_pylist() == list(map(len, texts))


@deterministic_settings
@given(texts=TRICKY_TEXTS)
def test_bpe_matches_tiktoken_on_mixed_whitespace(codec, tiktoken_ids, texts):
    assert codec.encode(to_arrow_strings(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_bpe_breaks_ties_leftmost_at_every_piece_length(seed):
    rng = random.Random(seed)
    random_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *random_tokens]
        )
    }
    lengths = [*range(70), 512, 513, 999]
    texts = [
        "".join(rng.choices(letters, k=length))
        for letters in ("a", "ab")
        for length in lengths
    ]
    reference_encode = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    assert BytePairCodec(ranks, ".+").encode(
        to_arrow_strings(texts)
    ).to_pylist() == list(map(reference_encode, texts))


def test_edge_case_documents_round_trip_exactly(spark, codec, tiktoken_ids):
    round_trip_df = with_decoded_bytes(
        with_token_ids(documents(spark, EDGE_CASE_TEXTS), codec), codec
    )
    rows = sorted(
        round_trip_df.select("doc_id", "ids", "decoded", "_results").collect()
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert [row[1:] for row in rows] == [
        (tiktoken_ids(text), text.encode(), "mine") for text in texts
    ]


def test_out_of_vocabulary_ids_decode_to_null(spark, codec, tiktoken_ids):
    id_lists = [None, [], [1, None], [-1], [50256], tiktoken_ids("fine")]
    df = create_local_dataframe(
        spark, enumerate(id_lists), "doc_id int, ids array<int>"
    )
    assert collect_by_doc_id(with_decoded_bytes(df, codec), "decoded") == [
        b"",
        b"",
        None,
        None,
        None,
        b"fine",
    ]
    packed_ids = [
        None,
        b"",
        b"cut",
        *collect_by_doc_id(
            with_token_ids(documents(spark, ["fine"]), codec, packed=True), "ids"
        ),
    ]
    df = create_local_dataframe(spark, enumerate(packed_ids), "doc_id int, ids binary")
    assert collect_by_doc_id(with_decoded_bytes(df, codec), "decoded") == [
        b"",
        b"",
        None,
        b"fine",
    ]


def test_corpus_digests_match_tiktoken(spark, data_dir, tiktoken_ids):
    def compute_digests(text: str) -> tuple:
        ids = np.array(tiktoken_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = queries.read_table(spark, data_dir, "documents").collect()
    expected = [(row.doc_id, *compute_digests(row.text or "")) for row in rows]
    assert sorted(
        queries.compute_round_trip_digests(spark, data_dir).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("letters", ["ab", "ab▁"])
def test_token_counts_match_unigram_tie_breaking(byte_fallback, letters):
    for seed in range(40):
        rng = random.Random(seed)
        pieces = (
            "".join([rng.choice("ab▁"), *rng.choices(letters, k=rng.randint(0, 3))])
            for _ in range(14)
        )
        scores = {piece: -float(rng.randint(1, 4)) for piece in pieces}
        texts = [
            "".join(rng.choices("aaabbb é", k=rng.randint(0, 25))) for _ in range(30)
        ]
        expected = list(map(make_unigram_counter(scores, byte_fallback), texts))
        assert (
            UnigramCounter(scores, byte_fallback)
            .count(to_arrow_strings(texts))
            .to_pylist()
            == expected
        )


def test_edge_case_and_corpus_token_counts_match_full_segmentation(spark, data_dir):
    path = queries.get_tokenizer_path(queries.PIECE_MODEL)
    model = SentencePieceProcessor(model_file=path)
    count_tokens = make_unigram_counter(
        {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(259, len(model))
        },
        True,
    )
    texts = [text for text in EDGE_CASE_TEXTS if "<s>" not in (text or "")]
    counts_df = with_token_counts(
        documents(spark, texts), UnigramCounter.from_sentencepiece(path)
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == list(map(count_tokens, texts))
    corpus_texts = collect_by_doc_id(
        queries.read_table(spark, data_dir, "documents"), "text"
    )
    assert collect_by_doc_id(queries.token_counts(spark, data_dir), "n_tokens") == list(
        map(count_tokens, corpus_texts)
    )


def test_special_tokens_are_counted_as_plain_text():
    counter = UnigramCounter.from_sentencepiece(
        queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    assert (
        min(counter.count(to_arrow_strings(["</s>", "<0x0A>", "<unk>"])).to_pylist())
        > 2
    )
