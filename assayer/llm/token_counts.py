"""Count the tokens a unigram tokeniser would produce, without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass over the matches tracks the best
score and its token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Mapping
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from sentencepiece import SentencePieceProcessor

from assayer.llm.batches import apply_to_column, sanitise_text, with_struct_fields
from assayer.llm.words import WordCache

# SentencePiece's space symbol, and the penalty it subtracts from the lowest piece score for an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def _with_leading_space(text: str) -> str:
    return text and f" {text}"


class UnigramCounter:
    """Counts the tokens in a text's highest-scoring segmentation.

    Scores are summed in double precision, as in the ``tokenizers`` library. Ties at a position go to the path with
    the longest final piece, matching ``tokenizers`` and SentencePiece. With ``byte_fallback``, an out-of-vocabulary
    character counts as one token per UTF-8 byte; otherwise each run of such characters counts as one token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalise: Callable[[str], str] = _with_leading_space,
    ):
        pieces = {
            piece.replace(SPACE_MARK, " "): score for piece, score in scores.items()
        }
        self._byte_fallback = byte_fallback
        self._normalise = normalise
        self._characters = frozenset(piece for piece in pieces if len(piece) == 1)
        self._unknown = (1, min(pieces.values()) - UNKNOWN_PENALTY)
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        # Counts can be cached per word unless a piece, or a run of unknown characters, can cross a word boundary.
        spans_words = " " not in pieces or any(
            re.search("[^ ] ", piece) for piece in pieces
        )
        self._memo = None if spans_words else WordCache(self._count_each, pa.int64())

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramCounter:
        """Load the pieces, scores and normaliser from a model file. Control tokens in a text count as plain text.

        Other model types are also read as a unigram vocabulary, so counts will differ from their native tokenisation.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = dict(
            zip(model.id_to_piece(normal_ids), model.get_score(normal_ids), strict=True)
        )
        return cls(scores, any(map(model.is_byte, ids)), model.Normalize)

    def count(self, texts: pa.Array) -> pa.Int64Array:
        normalised = [
            self._normalise(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        return (
            self._memo.sums(pa.array(normalised, pa.string()))
            if self._memo
            else self._count_each(normalised)
        )

    def _count_each(self, texts: list[str]) -> pa.Int64Array:
        return pa.array(map(self._viterbi, texts), pa.int64())

    def _viterbi(self, text: str) -> int:
        """Count tokens on the best path. Matches are ordered by end index, longest first; index -1 is the start state."""
        matches = self._automaton.iter(text)
        unknown = self._unknown
        if not self._characters.issuperset(text):
            unknown_matches = [
                (end, unknown)
                for end, char in enumerate(text)
                if char not in self._characters
            ]
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, match in matches:
            prev = end - match[0]
            score = best_scores[prev] + match[1]
            if score > best_scores[end]:
                best_scores[end], num_tokens = score, 1
                if match is unknown:
                    encoded = text[end].replace(" ", SPACE_MARK).encode()
                    num_tokens = (
                        len(encoded)
                        if self._byte_fallback
                        else int(last_unknown != prev)
                    )
                    last_unknown = end
                counts[end] = counts[prev] + num_tokens
        return counts[len(text) - 1]


def with_token_counts(
    documents: DataFrame, counter: UnigramCounter, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, which is 0 for null and empty texts. Requires no shuffle."""
    counts = apply_to_column(
        documents.sparkSession, counter.count, sanitise_text(text), "bigint"
    )
    return with_struct_fields(documents, struct(counts.alias("n_tokens")))
