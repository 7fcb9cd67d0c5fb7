"""Detect benchmark contamination in documents using spaced seeds, which tolerate word substitutions.

A spaced seed hashes the words at a mask's ``#`` positions and ignores those at its ``-`` positions (Ma, Tromp and Li,
"PatternHunter", 2002). The masks are chosen so that at least one placement avoids all substituted words in a passage.
The join on seeds therefore has no false negatives, and verifying each hit's context removes the false positives.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    bit_or,
    broadcast,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
    zip_with,
)

from assayer.llm.batches import top_level_col
from assayer.operators.lookups import Lookup
from assayer.session import pin

# A word is a single kana or Chinese character, or a run of other letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"

# Maximum Bloom filter rows (two longs each), to bound the broadcast size. Saturation only adds false positives.
BLOOM_FILTER_BLOCKS = 1 << 22


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for matching passages of ``window`` words with up to ``substitutions`` mismatches.

    Masks that could miss such a passage raise ``ValueError``.
    """

    masks: tuple[str, ...] = ("###-#-##", "##--####")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if len(set(map(len, self.masks))) != 1 or any(
            "#" not in mask for mask in self.masks
        ):
            raise ValueError("Masks must be equally long, and each needs a #")
        if not self._finds_all(self.window, self.substitutions):
            raise ValueError(
                f"These masks can miss {self.window} words with {self.substitutions} substitutions"
            )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """Maximum number of words a passage can extend beyond a seed it contains."""
        return self.window - self.span

    def tolerance(self, num_words: int) -> int:
        """Return the maximum substitutions the masks are guaranteed to tolerate in a passage of ``num_words``."""
        return max(
            count
            for count in range(self.substitutions + 1)
            if self._finds_all(num_words, count)
        )

    def _finds_all(self, num_words: int, substitutions: int) -> bool:
        placements = [
            {start + offset for offset, symbol in enumerate(mask) if symbol == "#"}
            for mask in self.masks
            for start in range(num_words - self.span + 1)
        ]
        mismatch_sets = combinations(range(num_words), substitutions)
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in mismatch_sets
        )


def find_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document that shares a passage with a benchmark item (``item_id``, ``text``).

    Matching ignores case, punctuation and whitespace. An item shorter than the window is treated as one passage, with
    the tolerance for its length. Items shorter than the masks never match, as they cannot be distinguished from chance
    overlap; nor do null or empty texts. Rows with the same id, including null, are treated as one document.

    Output columns: ``doc_id``; ``item_id``, the smallest matching id; ``passages``, the number of distinct match start
    positions; ``start_word`` and ``end_word``, the zero-based, end-exclusive range covering all matches; and
    ``substitutions``, the minimum across matches.
    """
    seed_index = Lookup(_build_benchmark_seeds(benchmark, seeds), ["seed"])
    corpus_seeds = _explode_seeds(
        documents.select(
            top_level_col(key).alias("doc_id"),
            _padded_word_hashes(top_level_col(text), seeds),
        ),
        seeds,
    )
    # The Bloom filter drops nearly all seeds map-side, so the corpus is never shuffled.
    candidates = pin(
        _apply_bloom_filter(corpus_seeds, seed_index.frame).select(
            "doc_id", "position", "seed", _seed_context(seeds).alias("found")
        )
    )
    return (
        _verify_hits(seed_index.join(candidates), seeds)
        .groupBy("doc_id")
        .agg(
            F.min("item_id").alias("item_id"),
            count_distinct("start").alias("passages"),
            F.min("start").alias("start_word"),
            F.max(col("start") + col("width")).alias("end_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contaminated_documents`, including all rows that share their ids."""
    contaminated_ids = find_contaminated_documents(
        documents, benchmark, seeds, key, text
    ).select("doc_id")
    return Lookup(contaminated_ids, ["doc_id"]).join(
        documents, "left_anti", on=[top_level_col(key)]
    )


def _padded_word_hashes(text: Column, seeds: SpacedSeeds) -> Column:
    """Hash each word and pad both ends with nulls so that every seed has a fixed-length context."""
    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    padding = array_repeat(lit(None).cast("bigint"), seeds.margin)
    return concat(
        padding, transform(words, lambda word: xxhash64(word)), padding
    ).alias("words")


def _word_count(seeds: SpacedSeeds) -> Column:
    return array_size("words") - 2 * seeds.margin


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode ``words`` into one row per mask and ``position``, with the hash of the selected words as ``seed``."""
    last_position = _word_count(seeds) - seeds.span
    span_words = [
        get("words", col("position") + (seeds.margin + offset))
        for offset in range(seeds.span)
    ]
    hashes = [
        xxhash64(
            lit(mask_idx),
            *[
                word
                for word, symbol in zip(span_words, mask, strict=True)
                if symbol == "#"
            ],
        )
        for mask_idx, mask in enumerate(seeds.masks)
    ]
    positions = texts.withColumn(
        "position", explode(when(last_position >= 0, sequence(lit(0), last_position)))
    )
    return positions.withColumn("seed", explode(array(*hashes)))


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the slice of words covering every passage that could contain the seed."""
    return F.slice("words", col("position") + 1, seeds.span + 2 * seeds.margin)


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per seed and context, deduplicated across benchmark items."""
    item_seeds = _explode_seeds(
        benchmark.select("item_id", _padded_word_hashes(col("text"), seeds)), seeds
    )
    width = least(_word_count(seeds), lit(seeds.window))
    contexts = item_seeds.select(
        "item_id", "seed", _seed_context(seeds).alias("expected"), width.alias("width")
    )
    return contexts.groupBy("seed", "expected", "width").agg(
        F.min("item_id").alias("item_id")
    )


def _apply_bloom_filter(
    corpus_seeds: DataFrame, benchmark_seeds: DataFrame
) -> DataFrame:
    """Keep rows whose seed may be in the benchmark, using a blocked Bloom filter (four bits in one 64-bit block)."""
    block = pmod(
        shiftright("seed", 24),
        lit(min(benchmark_seeds.count() + 1, BLOOM_FILTER_BLOCKS)),
    )
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = benchmark_seeds.groupBy(block.alias("cell")).agg(
        bit_or(bits).alias("bits")
    )
    return corpus_seeds.join(
        broadcast(bloom_filter),
        (block == col("cell")) & (col("bits").bitwiseAND(bits) == bits),
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the passages around each hit that are within tolerance. Out-of-bounds ones sum to null and are dropped."""
    width, offset = col("width"), col("offset")
    mismatches = zip_with(
        "found", "expected", lambda found, expected: (found != expected).cast("int")
    )
    substitutions = aggregate(
        F.slice("differs", offset + 1, width), lit(0), lambda acc, x: acc + x
    )
    tolerances = lit(
        [
            seeds.tolerance(num_words)
            for num_words in range(seeds.span, seeds.window + 1)
        ]
    )
    return (
        hits.withColumn("differs", mismatches)
        .withColumn(
            "offset", explode(sequence(seeds.window - width, lit(seeds.margin)))
        )
        .withColumns(
            {
                "start": col("position") + offset - seeds.margin,
                "substitutions": substitutions,
            }
        )
        .filter(col("substitutions") <= get(tolerances, width - seeds.span))
    )
