"""Synthetic texts and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assayer.operators.frames import create_local_dataframe

SYLLABLES = {
    "north": ["th", "ing", "sh", "wo", "rk", "ea", "ly"],
    "south": ["ña", "ción", "ra", "do", "que", "os", "ll"],
    "east": ["ща", "но", "ви", "ть", "ко", "за", "ый"],
}

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    score SEED words position n_tokens ids decoded fingerprint root rank node id host verdict layout item_id start
    content _results _salt _lookup_key_0 _parsed a.b
""".split()


def words(count: int, seed: object, language: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_prose(count: int, seed: object, language: str = "north") -> str:
    return " ".join(words(count, seed, language)).capitalize() + "."


def make_corrupted_text(count: int, seed: int, language: str = "north") -> str:
    """Deliberately corrupted prose: shouted, strewn with symbols, or stuttering."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}###",
        lambda word: f"{word} {word} {word}",
    ]
    return " ".join(map(corruptions[seed % 3], words(count, seed, language)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two words",
    "Two words",
    "  It's   we'll\n\n they'RE  don't 1234567 \t x  ",
    "naïve café\xa0 \xa0x\u2003  y\u3000 \x85 z\x1c \x1f e\u0301 \u0301 İSTANBUL ΟΔΟΣ ß",
    "日本語のテキスト 한국어 привет мир 👩‍👩‍👧 \U0001fae8\U000e0041\x00\ufffd",
    "<|endoftext|> <s> </s> <0x0A> <unk>",
    "a" * 3000 + " " * 2000 + "=" * 1500,
    "".join(words(2000, "unbroken")),
    make_prose(60_000, "very long"),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions. IDs start at 0 unless provided."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
