"""Convert raw documents to token IDs: filter by language and quality, deduplicate, decontaminate and tokenize.

Each stage reads the full output of the previous stage and is written to Parquet before the next one starts. Filtering
stages leave retained rows and all columns unchanged, including extra columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from assayer.llm.decontamination import decontaminate
from assayer.llm.language import LanguageBloomFilters, filter_by_language
from assayer.llm.quality import QualityModel, filter_by_quality
from assayer.llm.queries import (
    MIN_QUALITY_SCORE,
    NEAR_DUPLICATE_SIMHASH,
    read_table,
    compute_round_trips,
)
from assayer.llm.simhash import drop_near_duplicates
from assayer.session import build_session, new_scratch_path
from assayer.sources.folders import escape_glob


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on non-null ``lang`` labels and drop texts that are null, lack letters or match no language.

    If no row has a ``lang`` label, there are no languages to match, so every text containing a letter is kept.
    """
    return filter_by_language(docs, LanguageBloomFilters.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the documents in ``labels`` and drop low-scoring rows. Keep all if there are no labels."""
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the document with the lowest ID, even if it is repeated."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMHASH)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that shares a passage with the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ``ids`` (none for null text), with digests of the IDs and the decoded text."""
    return compute_round_trips(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized output of the final stage.

    Each stage writes a new directory named after it under ``output_dir``, which defaults to a shared scratch path.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.data_dir, arguments.output_dir)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
