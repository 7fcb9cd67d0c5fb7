"""Queries that run each operator on a directory of corpus tables, as short functions of ``(spark, data_dir)``.

Tokeniser files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2

from assayer.llm.byte_bpe import BytePairCodec, with_round_trip
from assayer.llm.decontamination import find_contaminated_documents
from assayer.llm.language import LanguageBloomFilters, with_language
from assayer.llm.neighbour_graph import NeighbourGraph
from assayer.llm.neighbour_search import find_nearest_neighbours
from assayer.llm.quality import QualityModel, with_quality_score
from assayer.llm.simhash import SimHash, find_near_duplicate_groups
from assayer.llm.token_counts import UnigramCounter, with_token_counts
from assayer.llm.token_store import IdSerialiser, write_token_store
from assayer.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from assayer.session import new_scratch_path
from assayer.sources.folders import escape_glob

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

END_ID = 1
QUERY_EVERY = 20
NUM_NEIGHBOURS = 20
MIN_QUALITY_SCORE = 0.3
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=2)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# DuckDB query for the url_verdicts columns that do not depend on the model.
MATCHING_URL_RULES_SQL = """
WITH rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
),
urls AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path
    FROM parts
)
SELECT page_id, urls.host, urls.path, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC32 of its id so any engine can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _packed_token_count() -> Column:
    return expr("octet_length(ids) DIV 4").alias("n_tokens")


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark passage, with the match positions."""
    return find_contaminated_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    counter = UnigramCounter.from_sentencepiece(
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return with_token_counts(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id", "n_tokens"
    )


def compute_round_trips(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's packed BPE ``ids``, token count, and SHA-256 digests of the ids and decoded text."""
    codec = BytePairCodec.from_rank_file(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return with_round_trip(documents, codec).select(
        "doc_id",
        _packed_token_count(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def compute_round_trip_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning token counts and digests to compare with another implementation."""
    return compute_round_trips(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding, excluding the embedding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(
        NeighbourGraph.build(embeddings), queries, NUM_NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for each page, with the rule or probability that determined it."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMHASH
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def round_trip_token_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store in the shared scratch directory and summarise the rows read back."""
    serialiser = IdSerialiser(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID, by_words=True
    )
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        serialiser,
    )
    return store.read(packed=True).select(
        "doc_id", "start", _packed_token_count(), crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using Bloom filters fitted with a quarter of the documents held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predicted = with_language(
        documents, LanguageBloomFilters.fit(documents.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using a model trained with a fifth of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = QualityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return with_quality_score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
