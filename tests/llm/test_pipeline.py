"""Tests for the full pipeline on a synthetic corpus that exercises every filter stage, and for queries on empty tables."""

import hashlib

import pytest

import corpus_pipeline
from assayer.llm import queries
from assayer.operators.frames import create_local_dataframe
from tests.llm.samples import (
    SYLLABLES,
    make_corrupted_text,
    make_prose,
    with_clashing_columns,
)

LEAKED_BENCHMARK_TEXT = make_prose(30, "benchmark item")


def write_table(spark, directory, name, rows, schema):
    with_clashing_columns(create_local_dataframe(spark, rows, schema)).coalesce(
        2
    ).write.parquet(f"{directory}/{name}.parquet")


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    languages = list(SYLLABLES) * 40
    clean_rows = [
        (doc_id, make_prose(60, doc_id, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    clean_rows += [
        (120, make_prose(40_000, "long"), None),
        (None, make_prose(60, "nameless"), "north"),
    ]
    removed_by_stage = {
        "language_id": [
            (200, None, None),
            (201, "", "north"),
            (202, "1 2 3", None),
            (203, "αβγ δεζ ηθι", None),
        ],
        "quality": [
            (doc_id, make_corrupted_text(60, doc_id // 3, lang), lang)
            for doc_id, lang in enumerate(languages[:45], 300)
        ],
        "near_dedup": [
            (400, clean_rows[0][1], "north"),
            (401, clean_rows[1][1].replace(" ", "\n"), None),
            clean_rows[2],
        ],
        "decontamination": [
            (
                500,
                f"{make_prose(50, 500)} {LEAKED_BENCHMARK_TEXT} {make_prose(50, 501)}",
                "north",
            )
        ],
    }
    remaining_rows = [
        *clean_rows,
        *(row for rows in removed_by_stage.values() for row in rows),
    ]
    write_table(
        spark,
        tmp_path,
        "documents",
        remaining_rows,
        "doc_id bigint, text string, lang string",
    )
    labels = [
        *((doc_id, 1) for doc_id in range(80)),
        *((doc_id, 0) for doc_id in range(300, 336)),
        (None, None),
    ]
    write_table(spark, tmp_path, "labels", labels, "doc_id bigint, quality int")
    write_table(
        spark,
        tmp_path,
        "benchmark",
        [(0, LEAKED_BENCHMARK_TEXT), (1, None)],
        "item_id int, text string",
    )

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    for stage, rows in removed_by_stage.items():
        for row in rows:
            remaining_rows.remove(row)
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert (
            stage_df.columns == queries.read_table(spark, tmp_path, "documents").columns
        )
        assert sorted((row[:3] for row in stage_df.collect()), key=str) == sorted(
            remaining_rows, key=str
        )
    decoded_digests = {
        row.doc_id: row.decoded_sha256
        for row in tokens_df.collect()
        if 4 * row.n_tokens == len(row.ids)
    }
    assert decoded_digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text, _ in clean_rows
    }


@pytest.fixture(scope="module")
def no_rows_dir(spark, data_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("no_rows")
    for name in "documents", "labels", "benchmark", "pages", "embeddings":
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.token_counts,
        queries.nearest_embeddings,
        queries.url_verdicts,
        queries.near_duplicates,
        queries.predicted_languages,
        queries.quality_scores,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
