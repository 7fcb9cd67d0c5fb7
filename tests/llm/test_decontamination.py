"""Tests that spaced-seed matching finds the same overlaps as a brute-force comparison of all windows."""

import random
import re
from itertools import combinations

import pytest

from assayer.llm import decontamination, queries
from assayer.llm.decontamination import (
    SpacedSeeds,
    find_contaminated_documents,
    decontaminate,
)
from assayer.operators.frames import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    uses_python_udf,
    with_clashing_columns,
)

PASSAGE = [f"word{i}" for i in range(13)]


def benchmark(spark, texts):
    return with_clashing_columns(
        create_local_dataframe(spark, enumerate(texts), "item_id bigint, text string")
    )


def brute_force_overlaps(texts, items, seeds):
    for doc_id, doc_words in enumerate(map(str.split, texts)):
        matches = []
        for item_id, item_words in enumerate(map(str.split, items)):
            width = min(len(item_words), seeds.window)
            for doc_start in (
                range(len(doc_words) - width + 1) if width >= seeds.span else ()
            ):
                for item_start in range(len(item_words) - width + 1):
                    distance = sum(
                        a != b
                        for a, b in zip(
                            doc_words[doc_start : doc_start + width],
                            item_words[item_start:],
                        )
                    )
                    if distance <= seeds.substitutions and distance <= seeds.tolerance(
                        width
                    ):
                        matches.append(
                            (item_id, doc_start, doc_start + width, distance)
                        )
        if matches:
            item_ids, starts, ends, distances = zip(*matches)
            yield doc_id, min(item_ids), len(set(starts)), min(starts), max(ends), min(
                distances
            )


def test_matches_passages_with_at_most_two_substitutions(spark):
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(PASSAGE))
        for positions in edits
    ]
    overlaps_df = find_contaminated_documents(
        documents(spark, texts), benchmark(spark, [" ".join(PASSAGE)])
    )
    assert_rows_equal(
        overlaps_df,
        [
            (doc_id, 0, 1, 0, 13, len(positions))
            for doc_id, positions in enumerate(edits)
            if len(positions) < 3
        ],
    )


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(("###-#", "##-##"), window=13, substitutions=3)],
)
def test_random_overlaps_match_brute_force_without_broadcast_joins(
    spark, as_if_large, seeds
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(150)]
    items = [
        " ".join(rng.choices("abc", k=length))
        for length in (3, 8, 9, 11, 12, 13, 20, 30)
    ]
    expected = list(brute_force_overlaps(texts, items, seeds))
    assert 5 < len(expected) < len(texts)
    assert_rows_equal(
        find_contaminated_documents(
            documents(spark, texts), benchmark(spark, items), seeds
        ),
        expected,
    )


def test_keeps_edge_case_rows_and_removes_obfuscated_leaks(spark):
    leak = " ".join(PASSAGE)
    chinese = "这是为测试编写的一个没有空格的中文句子"
    leaks = [
        ",\n ".join(PASSAGE).upper(),
        f"{make_prose(60_000, 1)} {leak}",
        leak,
        leak,
        leak,
        f"前言{chinese}后记",
    ]
    documents_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *leaks],
        [*range(len(EDGE_CASE_TEXTS)), 100, 101, 102, 102, None, 103],
    )
    clean_df = decontaminate(
        documents_df, benchmark(spark, [None, "", "Two words", leak, leak, chinese])
    )
    assert clean_df.columns == documents_df.columns
    assert_rows_equal(clean_df, documents_df.filter("doc_id < 100"))


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, [" ".join(PASSAGE)]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contaminated_documents(
            documents(spark, []), benchmark(spark, [" ".join(PASSAGE)])
        ).collect()
        == []
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(("########",))


def test_finds_corpus_contamination_without_python_udfs(spark, data_dir, monkeypatch):
    def read_normalised_texts(table_name):
        rows = queries.read_table(spark, data_dir, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalised_texts("benchmark").values()
    monkeypatch.setattr(decontamination, "pin", lambda df: df)
    overlaps_df = queries.find_benchmark_overlaps(spark, data_dir)
    assert not uses_python_udf(overlaps_df)
    contaminated_ids = {
        doc_id
        for doc_id, text in read_normalised_texts("documents").items()
        if any(item in text for item in items)
    }
    assert {row.doc_id for row in overlaps_df.collect()} == contaminated_ids != set()
