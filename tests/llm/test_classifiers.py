"""Test the language, quality and URL classifiers for held-out accuracy and well-defined results on edge cases."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from assayer.llm import queries
from assayer.llm.fitting import PlattCalibration, bounded_sample
from assayer.llm.language import LanguageBloomFilters, filter_by_language, with_language
from assayer.llm.markov import MarkovModel, MarkovPair, iter_ngram_keys
from assayer.llm.quality import (
    QualityModel,
    _dual_coordinate_descent,
    gram_features,
    with_quality_score,
)
from assayer.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    with_rule_verdicts,
)
from assayer.operators.frames import create_local_dataframe
from tests.comparison import assert_rows_equal, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_corrupted_text,
    make_prose,
    with_clashing_columns,
    words,
)


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


def pages(spark, urls):
    return with_clashing_columns(
        create_local_dataframe(spark, enumerate(urls), "doc_id int, url string")
    )


def count_ngrams(texts):
    return np.unique(
        np.concatenate(list(iter_ngram_keys(pa.array(texts)))), return_counts=True
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions, stratify_by):
        df = spark.range(0, 3000, 1, num_partitions).selectExpr("id", "id < 5 AS rare")
        return sorted(bounded_sample(df, 50, stratify_by).collect())

    assert collect_sample(1, None) == collect_sample(7, None)
    class_counts = Counter(row.rare for row in collect_sample(3, "rare"))
    assert class_counts[True] == 5 and 30 < class_counts[False] <= 50


def test_duplicates_do_not_displace_distinct_rows_in_stratified_sample(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "least(id, 20) AS number", "'only' AS kind"
    )
    assert sorted(
        row.number for row in bounded_sample(skewed_df, 50, "kind").collect()
    ) == list(range(21))


def test_calibration_recovers_logistic_curve():
    scores = np.linspace(-3, 3, 25)
    positives = 1e5 / (1 + np.exp(1 - 2 * scores))
    calibration = PlattCalibration.fit(scores, positives, 1e5 - positives)
    assert vars(calibration) == pytest.approx({"slope": 2, "intercept": -1}, 1e-3)


def test_detects_language_of_unseen_and_edge_case_texts(spark):
    rows = [
        (name, make_prose(80, seed, name)) for name in SYLLABLES for seed in range(20)
    ]
    filters = LanguageBloomFilters.fit(
        make_labelled_df(
            spark, [*rows, *rows[:3], (None, "zzz"), ("north", None), ("digits", "12")]
        )
    )
    assert filters.languages == ("east", "north", "south")

    texts = [
        *(make_prose(6, "new", name).upper() for name in SYLLABLES),
        "12 + 3 \u0301",
        "αβγ δεζ ηθι κλμ",
        *EDGE_CASE_TEXTS,
    ]
    predictions_df = with_language(documents(spark, texts), filters)
    languages = collect_by_doc_id(predictions_df, "lang_pred")
    scores = collect_by_doc_id(predictions_df, "score")
    assert languages[:3] == list(SYLLABLES) and languages[-1] == "north"
    assert [name == "und" for name in languages] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert scores == [
        filters.predict(pa.array([text or ""]))[0]["score"].as_py() for text in texts
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        collect_by_doc_id(
            filter_by_language(documents(spark, texts[:7]), filters), "text"
        )
        == texts[:3]
    )
    assert (
        collect_by_doc_id(
            filter_by_language(documents(spark, texts[:7]), filters, ["south"]), "text"
        )
        == texts[1:2]
    )


def test_language_filter_without_labels_keeps_texts_with_letters(spark):
    filters = LanguageBloomFilters.fit(make_labelled_df(spark, [(None, "no label")]))
    df = documents(spark, ["some words", "αβγ", "1 2 3", "", None])
    assert collect_by_doc_id(filter_by_language(df, filters), "text") == [
        "some words",
        "αβγ",
    ]
    assert filter_by_language(df, filters, ["north"]).collect() == []


def test_saturated_bloom_filter_false_positives_do_not_inflate_scores(spark):
    def make_text(language_index, alphabet_size, seed):
        code_points = (
            np.random.default_rng(seed).integers(alphabet_size, size=(400, 5))
            + 0x4E00
            + 100 * language_index
        )
        return " ".join("".join(map(chr, word)) for word in code_points)

    alphabets = {
        f"language {index:02d}": (index, 90 if index == 0 else 3) for index in range(10)
    }
    rows = [
        (name, make_text(*alphabet, 0))
        for name, alphabet in {**alphabets, "twin of 09": (9, 3)}.items()
    ]
    filters = LanguageBloomFilters.fit(make_labelled_df(spark, rows), slot_bits=12)
    *known, unknown = filters.predict(
        pa.array(
            [make_text(*alphabet, 0) for alphabet in [*alphabets.values(), (20, 90)]]
        )
    ).to_pylist()
    assert [prediction["lang_pred"] for prediction in known] == list(alphabets)
    assert filters.false_positive_rates[0] > 0.5 and unknown["score"] < 0.1


def test_language_accuracy_on_held_out_corpus(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, data_dir).filter("held_out")
    joined_df = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.select(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert gram_features(pa.array(texts)).to_pylist() == [
        gram_features(pa.array([text]))[0].as_py() for text in texts
    ]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 6)) < 0.5
    ratios = rng.normal(size=6)
    labels = np.where(feature_mask @ ratios + rng.normal(scale=0.5, size=80) > 0, 1, -1)
    features = (
        feature_mask
        * ratios
        / np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True).clip(1e-12)
    )
    design_matrix = np.column_stack([features, np.ones(80)]) * labels[:, None]

    def compute_loss(weights):
        return weights @ weights / 2 + np.maximum(1 - design_matrix @ weights, 0).sum()

    reference_weights = np.zeros(7)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - design_matrix[design_matrix @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted_weights = np.append(
        *_dual_coordinate_descent(
            list(map(np.flatnonzero, feature_mask)), labels.tolist(), ratios, 1.0
        )
    )
    assert compute_loss(fitted_weights) <= 1.01 * compute_loss(reference_weights)


def test_scores_quality_of_unseen_and_edge_case_texts(spark):
    texts = [
        *(
            make_prose(40, seed) if seed % 4 else make_corrupted_text(40, seed)
            for seed in range(160)
        ),
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        *((seed, int(seed % 4 > 0)) for seed in range(100)),
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (-1, 0),
    ]
    df = documents(spark, texts)
    model = QualityModel.fit(
        df.union(df),
        create_local_dataframe(spark, labels, "doc_id bigint, quality int"),
    )
    scores = collect_by_doc_id(with_quality_score(df, model), "score")
    assert [score > 0.5 for score in scores[:160]] == [
        seed % 4 > 0 for seed in range(160)
    ]
    assert (
        scores[160] == scores[161]
        and scores[-1] > 0.5
        and all(0 <= score <= 1 for score in scores)
    )


@pytest.mark.parametrize(("label", "side"), [(None, 0), (0, -1), (1, 1)])
def test_quality_without_labels_or_with_one_class(spark, label, side):
    df = documents(spark, [None, *(make_prose(20, seed) for seed in range(6))])
    model = QualityModel.fit(
        df, df.select("doc_id", lit(label).cast("int").alias("quality"))
    )
    assert {
        np.sign(score - 0.5)
        for score in collect_by_doc_id(with_quality_score(df, model), "score")
    } == {side}


def test_quality_accuracy_on_held_out_corpus(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    joined_df = scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    accuracy = dict(
        joined_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert accuracy[1] >= 0.98 and accuracy[0] >= 0.85


def test_longest_matching_url_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.NET/en/1?x=/y#z": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://planet/": ("planet", "/", None, None),
        "x://É.org/fr/a\nb://c.net/": ("É.org", "/fr/a\nb://c.net/", "org/fr/", ALLOW),
        "example.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    verdicts_df = with_rule_verdicts(pages(spark, expected), queries.URL_RULES)
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *expected[url]) for url in expected],
    )


def test_markov_model_matches_witten_bell_smoothing():
    train_texts = ["abab", "abc", "", "cab"]
    test_texts = ["abca", "", "zz"]

    def extract_five_grams(url: str) -> list[str]:
        return [f"$$$${url}$"[start : start + 5] for start in range(len(url) + 1)]

    counts = Counter(
        ngram[offset:]
        for url in train_texts
        for ngram in extract_five_grams(url)
        for offset in range(5)
    )

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / 257
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        return (
            (counts[ngram] + len(successor_counts) * backoff_prob)
            / (sum(successor_counts) + len(successor_counts))
            if successor_counts
            else backoff_prob
        )

    expected = [
        np.mean([math.log(probability(ngram)) for ngram in extract_five_grams(url)])
        for url in test_texts
    ]
    assert MarkovModel(*count_ngrams(train_texts)).mean_log_likelihoods(
        pa.array(test_texts)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_broadcast_and_join_keep_all_ngrams_and_return_same_log_ratios(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rejected = words(30, 1, "south")
    accepted = [*words(30, 2, "north"), "", "é"]
    examples = [
        *((text, True) for text in rejected),
        *((text, False) for text in accepted),
    ]
    model_pair = MarkovPair(
        create_local_dataframe(spark, examples, "text string, is_rejected boolean")
    )
    assert model_pair.counts.is_small() != is_large
    assert model_pair.counts.frame.count() == len(
        count_ngrams([*rejected, *accepted])[0]
    )

    urls = [*rejected[:3], *accepted[:3] * 2, *EDGE_CASE_TEXTS]
    texts = pa.array([url or "" for url in urls])
    rejected_loglik, accepted_loglik = (
        MarkovModel(*count_ngrams(train_texts)).mean_log_likelihoods(texts)
        for train_texts in (rejected, accepted)
    )
    scored_df = model_pair.with_log_ratio(
        pages(spark, urls).withColumns({"log_ratio": lit(7), "digest": lit(8)}), "url"
    )
    assert collect_by_doc_id(scored_df, "log_ratio") == pytest.approx(
        rejected_loglik - accepted_loglik
    )


def test_unmatched_urls_are_classified_like_similar_matched_urls(spark):
    def make_url(seed, language, tld):
        return "https://{}.{ending}/{}/{}-{}".format(
            *words(4, seed, language), ending=tld
        )

    matched_urls = [
        make_url(seed, *params)
        for seed in range(200)
        for params in [("north", "good"), ("south", "bad")]
    ]
    unmatched_urls = [
        make_url(seed, language, "new")
        for seed in range(200, 220)
        for language in ("north", "south")
    ]
    rules = [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")]
    classified_df = classify_urls(
        pages(
            spark,
            [*unmatched_urls, *EDGE_CASE_TEXTS, *matched_urls, *matched_urls[:1] * 300],
        ),
        rules,
    )
    verdicts = collect_by_doc_id(classified_df, "verdict")
    assert verdicts[:40] == [ALLOW, BLOCK] * 20 and set(verdicts) == {ALLOW, BLOCK}
    assert set(
        collect_by_doc_id(
            classify_urls(pages(spark, [*unmatched_urls, *matched_urls]), rules[1:]),
            "verdict",
        )[:40]
    ) == {ALLOW}


def test_every_page_gets_its_matching_rule_and_a_verdict(spark, data_dir):
    columns, expected = run_sql(queries.MATCHING_URL_RULES_SQL, data_dir)
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert_rows_equal([[row[name] for name in columns] for row in rows], expected)
    verdicts = {(rule.name, rule.verdict) for rule in queries.URL_RULES} | {
        (None, ALLOW),
        (None, BLOCK),
    }
    assert {(row.rule, row.verdict) for row in rows} == verdicts
