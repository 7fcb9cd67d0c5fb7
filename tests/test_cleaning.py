"""Tests for cleaning expression validation, the silver job, outlier removal and spelling clustering."""

import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from assayer.cleaning.outliers import compute_sigma_clip_ranges, filter_within_ranges
from assayer.cleaning.spellings import cluster_spellings
from assayer.cleaning.steps import CleaningProposal, clean_table
from assayer.plans.clean import CLEANING_LOG, clean_to_silver
from tests.comparison import assert_rows_equal

SCHEMA = "id bigint, name string, alias string, day string, `unit price` double"
ROWS = [
    (1, " Ann ", None, "2024-02-29", 1.26),
    (2, "ann", "x", "2024-02-30", None),
    (2, None, None, None, 0.0),
]


@pytest.mark.parametrize(
    ("expression", "status"),
    [
        (
            "CASE WHEN name IN ('a', 'initcap(x); --') AND NOT (id > 1e0) THEN NULL ELSE UPPER (name) END",
            "Cleaned",
        ),
        ("trim(BOTH 'x' FROM `name`) || round(`unit price`, 1)", "Cleaned"),
        (" NONE ", "Skipped"),
        ("initcap(name)", "Failed"),
        ("`initcap`(name)", "Failed"),
        ("CAST(id AS STRING)", "Failed"),
        ("id::string", "Failed"),
        ("date(day)", "Failed"),
        ("current_user", "Failed"),
        ("(SELECT 'x')", "Failed"),
        ("name -- as it is", "Failed"),
        ("name alias", "Failed"),
        ("name, alias", "Failed"),
        ("name) || (alias", "Failed"),
        ("trim(name", "Failed"),
        ("trim(surname)", "Failed"),
        ("*", "Failed"),
        ("", "Failed"),
    ],
)
def test_only_allowlisted_sql_is_executed(make_table, expression, status):
    result = clean_table(
        make_table(SCHEMA, ROWS), [CleaningProposal("things", "name", expression)]
    )
    assert result.steps[1].status == status
    if status == "Failed":
        assert result.steps[1].reason
        assert_rows_equal(result.cleaned.frame, ROWS)


@pytest.mark.parametrize(
    ("expression", "names"),
    [
        ('F.upper(F.trim(F.col("NAME")))', ["ANN", "ANN", None]),
        ('trim("name")', ["Ann", "ann", None]),
        ("coalesce(alias, lit('name'), 'F.x')", ["name", "x", "name"]),
        (
            'when(~name.rlike("^a") & (id % 2 == 1), None).when(id.isin([2, 3]), "b").otherwise(name)',
            [None, "b", "b"],
        ),
        ("(-id + 2 * 3).cast('string')", ["5", "4", "4"]),
        (r'regexp_replace(name, r"\s", "${env:HOME}"[0])', None),
        *[
            (text, None)
            for text in (
                "initcap(name)",
                "name and alias",
                "1 < id < 3",
                "name.cast('int')",
                "trim(name",
            )
        ],
        *[
            (text, None)
            for text in (
                "__import__('os').getpid()",
                "name._jc",
                "lit(len(name))",
                "F.expr('name')",
                "x",
            )
        ],
    ],
)
def test_pyspark_expressions_translate_to_sql_or_fail_if_unsupported(
    make_table, expression, names
):
    result = clean_table(
        make_table(SCHEMA, ROWS),
        [CleaningProposal("things", "name", expression, in_call_form=True)],
    )
    assert result.steps[1].status == ("Cleaned" if names else "Failed")
    assert [row.name for row in result.cleaned.frame.collect()] == (
        names or [row[1] for row in ROWS]
    )


def test_cleaning_runs_one_spark_job_when_no_step_fails(spark, make_table):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "cleaning")
    result = clean_table(
        make_table(SCHEMA, ROWS),
        [CleaningProposal("things", name, "'x'") for name in ("name", "alias")],
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert [step.changed_rows for step in result.steps] == [None, 3, 2, None, None]
    assert len(sc.statusTracker().getJobIdsForGroup("cleaning")) == 1


def test_downstream_expression_reads_original_values_of_failed_column(make_table):
    proposals = [
        CleaningProposal("things", "name", "name + 1"),
        CleaningProposal("things", "alias", "upper(name)"),
    ]
    result = clean_table(make_table(SCHEMA, ROWS), proposals)
    assert [step.status for step in result.steps[1:3]] == ["Failed", "Cleaned"]
    assert_rows_equal(
        result.cleaned.frame.select("alias"), [(" ANN ",), ("ANN",), (None,)]
    )


def test_silver_job_applies_latest_proposals_in_column_order(lake, make_table):
    lake.bronze.overwrite("things", make_table(SCHEMA, ROWS).frame)
    proposals = make_table(
        "proposal_id bigint, table_name string, column_name string, cleaning_expression string",
        [
            (1, "things", "alias", "coalesce(alias, name)"),
            (3, "things", "name", "lower(trim(name))"),
            (2, "things", "name", "upper(name)"),
            (4, "things", "day", "to_date(day, 'yyyy-MM-dd')"),
            (5, "things", "unit price", "1 / `unit price`"),
        ],
    )
    log_df = clean_to_silver(
        lake.bronze, lake.silver, lake.metadata, proposals.frame, "things, absent"
    )

    expected = [
        (1, "ann", "ann", date(2024, 2, 29), 1.26),
        (2, "ann", "x", None, None),
        (2, None, None, None, 0.0),
    ]
    assert_rows_equal(lake.silver.read("things"), expected)
    assert_rows_equal(
        log_df.select(
            "column_name", "status", "pre_stats", "post_stats", "changed_rows"
        ),
        [
            ("id", "Skipped", (3, 2, 0, "1", "2"), None, None),
            ("name", "Cleaned", (2, 2, 1, " Ann ", "ann"), (2, 1, 1, "ann", "ann"), 1),
            ("alias", "Cleaned", (1, 1, 2, "x", "x"), (2, 2, 1, "ann", "x"), 1),
            (
                "day",
                "Cleaned",
                (2, 2, 1, "2024-02-29", "2024-02-30"),
                (1, 1, 2, "2024-02-29", "2024-02-29"),
                1,
            ),
            ("unit price", "Failed", (2, 2, 1, "0.0", "1.26"), None, None),
        ],
    )
    reasons = dict(log_df.select("column_name", "reason_if_skipped").collect())
    assert (reasons["id"], reasons["name"]) == ("No AI response", None)
    assert "DIVIDE_BY_ZERO" in reasons["unit price"]


def test_setting_column_to_null_preserves_its_type(lake, make_table):
    bronze_df = lake.bronze.overwrite("things", make_table(SCHEMA, ROWS).frame)
    clean_to_silver(
        lake.bronze,
        lake.silver,
        lake.metadata,
        [CleaningProposal("things", "name", "NULL")],
    )
    assert lake.silver.read("things").dtypes == bronze_df.dtypes
    assert lake.silver.read("things").filter("name IS NULL").count() == len(ROWS)


def test_truncated_bronze_table_clears_silver_table_and_log(lake, make_table):
    for rows in (ROWS, []):
        lake.bronze.overwrite("things", make_table(SCHEMA, rows).frame)
        clean_to_silver(lake.bronze, lake.silver, lake.metadata, [])
    assert lake.silver.read("things").isEmpty()
    assert lake.metadata.read(CLEANING_LOG).isEmpty()


def test_derives_rules_from_profile_when_proposals_are_omitted(lake, make_table):
    lake.bronze.overwrite("things", make_table(SCHEMA, ROWS).frame)
    log_df = clean_to_silver(lake.bronze, lake.silver, lake.metadata)
    expected = [
        ("lower(trim(name))", "Cleaned"),
        ("coalesce(`unit price`, 0.63)", "Cleaned"),
    ]
    assert_rows_equal(
        log_df.filter("status != 'Skipped'").select("rule", "status"), expected
    )


def remove_outliers_until_stable(values: list[float]) -> tuple[int, list[float]]:
    passes = 0
    while len(values) > 1:
        mean, stddev = statistics.fmean(values), statistics.stdev(values)
        inliers = [
            value for value in values if not stddev or abs(value - mean) <= 3 * stddev
        ]
        if len(inliers) == len(values):
            break
        passes, values = passes + 1, inliers
    return passes, values


def test_sigma_clipping_matches_reference_regardless_of_value_density(make_table):
    rng = random.Random(6)
    groups = {
        "skewed": [round(rng.lognormvariate(2, 0.5), 2) for _ in range(400)]
        + [1e4, 1e7],
        "both signs": [rng.gauss(0, 1) ** 3 for _ in range(3000)] + [0.0, -0.0],
        "in a few bins": [1000 + rng.lognormvariate(-3, 1) for _ in range(2000)],
        "in one bin": [-5e9 - round(rng.expovariate(0.01)) for _ in range(2000)],
        None: [1.0] * 30 + [2.0, 500.0],
        "constant": [0.1] * 7,
        "single": [5.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("no numbers", float("nan"))
    ]
    df = make_table("name string, weight double", rows).frame
    ranges_df = compute_sigma_clip_ranges(df, ["name"], col("weight"))

    reference_results = {
        name: remove_outliers_until_stable(values) for name, values in groups.items()
    }
    expected_ranges = [
        (
            name,
            passes,
            len(inliers),
            len(groups[name]) - len(inliers),
            min(inliers),
            max(inliers),
            statistics.fmean(inliers),
        )
        for name, (passes, inliers) in reference_results.items()
    ]
    assert_rows_equal(ranges_df, expected_ranges)
    expected_rows = [
        (name, value)
        for name, (_, inliers) in reference_results.items()
        for value in inliers
    ]
    assert_rows_equal(
        filter_within_ranges(df, ranges_df, ["name"], col("weight")), expected_rows
    )


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(first, second)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_clusters_match_brute_force(make_table):
    rng = random.Random(7)
    texts = ["".join(rng.choices("abé🚚", k=rng.randint(5, 7))) for _ in range(700)]
    texts += [
        " Hamburg",
        "HAMBURG",
        "hamburgh",
        "hmaburg",
        "hamburgha",
        "x" * 3000,
        "x" * 3001,
        " ",
        None,
    ]
    counts = Counter(text.strip().lower() for text in texts if text and text.strip())

    clusters = {spelling: {spelling} for spelling in counts}
    candidates = [spelling for spelling in counts if len(spelling) >= 6]
    for first in candidates:
        for second in candidates:
            if is_one_edit_apart(first, second):
                merged = clusters[first] | clusters[second]
                clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            spelling,
            counts[spelling],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for spelling, cluster in clusters.items()
    ]
    assert max(map(len, clusters.values())) > 5
    assert_rows_equal(
        cluster_spellings(make_table("city string", texts).column("city")), expected
    )
