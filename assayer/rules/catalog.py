"""Catalog of the 24 data quality rules and the display metadata for their results."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit

from assayer.functions.sql_text import quote_text
from assayer.operators.frames import create_local_dataframe

COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"
VALIDITY = "Validity"
ACCURACY = "Accuracy"
CONSISTENCY = "Consistency"
OTHER = "Other"


@dataclass(frozen=True)
class Rule:
    """A catalog entry. ``template`` describes the pass condition in pseudo-SQL, for display only."""

    name: str
    display_name: str
    description: str
    template: str
    dimension: str


# Stored specs and logs refer to the rules by these names, and dashboards group by these dimensions.
EXISTS = Rule(
    "expect_column_to_exist",
    "Column Must Be Present",
    "The table has a column of this name.",
    "array_contains({table_columns}, '{column}')",
    COMPLETENESS,
)
NOT_NULL = Rule(
    "expect_column_values_to_not_be_null",
    "Value Is Required",
    "Every row has a value in the column; empty text counts as one.",
    "{column} IS NOT NULL",
    COMPLETENESS,
)
UNIQUE = Rule(
    "expect_column_values_to_be_unique",
    "Each Value Occurs Once",
    "No two rows share a value in the column.",
    "count(*) OVER (PARTITION BY {column}) = 1",
    UNIQUENESS,
)
UNIQUE_PROPORTION = Rule(
    "expect_column_proportion_of_unique_values_to_be_between",
    "Share of Different Values in Range",
    "The number of different values, divided by the table's rows, lies within the bounds.",
    "count(DISTINCT {column}) / count(*) BETWEEN {min_value} AND {max_value}",
    UNIQUENESS,
)
DISTINCT_IN_SET = Rule(
    "expect_column_distinct_values_to_be_in_set",
    "Distinct Values from Approved List",
    "Not one of the column's different values is missing from its approved list.",
    "bool_and({column} IN ({approved_values}))",
    UNIQUENESS,
)
IN_TYPE_LIST = Rule(
    "expect_column_values_to_be_in_type_list",
    "Consistent Data Type",
    "The column is declared with one of the allowed types.",
    "typeof({column}) IN ({argument})",
    VALIDITY,
)
IN_SET = Rule(
    "expect_column_values_to_be_in_set",
    "Value Must Be from Approved List",
    "Each value is spelt exactly like an entry of the column's approved list.",
    "{column} IN ({approved_values})",
    VALIDITY,
)
MOST_COMMON_IN_SET = Rule(
    "expect_column_most_common_value_to_be_in_set",
    "Commonest Value Is Approved",
    "The value with the most rows, and any that ties with it, is on the approved list.",
    "mode({column}) IN ({approved_values})",
    VALIDITY,
)
LENGTH_BETWEEN = Rule(
    "expect_column_value_lengths_to_be_between",
    "Text Length in Range",
    "Each text has an allowed number of characters.",
    "char_length({column}) BETWEEN {min_value} AND {max_value}",
    VALIDITY,
)
BETWEEN = Rule(
    "expect_column_values_to_be_between",
    "Number in Range",
    "Each value is a number within the bounds; NaN is not.",
    "{column} BETWEEN {min_value} AND {max_value}",
    VALIDITY,
)
MIN_BETWEEN = Rule(
    "expect_column_min_to_be_between",
    "Lowest Value in Range",
    "The lowest finite value lies within the bounds.",
    "min({column}) BETWEEN {min_value} AND {max_value}",
    VALIDITY,
)
MAX_BETWEEN = Rule(
    "expect_column_max_to_be_between",
    "Highest Value in Range",
    "The highest finite value lies within the bounds.",
    "max({column}) BETWEEN {min_value} AND {max_value}",
    VALIDITY,
)
MEAN_BETWEEN = Rule(
    "expect_column_mean_to_be_between",
    "Mean in Range",
    "The arithmetic mean of the finite values lies within the bounds.",
    "avg({column}) BETWEEN {min_value} AND {max_value}",
    VALIDITY,
)
SUM_BETWEEN = Rule(
    "expect_column_sum_to_be_between",
    "Sum in Range",
    "The finite values add up to an amount within the bounds.",
    "sum({column}) BETWEEN {min_value} AND {max_value}",
    VALIDITY,
)
QUANTILE_BETWEEN = Rule(
    "expect_column_quantile_values_to_be_between",
    "Quantile in Range",
    "An exact, linearly interpolated quantile of the finite values lies within the bounds.",
    "percentile({column}, {argument}) BETWEEN {min_value} AND {max_value}",
    VALIDITY,
)
STDEV_BETWEEN = Rule(
    "expect_column_stdev_to_be_between",
    "Spread in Range",
    "The sample standard deviation of the finite values lies within the bounds.",
    "stddev_samp({column}) BETWEEN {min_value} AND {max_value}",
    VALIDITY,
)
MATCHES = Rule(
    "expect_column_values_to_match_regex",
    "Text Follows Its Pattern",
    "The regular expression is found in each text.",
    "regexp_like({column}, {argument})",
    ACCURACY,
)
NOT_MATCHES = Rule(
    "expect_column_values_to_not_match_regex",
    "Text Is Free of Restricted Content",
    "The regular expression is found in no text.",
    "NOT regexp_like({column}, {argument})",
    ACCURACY,
)
DATE_PARSEABLE = Rule(
    "expect_column_values_to_be_dateutil_parseable",
    "Text Is a Real Date",
    "Each text names a day of the calendar in the required layout.",
    "try_to_date({column}, {argument}) IS NOT NULL",
    ACCURACY,
)
Z_SCORE = Rule(
    "expect_column_value_z_scores_to_be_less_than",
    "Values Stay Near the Mean",
    "Each value is fewer standard deviations away from the mean than the threshold.",
    "abs({column} - avg({column}) OVER ()) < {max_value} * stddev_samp({column}) OVER ()",
    ACCURACY,
)
KL_DIVERGENCE = Rule(
    "expect_column_kl_divergence_to_be_less_than",
    "Shares Follow the Plan",
    "The Kullback-Leibler divergence of the values' shares from the planned ones is below the threshold.",
    "sum({share} * ln({share} / {expected_share})) < {max_value}",
    ACCURACY,
)
KS_TEST = Rule(
    "expect_column_bootstrapped_ks_test_p_value_to_be_greater_than",
    "Distributed Like Its Counterpart",
    "A bootstrapped Kolmogorov-Smirnov test cannot tell the column from the one it is compared with.",
    "{ks_p_value of column and argument} > {min_value}",
    ACCURACY,
)
INCREASING = Rule(
    "expect_column_values_to_be_increasing",
    "Never Steps Down",
    "Along the ordering column, no value is less than the one before it.",
    "{column} >= lag({column}) OVER (ORDER BY {argument})",
    CONSISTENCY,
)
DECREASING = Rule(
    "expect_column_values_to_be_decreasing",
    "Never Steps Up",
    "Along the ordering column, no value is greater than the one before it.",
    "{column} <= lag({column}) OVER (ORDER BY {argument})",
    CONSISTENCY,
)

CATALOG = {
    rule.name: rule
    for rules in (
        (EXISTS, NOT_NULL),
        (UNIQUE, UNIQUE_PROPORTION, DISTINCT_IN_SET),
        (IN_TYPE_LIST, IN_SET, MOST_COMMON_IN_SET, LENGTH_BETWEEN, BETWEEN),
        (
            MIN_BETWEEN,
            MAX_BETWEEN,
            MEAN_BETWEEN,
            SUM_BETWEEN,
            QUANTILE_BETWEEN,
            STDEV_BETWEEN,
        ),
        (MATCHES, NOT_MATCHES, DATE_PARSEABLE, Z_SCORE, KL_DIVERGENCE, KS_TEST),
        (INCREASING, DECREASING),
    )
    for rule in rules
}

# Rules applied to every column by default.
STANDARD_RULES = (EXISTS, IN_TYPE_LIST, IN_SET, DISTINCT_IN_SET)
# Row-level rules validate each value independently; aggregate rules validate one column statistic.
ROW_RULES = (NOT_NULL, BETWEEN, LENGTH_BETWEEN, IN_SET, MATCHES, NOT_MATCHES)
AGGREGATE_RULES = (
    MIN_BETWEEN,
    MAX_BETWEEN,
    MEAN_BETWEEN,
    SUM_BETWEEN,
    STDEV_BETWEEN,
    QUANTILE_BETWEEN,
    UNIQUE_PROPORTION,
)


def describe_rule(name: str) -> Rule:
    """Return the catalog entry, or for an unknown rule a placeholder with ``name`` as its display name."""
    return CATALOG.get(name) or Rule(name, name, "", "", OTHER)


def create_catalog_dataframe(spark: SparkSession) -> DataFrame:
    schema = "rule string, rule_name string, rule_description string, sql_expression string, dq_dimension string"
    return create_local_dataframe(spark, map(astuple, CATALOG.values()), schema)


def with_spec_counts(catalog_df: DataFrame, specs_df: DataFrame) -> DataFrame:
    """Add ``spec_count``, the number of configured checks that use each rule, to the catalog."""
    counts_df = specs_df.groupBy("rule").agg(count("*").alias("spec_count"))
    return catalog_df.join(counts_df, "rule", "left").fillna(0, "spec_count")


def enrich_results(
    results_df: DataFrame, rules: tuple[Rule, ...] = tuple(CATALOG.values())
) -> DataFrame:
    """Fill nulls in ``rule_display_name``, ``metric`` and ``rule_description`` from ``rules``.

    Existing values are preserved, including empty strings. The lookup is an inline CASE expression, so no join is needed.
    """

    def lookup_attribute(attribute: str) -> Column:
        cases = " ".join(
            f"WHEN {quote_text(rule.name)} THEN {quote_text(getattr(rule, attribute))}"
            for rule in rules
        )
        return expr(f"CASE rule {cases} END")

    return results_df.withColumns(
        {
            "rule_display_name": coalesce(
                "rule_display_name", lookup_attribute("display_name"), "rule"
            ),
            "metric": coalesce("metric", lookup_attribute("dimension"), lit(OTHER)),
            "rule_description": coalesce(
                "rule_description", lookup_attribute("description"), lit("")
            ),
        }
    )
