"""Allow or block URLs by rule, falling back to a classifier trained on the URLs that the rules labelled.

Two variable-order character Markov models are fitted, one on allowed URLs and one on blocked URLs. A URL's
per-character log-likelihood ratio is converted to a probability, calibrated on held-out URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from assayer.llm.batches import top_level_col, sanitise_text, with_struct_fields
from assayer.llm.fitting import PlattCalibration
from assayer.llm.markov import MarkovPair
from assayer.session import pin

ALLOW, BLOCK = "allow", "block"
CALIBRATE_EVERY = 5

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def with_rule_verdicts(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    Host and path are empty if the URL is null or has no ``://``. Ties go to the longer host, then to a block rule.
    """
    host, path = (
        regexp_extract(sanitise_text(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = with_struct_fields(
        pages, struct(host.alias("host"), path.alias("path"))
    )

    def match_rule(rule: UrlRule) -> Column:
        matches_host = concat(lit("."), "host").endswith(
            f".{rule.host.translate(_ASCII_LOWERCASE_TABLE)}"
        )
        result = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(matches_host & col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    no_match = struct(
        *[lit(None).cast("string").alias(name) for name in ("rule", "verdict")]
    )
    return with_struct_fields(
        parsed_df, coalesce(*map(match_rule, sorted_rules), no_match)
    )


@dataclass(frozen=True)
class UrlModel:
    """Markov models of allowed and blocked URLs, with a calibration from their log ratio to a block probability."""

    models: MarkovPair
    calibration: PlattCalibration = PlattCalibration()

    @classmethod
    def fit(
        cls, pages: DataFrame, url: str = "url", verdict: str = "verdict"
    ) -> UrlModel:
        """Fit on the distinct URLs labelled allow or block, holding out one in five for calibration.

        The classes are weighted equally in calibration, so a rule for one very large host does not bias the others.
        If either class is missing from the held-out set, every URL gets a probability of 0.5.
        """
        labelled_df = pages.filter(top_level_col(verdict).isin(ALLOW, BLOCK))
        is_blocked = top_level_col(verdict) == BLOCK
        urls = pin(
            labelled_df.select(
                sanitise_text(url).alias("text"), is_blocked.alias("is_rejected")
            ).distinct()
        )
        is_held_out = pmod(xxhash64("text"), lit(CALIBRATE_EVERY)) == 0
        is_rejected = col("is_rejected")
        models = MarkovPair(urls.filter(~is_held_out))

        # Per-character log ratios stay within a few dozen of zero, so the histogram is small at any corpus size.
        by_ratio = models.with_log_ratio(urls.filter(is_held_out), "text").groupBy(
            F.round("log_ratio", 2).alias("ratio")
        )
        histogram = by_ratio.agg(
            count_if(is_rejected), count_if(~is_rejected)
        ).toArrow()
        scores, n_blocked, n_allowed = (
            column.to_numpy() for column in histogram.sort_by("ratio").columns
        )
        if not (n_blocked.any() and n_allowed.any()):
            return cls(models)
        n_minority = min(n_blocked.sum(), n_allowed.sum())
        return cls(
            models,
            PlattCalibration.fit(
                scores,
                n_blocked / n_blocked.sum() * n_minority,
                n_allowed / n_allowed.sum() * n_minority,
            ),
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add the :func:`with_rule_verdicts` columns, plus the model's ``log_ratio`` and ``block_probability``.

    A URL that matches no rule is blocked only if its probability is strictly above ``block_threshold``. A null URL
    is treated as an empty string. If no ``model`` is given, one is fitted on the rule verdicts for ``pages``.
    """
    verdicts_df = with_rule_verdicts(pages, rules, url)
    model = model or UrlModel.fit(verdicts_df, url)
    scored_df = model.models.with_log_ratio(verdicts_df, url)
    probability = model.calibration.probability(col("log_ratio"))
    verdict = coalesce(
        "verdict", when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    )
    return scored_df.withColumns({"verdict": verdict, "block_probability": probability})
