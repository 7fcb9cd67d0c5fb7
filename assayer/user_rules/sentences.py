"""Parse sentences into clauses using the rule grammar and the table and column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lag,
    last,
    length,
    lit,
    lower,
    ltrim,
    posexplode,
    printf,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from assayer.functions.parsing import ISO_DATE_PATTERN, anchor_pattern, is_full_match
from assayer.functions.sql_text import quote_text
from assayer.operators.frames import any_of, with_computed_once
from assayer.tables import group_by_key
from assayer.user_rules import phrases

SECTION_KEYS = ["rule_id", "statement_no", "section_no"]
CLAUSE_KEYS = [*SECTION_KEYS, "clause_no"]

_WORD_END = r"(?![\p{L}\p{N}_])"
_QUOTED = rf"""(?<![\p{{L}}\p{{N}}])'[^']*'{_WORD_END}|"[^"]*\""""


def parse_clauses(
    sentences_df: DataFrame, table_names: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Return one row per clause of each ``sentence``, without discarding any text. Blank sentences yield no rows.

    Each clause has a ``predicate`` and optionally a ``column_no`` and ``table_name``. ``holds`` indicates whether the
    predicate is true for failing rows. ``joint`` is the operator (AND or OR) linking the clause to earlier ones in
    its section. ``is_unclear`` flags ambiguous wording.
    """
    statement_texts = split(
        _tokenize_sentence(col("sentence"), table_names, column_names), "(?<= )[;.!] "
    )
    statements_df = sentences_df.select(
        "rule_id", posexplode(statement_texts).alias("statement_no", "text")
    )
    parsed_df = _extract_parts(
        statements_df.filter("trim(text) != ''"), phrases.STATEMENT_PATTERNS
    ).drop("text")
    sections_df = parsed_df.select(
        "*", posexplode(_build_sections()).alias("section_no", "section")
    )
    clause_texts = split(
        "section.text", f"(?<= )(?=(?:{phrases.CONJUNCTION_PATTERN}) )"
    )
    clauses_df = sections_df.select(
        "*", "section.role", posexplode(clause_texts).alias("clause_no", "text")
    )
    table_name = get(
        lit(list(table_names)).cast("array<string>"), col("table").try_cast("int") - 1
    )
    return _interpret_clauses(
        _extract_parts(clauses_df, phrases.CLAUSE_PATTERNS).withColumn(
            "table_name", table_name
        )
    )


def _inflections(term: str) -> set[str]:
    return {
        term,
        f"{term}s",
        f"{term}es",
        re.sub("y$", "ies", term),
        term.removesuffix("s"),
    }


def _column_name_variants(name: str, shortened: bool) -> set[str]:
    """Return the natural-language variants of a column name. With ``shortened``, drop an optional or unit suffix."""
    parts = re.split("[_ ]", name.lower())
    if (
        shortened
        and len(parts) > 1
        and parts[-1] in (*phrases.OPTIONAL_COLUMN_SUFFIXES, *phrases.UNITS)
    ):
        parts.pop()
    choices = [(part, *phrases.SYNONYMS.get(part, ())) for part in parts]
    return {
        variant
        for words in product(*choices)
        for variant in _inflections(" ".join(words))
    }


def _build_unambiguous_lookup(
    prefix: str, variant_sets: Iterable[set[str]]
) -> dict[str, str]:
    entries = [
        (variant, f"{prefix}{index}")
        for index, variants in enumerate(variant_sets)
        for variant in variants
    ]
    return dict(
        group[0]
        for group in group_by_key(entries, lambda entry: entry[0]).values()
        if len(group) == 1
    )


def _tokenize_sentence(
    sentence: Column, table_names: Sequence[str], column_names: Sequence[str]
) -> Column:
    """Convert a sentence to grammar tokens. If a word has several meanings, the last lexicon entry takes precedence."""
    noun_groups = [
        phrases.GENERIC_ROW_NOUNS,
        *[(name.lower(), name.lower().rpartition("_")[2]) for name in table_names],
    ]
    table_tokens = _build_unambiguous_lookup(
        "%",
        [
            {variant for noun in nouns for variant in _inflections(noun)}
            for nouns in noun_groups
        ],
    )
    short_column_tokens = _build_unambiguous_lookup(
        "@", [_column_name_variants(name, shortened=True) for name in column_names]
    )
    lexicon = {
        **short_column_tokens,
        **table_tokens,
        **_build_unambiguous_lookup(
            "@", [_column_name_variants(name, shortened=False) for name in column_names]
        ),
        **_build_unambiguous_lookup(
            "@", [_inflections(name.lower()) for name in column_names]
        ),
        **_build_unambiguous_lookup("@", [{name.lower()} for name in column_names]),
        **{word: word for word in phrases.VOCABULARY},
        **{word: str(number) for number, word in enumerate(phrases.NUMBER_WORDS)},
    }
    lexicon_map = expr(
        f"map({', '.join(quote_text(text) for entry in lexicon.items() for text in entry)})"
    )

    def encode_token(token: Column) -> Column:
        return coalesce(
            when(
                token.rlike(r"""(?s)\A['"]."""),
                printf(lit("'%s'"), F.hex(_strip_quotes(token))),
            ),
            when(
                is_full_match(token, r"-?[1-9][0-9]{0,2}(,[0-9]{3})+(\.[0-9]+)?"),
                translate(token, ",", ""),
            ),
            # In a mixed-case sentence, treat tokens like AT and IT as country codes rather than English words.
            when(
                is_full_match(token, "[A-Z]{2}") & sentence.rlike("[a-z]"),
                concat(lit("~"), token),
            ),
            try_element_at(lexicon_map, regexp_replace(lower(token), r"\s+", " ")),
            when(token.rlike(r"\A[\p{L}_]"), concat(lit("~"), token)),
            token,
        )

    compound_terms = sorted(
        (term for term in lexicon if re.search(r"\w\W+\w", term)), key=len, reverse=True
    )
    compound_patterns = [
        r"\s+".join(map(re.escape, term.split())) + _WORD_END for term in compound_terms
    ]
    generic_patterns = [
        ISO_DATE_PATTERN,
        "-?[0-9]++(?:[.,][0-9]++)*+",
        r"[\p{L}_][\p{L}\p{N}_]*+(?:'t\b)?",
        r"(?!(?<=\bnon)-)\S",
    ]
    tokens = regexp_extract_all(
        sentence,
        lit(f"(?iu){'|'.join([_QUOTED, *compound_patterns, *generic_patterns])}"),
        0,
    )
    text = concat(lit(" "), array_join(transform(tokens, encode_token), " "), lit(" "))

    # In "an order has a customer", "customer" refers to the foreign key column, not the customers table.
    possession_pattern = f"((?:{'|'.join(phrases.POSSESSION_WORDS)}) (?:a|an|no))"
    foreign_key_rewrites = {
        (
            f"{possession_pattern} {table_tokens[noun]}",
            f"$1 {short_column_tokens[noun]}",
        )
        for noun in table_tokens.keys() & short_column_tokens.keys()
    }
    for pattern, replacement in (*phrases.REWRITES, *sorted(foreign_key_rewrites)):
        text = regexp_replace(text, f"(?<= )(?:{pattern})(?= )", replacement)
    return regexp_replace(text, *phrases.LIST_SEPARATOR_REWRITE)


def _strip_quotes(quoted: Column) -> Column:
    return quoted.substr(lit(2), length(quoted) - 2)


def _extract_parts(df: DataFrame, part_patterns: Mapping[str, str]) -> DataFrame:
    """Extract each part of ``text`` into its own column. Missing parts become empty strings."""
    pattern = anchor_pattern("(?s)" + "".join(part_patterns.values()))
    captures = [
        trim(regexp_extract(ltrim("text"), pattern, group + 1))
        for group in range(len(part_patterns))
    ]
    return with_computed_once(df, **dict(zip(part_patterns, captures, strict=True)))


def _build_sections() -> Column:
    """Build an array of a statement's filter sections followed by its claim. A search with filters needs no claim."""

    def build_section(role: str, text: Column) -> Column:
        return struct(lit(role).alias("role"), concat(text, lit(" ")).alias("text"))

    codes = regexp_extract_all(
        regexp_replace("codes", "(?<![^ ])non ", "not "), lit("(?:not )?[^ ]+"), 0
    )
    role_by_part = {
        "premise": "scope",
        "qualifier": "scope",
        "proviso": "scope",
        "exception": "exception",
    }
    optional_sections = [
        when(col(part) != "", build_section(role, col(part)))
        for part, role in role_by_part.items()
    ]
    filters = concat(
        transform(codes, lambda code: build_section("code", code)),
        array_compact(array(*optional_sections)),
    )
    is_complete = expr("search != '' AND claim = ''") & (array_size(filters) > 0)
    return when(is_complete, filters).otherwise(
        array_append(filters, build_section("claim", col("claim")))
    )


def _interpret_clauses(clauses_df: DataFrame) -> DataFrame:
    """Resolve each clause's subject, negation and logical operator, and flag ambiguous wording.

    A clause with no verb or negation inherits from the most recent clause that has one, as in "not 0 or negative".
    """

    def count_words(words: Sequence[str], text: Column) -> Column:
        return regexp_count(text, lit(rf"\b(?:{'|'.join(words)})\b"))

    function_words = concat_ws(" ", "before", "after")
    conjunction = col("link")
    role = col("role")
    is_first = col("clause_no") == 0
    has_subject = col("subject") != ""
    is_search = col("search") != ""
    is_denial = col("denial") != ""
    negation_count = count_words(phrases.NEGATIONS, function_words)
    is_independent = is_first | (
        count_words(phrases.VERBS, function_words) + negation_count > 0
    )

    section_window = Window.partitionBy(*SECTION_KEYS).orderBy("clause_no")
    is_negated, is_possessive, subject = (
        last(when(is_explicit, value), ignorenulls=True).over(section_window)
        for is_explicit, value in [
            (is_independent, negation_count % 2 == 1),
            (
                is_first | (count_words(phrases.VERBS, function_words) > 0),
                count_words(phrases.POSSESSION_WORDS, col("before")) > 0,
            ),
            (has_subject, col("subject")),
        ]
    )
    inherits_negation = is_negated & ~is_independent
    describes_failing_rows = role.isin("code", "scope") | (role == "claim") & (
        is_search | is_denial
    )
    requires_all = when(inherits_negation, True).when(
        conjunction.isin("and", "or"), conjunction == "and"
    )

    is_value = is_full_match(col("predicate"), "[-0-9'~][^ ]*")
    follows_argument = lag("predicate", default="").over(section_window).contains(" ")
    starts_new_claim = ~is_first & has_subject & expr("after != '' AND role = 'claim'")
    ambiguity_checks = [
        is_first == (conjunction != ""),
        is_search & is_denial,
        when(inherits_negation, conjunction == "and").otherwise(
            conjunction == "nor"
        ),  # "not negative and below 5"
        ~is_independent
        & ~has_subject
        & is_value
        & follows_argument,  # "contain 'a' and 'b'"
        starts_new_claim
        & (
            is_denial | expr("proviso || exception != ''")
        ),  # "A must ... and B must ... unless ..."
        is_search
        & has_subject
        & expr("`table` = '' AND link = 'and'"),  # "find low amounts and low weights"
        (count_words(phrases.OBLIGATION_WORDS, function_words) > 0)
        & (is_search | (role != "claim")),
        (count_words(["need"], function_words) > 0)
        & (is_negated | is_denial),  # "does not need an email"
    ]
    implies_presence = has_subject & is_possessive & (col("predicate") == "")
    return clauses_df.select(
        *CLAUSE_KEYS,
        "role",
        "table_name",
        is_search.alias("is_search"),
        when(subject.startswith("@"), substr(subject, lit(2)))
        .try_cast("int")
        .alias("column_no"),
        when(subject.startswith("~"), subject).alias("unknown_subject"),
        when(implies_presence, "present")
        .otherwise(col("predicate"))
        .alias("predicate"),
        (describes_failing_rows != is_negated).alias("holds"),
        when(requires_all == describes_failing_rows, "AND")
        .when(requires_all.isNotNull(), "OR")
        .alias("joint"),
        any_of(ambiguity_checks).alias("is_unclear"),
    )
