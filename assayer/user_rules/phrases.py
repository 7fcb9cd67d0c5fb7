"""The grammar for plain-English rules, defined as regular expressions over tokenized sentences.

A tokenized sentence consists of vocabulary words and these tokens, separated by single spaces: ``@3`` for a column,
``%1`` for a table's rows, ``%0`` for any rows, ``'4869'`` for a hex-encoded string, and ``~word`` for any other word.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from assayer.functions.parsing import ISO_DATE_PATTERN


class Phrase(NamedTuple):
    """A predicate pattern for a ``kind`` of column, with SQL templates for it and its negation. ``#`` is the column."""

    pattern: str
    kind: str
    title: str
    condition: str
    opposite: str


NUMBER_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)
MAGNITUDES = {"hundred": 2, "thousand": 3, "million": 6, "billion": 9}
# Maps each unit to its dimension and its scale as a power of ten. A column's unit is the suffix of its name.
UNITS = {
    **dict.fromkeys(("g", "gram", "grams"), ("mass", 0)),
    **dict.fromkeys(("kg", "kilo", "kilos", "kilogram", "kilograms"), ("mass", 3)),
    **dict.fromkeys(("tonne", "tonnes"), ("mass", 6)),
    **dict.fromkeys(("m", "metre", "metres", "meter", "meters"), ("length", 0)),
    **dict.fromkeys(
        ("km", "kilometre", "kilometres", "kilometer", "kilometers"), ("length", 3)
    ),
    **dict.fromkeys(("c", "celsius", "degree", "degrees"), ("temperature", 0)),
    **dict.fromkeys(("pct", "percent", "%"), ("share", 0)),
}

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
CODE = "~[^ |]+"
_STRING_LITERAL = "'[0-9A-F]*'"
_UNIT = ":[^ |]+"
_QUANTITY = f"{NUMBER}(?:E[0-9])?(?:{_UNIT})?"
_VALUE = f"(?:{_STRING_LITERAL}|{CODE}|{_QUANTITY})"
_LENGTH = "([0-9]+) characters"
_ABOVE = "(?:above|over|exceed|exceeds|exceeding|(?:more|greater|higher|larger|longer|heavier) than)"
_BELOW = "(?:below|under|(?:less|fewer|lower|smaller|shorter|lighter) than)"
_NULL_PLACEHOLDERS = "('', '-', '?', 'n/a', 'none', 'null', 'unknown')"


def _list_pattern(item_pattern: str) -> str:
    return f"{item_pattern}(?:[|]{item_pattern})*+"


# Normalization rewrites, applied in order. "need" marks obligations whose negation is not a prohibition.
REWRITES = (
    ("(?:may|can) (?:not|never)|cannot|can't|mustn't|shouldn't", "must not"),
    ("(?:is|are|do|does)n't", "is not"),
    ("should|shall", "must"),
    ("(?:is|are) (?:required|mandatory)", "need be present"),
    ("(?:has|have|need|needs) to|needs", "need"),
    ("has|(?:belong|belongs) to", "have"),
    ("(?<!not )(?:every|each|all|any)", "the"),
    ("(?<!not )always", "also"),
    ("except (?:when|if|where)", "unless"),
    (", (and|or|nor|but)", "$1"),
    ("but", "and"),
    ("1 of", "either"),
    *((f"({NUMBER}) {word}", f"$1E{power}") for word, power in MAGNITUDES.items()),
    ("(?:degree|degrees|°) (?:c|celsius)", "celsius"),
    (f"({_QUANTITY}) ({'|'.join(UNITS)})", "$1:$2"),
    ("(?:char|chars|character|characters|letter|letters)(?: long)?", "characters"),
    (f"{_ABOVE} or equal to|no {_BELOW}|> =", "at least"),
    (f"{_BELOW} or equal to|no {_ABOVE}|up to|< =", "at most"),
    (f"{_ABOVE}|>", "above"),
    (f"{_BELOW}|<", "below"),
    (f"({_QUANTITY}) or more", "at least $1"),
    (f"({_QUANTITY}) or less", "at most $1"),
    ("equal to|equal|equals|written as|=", "is"),
    ("later than", "after"),
    ("earlier than", "before"),
    ("on or after", "since"),
    ("on or before", "until"),
    # In "between 1 and 3 tonnes" both bounds share the unit. "between 1 and 3 million" is ambiguous and stays unparsed.
    (f"between ({NUMBER}) and ({NUMBER})({_UNIT})", "from $1$3 to $2$3"),
    (f"from ({NUMBER}) to ({NUMBER})({_UNIT})", "from $1$3 to $2$3"),
    ("between ([^ ]+) and", "from $1 to"),
    (f"from (?!0 )({NUMBER} to {NUMBER}E[^ ]+)", "between $1"),
    (f"(@[0-9]+) of ((?:the )?(?:non |{CODE} )*%[0-9]+)", "$2 the $1"),
    ("an at sign", "'40'"),
    ("non negative", "at least 0"),
    ("empty|blank|absent", "missing"),
    ("(?:missing|null)(?: (?:or|,) (?:missing|null))+", "missing"),
    ("non missing|filled", "present"),
    (
        f"(negative|positive|missing|null|present|valid|invalid|0) (@[0-9]+|{CODE})",
        "$2 $1",
    ),
)
# Merge consecutive values into one list token so that commas and "or" between them do not start new clauses.
LIST_SEPARATOR_REWRITE = (f"(?<= )({_VALUE}) (?:,|or|nor) (?={_VALUE} )", "$1|")

PHRASES = (
    Phrase(f"above {_LENGTH}", "text", "length", "length(#) > $1", "length(#) <= $1"),
    Phrase(f"below {_LENGTH}", "text", "length", "length(#) < $1", "length(#) >= $1"),
    Phrase(
        f"at least {_LENGTH}", "text", "length", "length(#) >= $1", "length(#) < $1"
    ),
    Phrase(f"at most {_LENGTH}", "text", "length", "length(#) <= $1", "length(#) > $1"),
    Phrase(
        f"from ([0-9]+) to {_LENGTH}",
        "text",
        "length",
        "length(#) BETWEEN $1 AND $2",
        "length(#) NOT BETWEEN $1 AND $2",
    ),
    Phrase(_LENGTH, "text", "length", "length(#) = $1", "length(#) <> $1"),
    Phrase(
        f"after ({ISO_DATE_PATTERN})", "time", "period", "date(#) > $1", "date(#) <= $1"
    ),
    Phrase(
        f"until ({ISO_DATE_PATTERN})", "time", "period", "date(#) <= $1", "date(#) > $1"
    ),
    Phrase(f"before ({ISO_DATE_PATTERN})", "time", "period", "# < $1", "# >= $1"),
    Phrase(f"since ({ISO_DATE_PATTERN})", "time", "period", "# >= $1", "# < $1"),
    Phrase(
        "in the future",
        "time",
        "period",
        "# > current_timestamp()",
        "# <= current_timestamp()",
    ),
    Phrase(
        f"from ({_QUANTITY}) to ({_QUANTITY})",
        "number",
        "range",
        "# BETWEEN $1 AND $2",
        "# NOT BETWEEN $1 AND $2",
    ),
    Phrase(f"above ({_QUANTITY})", "number", "range", "# > $1", "# <= $1"),
    Phrase(f"below ({_QUANTITY})", "number", "range", "# < $1", "# >= $1"),
    Phrase(f"at least ({_QUANTITY})", "number", "range", "# >= $1", "# < $1"),
    Phrase(f"at most ({_QUANTITY})", "number", "range", "# <= $1", "# > $1"),
    Phrase("negative", "number", "sign", "# < 0", "# >= 0"),
    Phrase("positive", "number", "sign", "# > 0", "# <= 0"),
    Phrase("valid", "mail", "format", "# LIKE '_%@_%._%'", "# NOT LIKE '_%@_%._%'"),
    Phrase("invalid", "mail", "format", "# NOT LIKE '_%@_%._%'", "# LIKE '_%@_%._%'"),
    Phrase(
        f"(?:start|starts|begin|begins) with ({_STRING_LITERAL})",
        "text",
        "format",
        "startswith(#, $1)",
        "NOT startswith(#, $1)",
    ),
    Phrase(
        f"(?:end|ends) (?:with|in) ({_STRING_LITERAL})",
        "text",
        "format",
        "endswith(#, $1)",
        "NOT endswith(#, $1)",
    ),
    Phrase(
        f"(?:contain|contains|hold|holds) ({_STRING_LITERAL})",
        "text",
        "format",
        "contains(#, $1)",
        "NOT contains(#, $1)",
    ),
    Phrase(f"({_QUANTITY})", "number", "value", "# = $1", "# <> $1"),
    Phrase(
        f"({_list_pattern(_QUANTITY)})", "number", "value", "# IN ($1)", "# NOT IN ($1)"
    ),
    Phrase(f"({_STRING_LITERAL})", "text", "value", "# = $1", "# <> $1"),
    Phrase(
        f"({_list_pattern(_STRING_LITERAL)})",
        "text",
        "value",
        "# IN ($1)",
        "# NOT IN ($1)",
    ),
    Phrase(
        f"({_list_pattern(CODE)})",
        "text",
        "value",
        "lower(trim(#)) IN ($1)",
        "lower(trim(#)) NOT IN ($1)",
    ),
    Phrase(
        "placeholder|dummy",
        "any",
        "placeholder",
        f"lower(trim(#)) IN {_NULL_PLACEHOLDERS}",
        f"lower(trim(#)) NOT IN {_NULL_PLACEHOLDERS}",
    ),
    Phrase("missing", "text", "presence", "# IS NULL OR trim(#) = ''", "trim(#) <> ''"),
    Phrase("present", "text", "presence", "trim(#) <> ''", "# IS NULL OR trim(#) = ''"),
    Phrase("missing|null", "any", "presence", "# IS NULL", "# IS NOT NULL"),
    Phrase("present", "any", "presence", "# IS NOT NULL", "# IS NULL"),
)

OBLIGATION_WORDS = ("must", "need")
POSSESSION_WORDS = ("have", "need", "with", "without")
NEGATIONS = ("not", "no", "never", "neither", "without")
VERBS = (*OBLIGATION_WORDS, *POSSESSION_WORDS, "be", "is", "are", "do", "does")
_RELATIVE_PRONOUNS = ("that", "which", "who", "whose", "where")
_FILLERS = (
    "the",
    "a",
    "an",
    "it",
    "its",
    "they",
    "their",
    "both",
    "either",
    "also",
    "exactly",
)
_FUNCTION_WORDS_PATTERN = (
    f"(?:(?:{'|'.join([*VERBS, *NEGATIONS, *_RELATIVE_PRONOUNS, *_FILLERS])}) )*+"
)
_ANY_WORDS_PATTERN = ".*?(?<![^ ])"

# The parts of a statement in order, with one capture group each. A search ("find ...") or a denial ("no ...")
# describes failing rows, while any other statement describes valid rows.
STATEMENT_PATTERNS = {
    "premise": f"(?:(?:if|when) ({_ANY_WORDS_PATTERN})(?:, then|,|then) )?",
    "search": "((?:please )?(?:find|flag|list|show|report|detect|identify) (?:me )?)?",
    "denial": "((?:no|nothing) )?",
    "codes": f"(?:(?:(?:the|a|an) )*((?:(?:non )?{_list_pattern(CODE)} )*+)(?=%[0-9]))?",
    "table": "(?:%([0-9]+) )?",
    "qualifier": f"((?:{'|'.join(_RELATIVE_PRONOUNS)}|with|without) {_ANY_WORDS_PATTERN}(?=must |need ))?",
    "claim": f"({_ANY_WORDS_PATTERN})",
    "proviso": f"(?:(?:, )?(?:if|when) (.{_ANY_WORDS_PATTERN}))?",
    "exception": "(?:(?:, )?unless (.+))?",
}
CONJUNCTION_PATTERN = "and|or|nor|,"
# The parts of a clause. ``subject`` matches a column, or unknown words where a column is expected.
CLAUSE_PATTERNS = {
    "link": f"(?:({CONJUNCTION_PATTERN}) )?",
    "before": f"({_FUNCTION_WORDS_PATTERN})",
    "subject": f"(@[0-9]+ |(?<=the |a |an )(?:{CODE} )++)?",
    "after": f"({_FUNCTION_WORDS_PATTERN})",
    "predicate": "(.*)",
}

_PATTERNS = [
    *(pattern for pattern, _ in REWRITES),
    *(phrase.pattern for phrase in PHRASES),
    *STATEMENT_PATTERNS.values(),
    *CLAUSE_PATTERNS.values(),
]
VOCABULARY = frozenset(
    [
        *re.findall("[a-z]+(?:'t)?", " ".join(_PATTERNS)),
        "isn't",
        "aren't",
        "don't",
        "doesn't",
    ]
)

GENERIC_ROW_NOUNS = ("row", "record", "entry")
# Common synonyms for words that appear in column names.
SYNONYMS = {
    "amount": ("charge", "cost", "fee", "price"),
    "email": ("mail", "e-mail", "email address", "mail address", "e-mail address"),
    "phone": ("telephone", "phone number", "telephone number"),
    "city": ("town",),
    "remarks": ("comments",),
    "ref": ("reference",),
    "km": ("distance",),
    "kg": ("weight",),
}
# Column name suffixes that users may omit, in addition to units.
OPTIONAL_COLUMN_SUFFIXES = ("at", "on", "code", "id")
