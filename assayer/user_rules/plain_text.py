"""Translate a user's sentence into a SQL condition that is true for failing rows, or reject it.

A sentence may state requirements ("Weights must be under 3 tonnes") or search for failing rows ("Find orders with an
amount over 5000"). Every word must match the grammar, a column or table name, or a categorical value found in
the tables ("Express orders must have an email"). A single unrecognized word causes the sentence to be rejected.

SQL null semantics apply: a null value is only reported by a clause that checks for missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    forall,
    lit,
    lower,
    nullif,
    printf,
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
    unhex,
    when,
    zeroifnull,
)

from assayer.functions.parsing import (
    ISO_DATE_PATTERN,
    anchor_pattern,
    is_full_match,
    parse_day,
)
from assayer.functions.sql_text import quote_name_if_needed
from assayer.operators.cells import (
    COLUMN_NO,
    melt,
    lookup_by_column_no,
    lookup_text_by_column_no,
)
from assayer.operators.frames import create_local_dataframe, with_computed_once
from assayer.operators.lookups import Lookup
from assayer.session import pin
from assayer.tables import Table, TableColumn, list_columns, group_by_key
from assayer.user_rules import phrases
from assayer.user_rules.sentences import CLAUSE_KEYS, SECTION_KEYS, parse_clauses

TRANSLATED = "translated"


def translate_sentences(sentences_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Translate ``rule_id`` and ``sentence`` rows into a ``rule``, ``rule_display_name`` and ``rule_description``.

    ``table_name`` is the table named in the sentence, if any. ``status`` is translated or the reason for rejection:
    no_sentence, no_condition or no_column. ``unknown_words`` lists any unrecognized words that prevented translation.
    """
    columns_by_name = group_by_key(
        list_columns(tables), lambda column: column.name.lower()
    )
    clauses_df = pin(
        parse_clauses(
            sentences_df, [table.name for table in tables], list(columns_by_name)
        )
    )
    resolved_df = _resolve_columns_by_value(clauses_df, tables, list(columns_by_name))
    enriched_df = resolved_df.join(
        _build_column_metadata(
            sentences_df.sparkSession, list(columns_by_name.values())
        ),
        COLUMN_NO,
        "left",
    )
    translations_df = _combine_clauses(_with_conditions(enriched_df))

    status = coalesce("status", lit("no_sentence"))
    rule = when(status == TRANSLATED, col("condition"))
    description = concat(
        lit("Rows where "),
        rule,
        lit(" are reported as bad data, because: "),
        "sentence",
    )
    return (
        sentences_df.select("rule_id", "sentence")
        .join(translations_df, "rule_id", "left")
        .select(
            "rule_id",
            "sentence",
            status.alias("status"),
            rule.alias("rule"),
            when(status == TRANSLATED, col("title")).alias("rule_display_name"),
            description.alias("rule_description"),
            "table_name",
            "unknown_words",
        )
    )


def _build_column_metadata(
    spark: SparkSession, column_groups: Sequence[Sequence[TableColumn]]
) -> DataFrame:
    """Return one row per column name with its SQL identifier, supported phrase kinds, unit and tables."""
    rows = []
    for column_no, columns in enumerate(column_groups):
        name = columns[0].name
        supported = {
            "any": True,
            "number": any(column.is_numeric for column in columns),
            "time": any(column.is_temporal for column in columns),
            "text": any(column.is_text for column in columns),
            "mail": "mail" in name.lower(),
        }
        unit = phrases.UNITS.get(name.lower().rpartition("_")[2], (None, None))
        kinds = [kind for kind in supported if supported[kind]]
        table_names = [column.table.name for column in columns]
        rows.append(
            (
                column_no,
                name.replace("_", " ").title(),
                quote_name_if_needed(name),
                kinds,
                *unit,
                table_names,
            )
        )
    columns = "label string, sql string, kinds array<string>, measure string, power int, tables array<string>"
    return create_local_dataframe(spark, rows, f"{COLUMN_NO} int, {columns}")


def _resolve_columns_by_value(
    clauses_df: DataFrame, tables: Sequence[Table], column_names: Sequence[str]
) -> DataFrame:
    """Resolve the column for predicates made up only of unknown words, which must be values of exactly one column.

    One matching row is enough, regardless of table size. If one value in a list matches, unmatched values are
    accepted as long as they are upper case.
    """
    is_code_list = (
        is_full_match(col("predicate"), "~[^ ]+") & col("unknown_subject").isNull()
    )
    code_clauses_df = clauses_df.filter(is_code_list).withColumn(
        "words", split(translate("predicate", "~", ""), "[|]")
    )
    search_terms_df = code_clauses_df.withColumn(
        "word", explode(transform("words", lambda word: lower(word)))
    )
    text_columns = [column for column in list_columns(tables) if column.is_text]
    if not text_columns or code_clauses_df.isEmpty():
        return clauses_df.withColumn("is_unclear", col("is_unclear") | is_code_list)

    cells_df = melt(text_columns).withColumn("word", lower(trim("value")))
    matches_df = (
        Lookup(search_terms_df.select("word").distinct(), ["word"])
        .join(cells_df, "left_semi")
        .select(COLUMN_NO, "word")
    )
    value_locations_df = matches_df.distinct().select(
        "word",
        lookup_by_column_no(
            column_names.index(column.name.lower()) for column in text_columns
        ).alias("holder"),
        lookup_text_by_column_no(column.table.name for column in text_columns).alias(
            "holding_table"
        ),
    )
    candidates_df = (
        search_terms_df.join(value_locations_df, "word")
        .filter(
            f"holder = coalesce({COLUMN_NO}, holder) AND holding_table = coalesce(table_name, holding_table)"
        )
        .groupBy(*CLAUSE_KEYS, "words", "holder")
        .agg(collect_set("word").alias("found"))
        .filter(
            "forall(words, word -> array_contains(found, lower(word)) OR word = upper(word))"
        )
    )
    unique_match_df = candidates_df.groupBy(*CLAUSE_KEYS).agg(
        F.expr("IF(count(*) = 1, min(holder), NULL) AS holder")
    )
    column_updates = {
        COLUMN_NO: coalesce(COLUMN_NO, "holder"),
        "is_unclear": col("is_unclear") | is_code_list & col("holder").isNull(),
    }
    return clauses_df.join(unique_match_df, CLAUSE_KEYS, "left").withColumns(
        column_updates
    )


def _with_conditions(clauses_df: DataFrame) -> DataFrame:
    """Add each clause's failure ``condition`` and ``title``, or a ``problem`` if it cannot be translated."""
    predicate, branches = col("predicate"), []
    for phrase in phrases.PHRASES:
        pattern = anchor_pattern(f"(?:{phrase.pattern})()()")
        template, negated_template = (
            sql.replace("%", "%%")
            .replace("#", "%1$s")
            .replace("$1", "%2$s")
            .replace("$2", "%3$s")
            for sql in (phrase.condition, phrase.opposite)
        )
        phrase_match = struct(
            lit(phrase.title).alias("title"),
            when(col("holds"), template).otherwise(negated_template).alias("template"),
            array(
                *[regexp_extract(predicate, pattern, group) for group in (1, 2)]
            ).alias("arguments"),
        )
        is_compatible = col("kinds").isNull() | array_contains("kinds", phrase.kind)
        branches.append(when(predicate.rlike(pattern) & is_compatible, phrase_match))

    matched_df = with_computed_once(clauses_df, said=coalesce(*branches))
    values = col("values")
    is_unparsed = (
        col("is_unclear")
        | col("said").isNull()
        | exists(values, lambda value: value.isNull())
    )
    problem = when(is_unparsed, "no_condition").when(col("sql").isNull(), "no_column")
    unknown_words = regexp_extract_all(
        concat_ws(" ", "unknown_subject", predicate), lit("~([^ |]+)")
    )
    return with_computed_once(
        matched_df, values=transform("said.arguments", _sql_values)
    ).withColumns(
        {
            "condition": printf(col("said.template"), "sql", values[0], values[1]),
            "title": concat_ws(" ", "label", "said.title"),
            "problem": problem,
            "unknown_words": when(
                problem.isNotNull(), nullif(array_join(unknown_words, " "), lit(""))
            ),
        }
    )


def _sql_values(argument: Column) -> Column:
    """Render a list of value tokens as SQL literals, or null if any is an invalid date or has an incompatible unit."""

    def to_sql_literal(token: Column) -> Column:
        escaped_text = regexp_replace(
            unhex(btrim(token, lit("'"))).cast("string"), r"['\\]", r"\\$0"
        )
        return (
            when(token.startswith("'"), printf(lit("'%s'"), escaped_text))
            .when(
                token.startswith("~"), printf(lit("'%s'"), lower(substr(token, lit(2))))
            )
            .when(
                is_full_match(token, ISO_DATE_PATTERN),
                concat(lit("'"), parse_day(token), lit("'")),
            )
            .otherwise(_convert_to_column_unit(token))
        )

    literals = transform(split(argument, "[|]"), to_sql_literal)
    return when(
        forall(literals, lambda literal: literal.isNotNull()),
        array_join(literals, ", "),
    )


def _convert_to_column_unit(quantity: Column) -> Column:
    """Convert a quantity to the column's unit. Magnitudes and units are powers of ten, so the conversion is exact."""
    number, magnitude, unit = (
        regexp_extract(quantity, "([^E:]*)E?([0-9]?):?(.*)", group)
        for group in (1, 2, 3)
    )
    entries = [
        f"'{name} {dimension}', {power}"
        for name, (dimension, power) in phrases.UNITS.items()
    ]
    power_by_unit = F.expr(f"map({', '.join(entries)})")
    unit_exponent = try_element_at(
        power_by_unit, concat_ws(" ", unit, "measure")
    ) - col("power")
    exponent = zeroifnull(magnitude.try_cast("int")) + when(unit == "", 0).otherwise(
        unit_exponent
    )
    scaled = (
        concat(number, lit("E"), exponent).try_cast("decimal(38,18)").cast("string")
    )
    return when(exponent == 0, number).otherwise(
        regexp_replace(scaled, r"\.0*\z|(\.[0-9]*[1-9])0+\z", "$1")
    )


def _combine_clauses(clauses_df: DataFrame) -> DataFrame:
    """Combine clauses by their operator, sections by AND and statements by OR. Any problem rejects the sentence."""

    def listagg_sql(expr: str, separator: str, order_by: str) -> str:
        return f"listagg({expr}, '{separator}') WITHIN GROUP (ORDER BY {order_by})"

    def aggregate_level(
        df: DataFrame,
        keys: Sequence[str],
        order_by: str,
        condition: str,
        is_unambiguous: str,
    ) -> DataFrame:
        common_tables = "aggregate(collect_list(tables), max(tables), (shared, own) -> array_intersect(shared, own))"
        aggregations = {
            "condition": condition,
            "problem": f"IF({is_unambiguous}, max(problem), 'no_condition')",
            "title": listagg_sql("title", ", ", order_by),
            "unknown_words": listagg_sql("unknown_words", " ", order_by),
            "tables": common_tables,
            **{name: f"max({name})" for name in ("role", "table_name", "is_search")},
        }
        return df.groupBy(*keys).agg(
            *[F.expr(sql).alias(name) for name, sql in aggregations.items()]
        )

    parenthesized = "'(' || condition || ')'"
    and_sql = listagg_sql(parenthesized, " AND ", "clause_no")
    or_sql = listagg_sql("condition", " OR ", "clause_no")
    section_sql = f"IF(max(joint) = 'AND', {and_sql}, {or_sql})"
    has_single_operator = "count(*) = 1 OR min(joint) = max(joint)"
    sections_df = aggregate_level(
        clauses_df.repartition("rule_id"),
        SECTION_KEYS,
        "clause_no",
        section_sql,
        has_single_operator,
    )

    statement_sql = listagg_sql(
        f"IF(role = 'code', condition, {parenthesized})", " AND ", "section_no"
    )
    statements_df = aggregate_level(
        sections_df,
        SECTION_KEYS[:2],
        "section_no",
        f"IF(count(*) = 1, max(condition), {statement_sql})",
        "true",
    )

    is_consistent = (
        "min(struct(is_search, table_name)) = max(struct(is_search, table_name))"
    )
    rules_df = aggregate_level(
        statements_df,
        SECTION_KEYS[:1],
        "statement_no",
        listagg_sql("condition", " OR ", "statement_no"),
        is_consistent,
    )
    has_table = "exists(tables, name -> name = coalesce(table_name, name))"
    return rules_df.withColumn(
        "status",
        F.expr(f"coalesce(problem, IF({has_table}, '{TRANSLATED}', 'no_column'))"),
    )
