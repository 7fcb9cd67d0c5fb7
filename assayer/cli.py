"""Run a data-quality job on a lake. An INPUT is a table name, or a CSV, JSON, Parquet, Avro or ORC file."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from assayer.cleaning.proposals import propose_cleaning
from assayer.operators.frames import create_local_dataframe
from assayer.plans import gold, metadata
from assayer.plans.clean import clean_from_replies, clean_to_silver
from assayer.plans.ingest import ingest_folder
from assayer.plans.medallion import Medallion
from assayer.plans.skips import SKIPPED_TABLES, SkipLog
from assayer.plans.validate import validate_specs, validate_tables
from assayer.profiling.columns import compute_approximate_profile, compute_exact_profile
from assayer.profiling.discovery import describe_columns
from assayer.rules.contracts import read_contract_file
from assayer.rules.lists import ApprovedValues
from assayer.rules.specs import read_specs
from assayer.runs import Run
from assayer.session import build_session
from assayer.sources.lake import Lake, Schema, SchemaNames
from assayer.sources.landing import LandingFile, describe_landing
from assayer.streaming.feeds import Schedule, read_file_stream
from assayer.streaming.tables import append_to_bronze
from assayer.tables import Table, list_columns, parse_table_names
from assayer.user_rules.conditions import USER_RULE_SCHEMA
from assayer.user_rules.plain_text import TRANSLATED, translate_sentences

log = logging.getLogger(__name__)

Job = Callable[[Lake, Namespace], DataFrame]

OPTIONS = {
    "landing": {"help": "the folder that files arrive in"},
    "table": {"help": "the table to fill"},
    "--columns": {
        "required": True,
        "help": "the files' schema, such as 'id bigint, note string'",
    },
    "--checkpoint": {
        "required": True,
        "help": "a shared folder in which the stream keeps its progress",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--tables": {"help": "a comma list of tables; all of them by default"},
    "--layer": {
        "choices": ["bronze", "silver"],
        "default": "bronze",
        "help": "the schema to read",
    },
    "--log-folder": {
        "help": "where the audit log goes; by default into the landing folder"
    },
    "--approximate": {
        "action": "store_true",
        "help": "estimate different values, which needs no shuffle",
    },
    "--contract": {
        "metavar": "INPUT",
        "help": "the columns that each table has to have",
    },
    "--approved": {"metavar": "INPUT", "help": "the approved values of code columns"},
    "--specs": {
        "metavar": "INPUT",
        "help": "configured rules to run instead of the four standard ones",
    },
    "--proposals": {
        "metavar": "INPUT",
        "help": "a cleaning expression for each column",
    },
    "--auto-clean": {
        "action": "store_true",
        "help": "without proposals, clean each table as its profile suggests",
    },
    "--with-samples": {
        "action": "store_true",
        "help": "ask only about anomalies, showing sampled values",
    },
    "--replies": {
        "nargs": "+",
        "metavar": "INPUT",
        "help": "a model's replies; for verdicts, a column catalog first",
    },
    "--rules": {"metavar": "INPUT", "help": "users' conditions for bad rows"},
    "--condition": {"help": "one SQL condition for bad rows"},
    "--sentence": {"help": "one rule in plain words"},
    "--resume": {"metavar": "EXECUTION_ID", "help": "go on with a run that broke off"},
}
RULE_OPTIONS = ("--rules", "--condition", "--sentence")


def setup(lake: Lake, options: Namespace) -> DataFrame:
    """Create the schemas and the dashboard table, and publish the rule catalog."""
    gold.set_up_lake(lake)
    return metadata.publish_rule_catalog(lake.metadata)


def files(lake: Lake, options: Namespace) -> DataFrame:
    """List the files in a landing folder with their sizes, formats, target tables and name collisions."""
    return describe_landing(lake.spark, options.landing)


def ingest(lake: Lake, options: Namespace) -> DataFrame:
    """Load every supported file in a landing folder into a bronze table."""
    return ingest_folder(options.landing, lake.bronze, options.log_folder)


def stream(lake: Lake, options: Namespace) -> DataFrame:
    """Append new Parquet files from a folder to a bronze table with exactly-once semantics."""
    stream_df = read_file_stream(lake.spark, options.landing, options.columns)
    schedule = Schedule(options.checkpoint, options.interval)
    bronze_df = append_to_bronze(
        stream_df, lake.bronze, lake.metadata, options.table, schedule
    ).finish()
    return bronze_df.selectExpr("count(*) AS stored_rows")


def describe(lake: Lake, options: Namespace) -> DataFrame:
    """List the columns of a schema, with types and a preview."""
    return describe_columns(_get_tables(lake, options))


def profile(lake: Lake, options: Namespace) -> DataFrame:
    """Compute value, null and distinct counts for each column."""
    columns = list_columns(_get_tables(lake, options), with_fields=True)
    if options.approximate:
        return compute_approximate_profile(
            [column for column in columns if not column.is_nested]
        )
    return compute_exact_profile(columns)


def validate(lake: Lake, options: Namespace) -> DataFrame:
    """Run validation rules and overwrite the passed, failed and errors tables."""
    source = _get_layer(lake, options)
    approved = _approved(lake.spark, options.approved)
    if options.specs:
        specs = read_specs(
            _read_source(lake.spark, options.specs),
            tables=parse_table_names(options.tables),
        )
        results_df = validate_specs(source, lake.validation, specs, approved)
    else:
        contract = _load_contract(lake.spark, options.contract)
        results_df = validate_tables(
            source, lake.validation, options.tables, contract, approved
        )
    return (
        results_df.groupBy("Table", "Status", "Failure_Type")
        .count()
        .orderBy("Table", "Status", "Failure_Type")
    )


def types(lake: Lake, options: Namespace) -> DataFrame:
    """Compare each column's declared type with its inferred type."""
    return _classify_columns(
        lake, options, metadata.check_types, metadata.check_types_from_replies
    )


def roles(lake: Lake, options: Namespace) -> DataFrame:
    """Label each column as primary_key, pii, timestamp, measure or category."""
    return _classify_columns(
        lake, options, metadata.label_columns, metadata.label_columns_from_replies
    )


def anomalies(lake: Lake, options: Namespace) -> DataFrame:
    """Detect anomalies and report one result per column."""
    return _classify_columns(
        lake, options, metadata.detect_anomalies, metadata.detect_anomalies_from_replies
    )


def propose(lake: Lake, options: Namespace) -> DataFrame:
    """Propose at most one cleaning action per column."""
    return propose_cleaning(list_columns(_get_tables(lake, options)))


def ask(lake: Lake, options: Namespace) -> DataFrame:
    """Store LLM prompts for each table and column."""
    store_requests = (
        metadata.store_anomaly_requests
        if options.with_samples
        else metadata.store_model_requests
    )
    return store_requests(_get_layer(lake, options), lake.metadata, options.tables)


def clean(lake: Lake, options: Namespace) -> DataFrame:
    """Clean bronze tables into silver using proposals, LLM responses or, by default, column profiles."""
    spark = lake.spark
    schemas = (lake.bronze, lake.silver, lake.metadata)
    if options.replies:
        return clean_from_replies(
            *schemas, *_load_responses(spark, options, 1), options.tables
        )
    approved = _approved(spark, options.approved)
    return clean_to_silver(
        *schemas,
        _read_source(spark, options.proposals),
        options.tables,
        approved=approved,
    )


def rule(lake: Lake, options: Namespace) -> DataFrame:
    """Apply user-defined rules to the silver tables and append the violations to the gold log."""
    if bool(options.replies) == bool(
        options.rules or options.condition or options.sentence
    ):
        raise SystemExit("Give either --replies, or --rules, --condition or --sentence")
    current_run = Run()
    if options.replies:
        gold.log_rule_replies(
            lake.silver,
            lake.gold,
            *_load_responses(lake.spark, options, 1),
            options.tables,
            current_run,
        )
    else:
        rules = _load_user_rules(lake.spark, options, lake.silver.open(options.tables))
        gold.log_user_rules(lake.silver, lake.gold, rules, options.tables, current_run)
    coverage_df = lake.gold.read(gold.COVERAGE_LOG)
    return coverage_df.filter(coverage_df.run_id == current_run.execution_id)


def dashboard(lake: Lake, options: Namespace) -> DataFrame:
    """Refresh the dashboard and status tables from the gold log, and show the monthly scorecard."""
    return gold.refresh_reports(lake).orderBy("table_name", "run_month")


def run(lake: Lake, options: Namespace) -> DataFrame:
    """Run the bronze, validation, silver and gold stages on a landing folder."""
    spark = lake.spark
    tables = parse_table_names(options.tables)
    pipeline = Medallion(
        lake,
        options.landing,
        specs=(
            read_specs(_read_source(spark, options.specs), tables=tables)
            if options.specs
            else None
        ),
        proposals=(
            _read_source(spark, options.proposals)
            if options.proposals or options.auto_clean
            else ()
        ),
        approved=_approved(spark, options.approved),
        tables=tables,
    )
    execution_id = options.resume or Run().execution_id
    log.warning("If this run breaks off, go on with --resume %s", execution_id)
    # Load bronze first: a natural-language rule can only be resolved against loaded tables.
    bronze_tables = lake.bronze.open(
        pipeline.loaded_tables(pipeline.run(execution_id, stop_after="bronze"))
    )
    pipeline = replace(
        pipeline, user_rules=_load_user_rules(spark, options, bronze_tables)
    )
    return pipeline.report(pipeline.run(execution_id))


JOBS: dict[Job, Sequence[str]] = {
    setup: [],
    files: ["landing"],
    ingest: ["landing", "--log-folder"],
    stream: ["landing", "table", "--columns", "--checkpoint", "--interval"],
    describe: ["--tables", "--layer"],
    profile: ["--tables", "--layer", "--approximate"],
    validate: ["--tables", "--layer", "--contract", "--approved", "--specs"],
    types: ["--tables", "--layer", "--replies"],
    roles: ["--tables", "--layer", "--replies"],
    anomalies: ["--tables", "--layer", "--replies"],
    propose: ["--tables", "--layer"],
    ask: ["--tables", "--layer", "--with-samples"],
    clean: ["--tables", "--proposals", "--replies", "--approved"],
    rule: ["--tables", *RULE_OPTIONS, "--replies"],
    dashboard: [],
    run: [
        "landing",
        "--tables",
        "--specs",
        "--approved",
        "--proposals",
        "--auto-clean",
        *RULE_OPTIONS,
        "--resume",
    ],
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="assayer", description=__doc__)
    parser.add_argument(
        "--root",
        help="keep the tables in folders under this one rather than in the catalog's care",
    )
    parser.add_argument(
        "--format", default="parquet", help="the format of stored tables"
    )
    parser.add_argument(
        "--key",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN"),
        help="the column by which reports know a table's rows; by default its first",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how much of the result to print",
    )
    for layer, name in asdict(SchemaNames()).items():
        parser.add_argument(
            f"--{layer}",
            default=name,
            metavar="SCHEMA",
            help=f"the {layer} schema (default: {name})",
        )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, option_names in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in option_names:
            subparser.add_argument(name, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    schema_names = SchemaNames(
        **{layer: getattr(options, layer) for layer in asdict(SchemaNames())}
    )
    lake = Lake(
        build_session(), schema_names, options.root, options.format, dict(options.key)
    )
    if options.root:
        lake.attach()
    started_at = Run().iso_time
    options.job(lake, options).show(options.show, truncate=60)
    _exit_if_tables_skipped(lake, started_at)


def _exit_if_tables_skipped(lake: Lake, since: str) -> None:
    result_schemas = (lake.validation, lake.metadata, lake.gold)
    skip_logs = [
        schema.read(SKIPPED_TABLES)
        for schema in result_schemas
        if schema.has(SKIPPED_TABLES)
    ]
    skipped = [
        row
        for log_df in skip_logs
        for row in log_df.filter(log_df.run_at >= since).collect()
    ]
    if skipped:
        raise SystemExit(
            "\n".join(f"Left out {row.table_name}: {row.error}" for row in skipped)
        )


def _get_layer(lake: Lake, options: Namespace) -> Schema:
    return getattr(lake, options.layer)


def _get_tables(lake: Lake, options: Namespace) -> list[Table]:
    tables = SkipLog(lake.metadata, options.job.__name__).open(
        _get_layer(lake, options), options.tables
    )
    if not tables:
        raise SystemExit(f"There is no such table in {_get_layer(lake, options).name}")
    return tables


def _read_source(spark: SparkSession, source: str | None) -> DataFrame | None:
    if source is None:
        return None
    folder, _, name = source.rstrip("/").rpartition("/")
    file = LandingFile(folder or ".", name)
    return file.read(spark) if file.format else spark.table(source)


def _approved(spark: SparkSession, source: str | None) -> ApprovedValues | None:
    if source and source.endswith(".csv"):
        # Schema inference would turn a code such as 01 into the number 1.
        return ApprovedValues(spark.read.csv(source, header=True, escape='"'))
    return ApprovedValues(_read_source(spark, source)) if source else None


def _load_contract(spark: SparkSession, source: str | None) -> DataFrame | None:
    return (
        read_contract_file(spark, source)
        if source and source.endswith(".json")
        else _read_source(spark, source)
    )


def _load_responses(
    spark: SparkSession, options: Namespace, expected_count: int
) -> list[DataFrame]:
    if len(options.replies) != expected_count:
        raise SystemExit(f"For this job, --replies takes {expected_count} INPUT")
    return [_read_source(spark, source) for source in options.replies]


def _classify_columns(
    lake: Lake, options: Namespace, from_data: Callable, from_responses: Callable
) -> DataFrame:
    if options.replies:
        return from_responses(
            *_load_responses(lake.spark, options, 2), lake.metadata, options.tables
        )
    return from_data(_get_layer(lake, options), lake.metadata, options.tables)


def _load_user_rules(
    spark: SparkSession, options: Namespace, tables: Sequence[Table]
) -> DataFrame:
    if options.rules:
        return _read_source(spark, options.rules)
    rows = (
        [(1, options.condition, options.condition, None, None)]
        if options.condition
        else []
    )
    if options.sentence:
        sentences = create_local_dataframe(
            spark, [(2, options.sentence)], "rule_id bigint, sentence string"
        )
        parsed = translate_sentences(sentences, tables).first()
        if parsed.status != TRANSLATED:
            hint = f" (unknown: {parsed.unknown_words})" if parsed.unknown_words else ""
            raise SystemExit(
                f"The sentence gives {parsed.status.replace('_', ' ')}{hint}; please put it another way"
            )
        rows.append(
            (
                parsed.rule_id,
                parsed.rule,
                parsed.rule_display_name,
                parsed.rule_description,
                parsed.table_name,
            )
        )
    return create_local_dataframe(spark, rows, f"{USER_RULE_SCHEMA}, table_name string")
