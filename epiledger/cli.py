"""Command-line interface with one subcommand per job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epiledger import schema
from epiledger.functions.weeks import STUDY_YEARS
from epiledger.operators import amendments, audit, integrity, series, states
from epiledger.plans import (
    clustering,
    dashboard,
    exports,
    forecasting,
    kpi,
    load,
    maintenance,
    reports,
    stores,
    verification,
    views,
)
from epiledger.session import build_session
from epiledger.sources import csv_export, seeds
from epiledger.sources.outputs import Report, write_table
from epiledger.sources.scratch import materialize, new_scratch_path
from epiledger.sources.store import Store, open_tables
from epiledger.sources.tables import TableFolder, conform_to_schema, read_input
from epiledger.streaming import cases, records
from epiledger.streaming.sink import read_parquet_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 60

REGIONAL_FORECASTS = {
    "states": forecasting.forecast_top_states,
    "municipalities": forecasting.forecast_municipalities,
}

# Maps each stream name to its job and the schema of each input directory.
STREAMS = {
    "ingest": (records.ingest, [schema.RAW_EXPORT]),
    "deduplicate": (records.deduplicate, [schema.RAW_EXPORT]),
    "weekly-cases": (records.count_weekly_cases, [schema.RAW_EXPORT]),
    "submissions": (cases.insert_submissions, [schema.SUBMISSIONS]),
    "changes": (cases.apply_changes, [schema.CASE_CHANGES]),
    "kpis": (cases.track_kpis, [schema.NOTIFICATIONS, schema.CLINICAL]),
}

LOCATION_HELP = {
    "store": "location of the store",
    "tables": "a store, or a folder of Parquet tables",
    "export": "a CSV file, folder or glob, or an all-text Parquet table with a row_idx",
    "csv": "a CSV file, folder or glob",
    "feed": "a Parquet table",
    "output": "a new folder for the results",
}


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_row_counts(report: Report) -> None:
    for name, df in report.items():
        print(f"{name}: {df.count()}")


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.version:
        raise SystemExit(
            f"There is no store at {args.store}; create one with 'reset' or 'copy'."
        )
    return store


def _is_parquet(args: Namespace) -> bool:
    return args.parquet or args.export.rstrip("/").endswith(".parquet")


def _read_feed(spark: SparkSession, args: Namespace, table: schema.Table) -> DataFrame:
    return read_input(spark, args.feed, table, required=table.columns)


def _parse_period(args: Namespace) -> series.SeriesPeriod:
    first_year, last_year = args.years
    return series.SeriesPeriod(range(first_year, last_year + 1), args.weeks)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _report_unreadable(counts: Mapping[str, int], location: str) -> None:
    """Print unreadable record counts by status, and exit if any file lacks a required column."""
    for status, count in counts.items():
        print(f"{status}: {count}")
    if counts:
        log.warning(
            "%d records couldn't be read; see %s", sum(counts.values()), location
        )
    if csv_export.MISSING_COLUMN in counts:
        raise SystemExit(
            f"Some files lack a required column; their records are in {location}."
        )


@contextmanager
def _open_export(spark: SparkSession, args: Namespace) -> Iterator[DataFrame]:
    """Yield the export's records, quarantining unreadable ones in ``<output>-unreadable``."""
    if _is_parquet(args):
        yield read_input(spark, args.export, schema.RAW_EXPORT, schema.REQUIRED_FIELDS)
        return
    lines = csv_export.read_export(spark, args.export, args.one_per_line)
    parsed = materialize(csv_export.read_records(lines, any_case=True))
    unreadable = csv_export.unreadable(parsed)
    quarantine_path = f"{args.output.rstrip('/')}-unreadable"
    if counts := csv_export.count_by_status(unreadable):
        write_table(unreadable, quarantine_path)
    yield conform_to_schema(
        parsed.filter(col("status") == csv_export.OK), schema.RAW_EXPORT
    )
    _report_unreadable(counts, quarantine_path)


def reset(spark: SparkSession, args: Namespace) -> None:
    """Create an empty store with its lookup rows, replacing any store at that location."""
    lookups = seeds.default_lookups(spark)
    if args.lookups:
        lookups = {
            table: TableFolder(spark, args.lookups).read(table) for table in lookups
        }
    _show(
        integrity.count_table_rows(
            stores.reset_store(spark, args.store, lookups, args.buckets)
        )
    )


def copy(spark: SparkSession, args: Namespace) -> None:
    """Create a store that starts from a folder of Parquet tables."""
    kpi.refresh_snapshot(
        stores.copy_into_store(TableFolder(spark, args.tables), args.store)
    )


def load_export(spark: SparkSession, args: Namespace) -> None:
    """Repair, deduplicate, validate and store an export, or resume its load."""
    store = _open_store(spark, args)
    load_name = args.name or args.export
    options = load.Options(
        args.skip_stored, args.block_rows or None, args.strict_repair
    )
    try:
        if _is_parquet(args):
            progress = load.load_parquet(args.export, store, load_name, options)
        else:
            progress = load.load_csv(
                args.export, store, load_name, options, args.one_per_line
            )
    except load.ExportChanged as error:
        raise SystemExit(str(error)) from error
    for metric, count in (progress.repairs | progress.outcomes).items():
        print(f"{metric}: {count}")
    _report_unreadable(progress.unreadable, f"the table {load.UNREADABLE_LINES.name}")


def check_store(spark: SparkSession, args: Namespace) -> int:
    """Verify a loaded store; the exit status is 1 if duplicate groups remain."""
    report = verification.check_load(
        open_tables(spark, args.tables), new_scratch_path(spark, "check")
    )
    report["summary"].show(vertical=True)
    _show(report["sample"])
    return 0 if report["summary"].first().is_clean else 1


def check_keys(spark: SparkSession, args: Namespace) -> None:
    """Check primary keys and list foreign key values that point to no row."""
    _show(
        verification.check_keys(open_tables(spark, args.tables), args.output)[
            "primary_keys"
        ]
    )


def insert(spark: SparkSession, args: Namespace) -> None:
    """Insert submitted notifications, skipping duplicates and rejecting invalid ones."""
    feed = _read_feed(spark, args, schema.SUBMISSIONS)
    results = maintenance.insert_submissions(feed, _open_store(spark, args))
    _show(results.groupBy("status", "reason").count())


def run_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply corrections and deletions to stored cases."""
    feed = _read_feed(spark, args, schema.CASE_CHANGES)
    _show(
        maintenance.apply_changes(feed, _open_store(spark, args))
        .groupBy("verdict")
        .count()
    )


def amend(spark: SparkSession, args: Namespace) -> None:
    """Correct stored patients or notifications, refusing values that the store can't hold."""
    table = next(
        table for table in amendments.AMENDED_FIELDS if table.title == args.table
    )
    feed = _read_feed(spark, args, amendments.feed_schema(table))
    _show(
        maintenance.apply_amendments({table: feed}, _open_store(spark, args))
        .groupBy("status", "reason")
        .count()
    )


def delete_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep the most complete case of each group of stored duplicates, and delete the others."""
    store = _open_store(spark, args)
    before = store.notifications
    deleted = maintenance.delete_duplicates(store).filter("id_notificacao != kept_id")
    _print_row_counts(
        {"before": before, "deleted": deleted, "after": store.notifications}
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Write the case tables with all updates and deletions after an instant undone."""
    store = _open_store(spark, args)
    _print_row_counts(
        verification.restore(store, args.instant, args.output, schema.AUDITED_TABLES)
    )


def quality(spark: SparkSession, args: Namespace) -> None:
    """Report the notifications that analyses leave out, and why."""
    tables = open_tables(spark, args.tables)
    report = verification.report_quality(tables, args.output, _parse_period(args).years)
    _show(report["by_year"].orderBy("nu_ano"))
    _show(report["phantom_weeks"])


def diff(spark: SparkSession, args: Namespace) -> None:
    """Write the net changes to one table since an earlier version of the store."""
    table = next(table for table in schema.STORE_TABLES if table.name == args.table)
    old_store = Store(spark, args.store, args.since)
    new_store = _open_store(spark, args)
    changes = write_table(
        audit.differences(old_store.read(table), new_store.read(table), table),
        args.output,
    )
    _show(changes.groupBy("tipo_operacao").count())


def refresh_kpis(spark: SparkSession, args: Namespace) -> None:
    """Recount and store the headline figures."""
    store = _open_store(spark, args)
    kpi.refresh_snapshot(store)
    _show(kpi.read_kpi_cards(store))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the store's tables after many small commits."""
    store = _open_store(spark, args)
    store.compact(*store.written_tables(), buckets=args.buckets)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Turn CSV exports into one all-text Parquet table, setting bad lines aside."""
    lines = csv_export.read_export(spark, args.csv, args.one_per_line)
    report = exports.convert_csv(lines, args.output, any_case=True)
    _print_row_counts(report)
    quarantine_path = f"{args.output}/destination=quarantine"
    _report_unreadable(
        csv_export.count_by_status(report["quarantine"]), quarantine_path
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Repair an export and split it into accepted and quarantined records."""
    with _open_export(spark, args) as raw:
        _print_row_counts(exports.validate_export(raw, args.output))


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write the best record of each notification in an export."""
    with _open_export(spark, args) as raw:
        _print_row_counts({"read": raw, "kept": exports.deduplicate(raw, args.output)})


def write_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Write the duplicates that loading an export would remove, as CSV."""
    with _open_export(spark, args) as raw:
        _print_row_counts(
            {
                "read": raw,
                "removed": exports.report_removed_duplicates(raw, args.output),
            }
        )


def explore(spark: SparkSession, args: Namespace) -> None:
    """Write the exploratory tables of an export."""
    state_lookup = seeds.default_lookups(spark)[schema.STATES]
    if args.lookups:
        state_lookup = open_tables(spark, args.lookups).states
    with _open_export(spark, args) as raw:
        reports.explore_export(raw, state_lookup, args.output)["headline"].show(
            vertical=True
        )


def build_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the panels of the surveillance dashboard."""
    report = dashboard.build_dashboard(open_tables(spark, args.tables), args.output)
    _show(report["overview"].orderBy("year_order"))


def show_summary(spark: SparkSession, args: Namespace) -> None:
    """Show cases, deaths and lethality of one state in one year."""
    _show(
        states.summarize_state_year(
            open_tables(spark, args.tables), args.state, args.year
        )
    )


def write_case_table(spark: SparkSession, args: Namespace) -> None:
    """Write one wide row per case, partitioned by year."""
    reports.write_case_table(open_tables(spark, args.tables), args.output)


def write_seasonality(spark: SparkSession, args: Namespace) -> None:
    """Write the national weekly series and its seasonal analysis."""
    tables = open_tables(spark, args.tables)
    _show(
        reports.write_seasonality_report(tables, args.output, _parse_period(args))[
            "totals"
        ]
    )


def write_state_trends(spark: SparkSession, args: Namespace) -> None:
    """Write the ranking and the yearly tables of the states."""
    report = reports.write_state_trends_report(
        open_tables(spark, args.tables), args.output, args.states
    )
    _show(report["ranking"].orderBy("state_rank"))


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Write weekly forecasts with intervals and components."""
    settings = forecasting.ForecastSettings(args.horizon, args.flexibility)
    tables = open_tables(spark, args.tables)
    period = _parse_period(args)
    if args.level not in REGIONAL_FORECASTS:
        forecasting.forecast_national(tables, args.output, settings, period)
    elif period.weeks == series.ONSET:
        REGIONAL_FORECASTS[args.level](tables, args.output, settings, period.years)
    else:
        raise SystemExit("Only the country's forecast can use reported weeks.")


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Validate the national forecast at rolling cutoffs."""
    tables = open_tables(spark, args.tables)
    report = forecasting.backtest_national(
        tables, args.output, period=_parse_period(args)
    )
    _show(report["errors"].orderBy("horizon_days"))


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Write the seasonal analysis, forecast and backtest of the national series in one run."""
    report = forecasting.analyse_series(
        open_tables(spark, args.tables),
        args.output,
        _parse_period(args),
        first_weeks=args.first,
        last_weeks=args.last,
    )
    for name in ("series_ends", "forecast_end"):
        _show(report[name].orderBy("series_end", "ds"))


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster the municipalities by epidemiological profile."""
    tables = open_tables(spark, args.tables)
    report = clustering.cluster_municipalities(tables, args.output, args.k, args.top)
    _show(report["profiles"].orderBy("cluster"))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables and analytic views."""
    parameters = dict(pair.split("=", 1) for pair in args.set)
    result = views.run_sql(
        open_tables(spark, args.tables), args.statement, **parameters
    )
    _show(write_table(result, args.output) if args.output else result)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the store current from Parquet files that arrive in a folder."""
    job, input_schemas = STREAMS[args.job]
    if len(args.inbox) != len(input_schemas):
        raise SystemExit(
            f"Give one inbox for each of: {[table.name for table in input_schemas]}"
        )
    input_streams = [
        read_parquet_stream(spark, input_dir, table, args.files_per_batch)
        for input_dir, table in zip(args.inbox, input_schemas)
    ]
    job(*input_streams, _open_store(spark, args), args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epiledger", description="Disease notification jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *locations):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(location, help=LOCATION_HELP[location])
        if "export" in locations:
            subparser.add_argument(
                "--parquet", action="store_true", help="implied by .parquet"
            )
        if {"export", "csv"} & set(locations):
            subparser.add_argument(
                "--one-per-line",
                action="store_true",
                help="no quoted field holds a line break",
            )
        if handler in (quality, write_seasonality, forecast, backtest, analyse):
            years = (STUDY_YEARS[0], STUDY_YEARS[-1])
            subparser.set_defaults(weeks=series.ONSET)
            subparser.add_argument(
                "--years",
                type=int,
                nargs=2,
                default=years,
                help=f"first and last; default {years}",
            )
        if handler in (write_seasonality, forecast, backtest, analyse):
            subparser.add_argument("--weeks", choices=(series.ONSET, series.REPORTED))
        return subparser.add_argument

    add_arg = add_command("reset", reset, "store")
    add_arg(
        "--lookups",
        help="folder of Parquet tables to seed from, instead of the built-in rows",
    )
    add_arg(
        "--buckets", type=int, help="buckets of the case tables (default: one per core)"
    )
    add_command("copy", copy, "tables", "store")
    add_arg = add_command("load", load_export, "export", "store")
    add_arg(
        "--name",
        help="name under which the store remembers this load (default: the export)",
    )
    add_arg(
        "--skip-stored",
        action="store_true",
        help="leave out cases that are stored already",
    )
    add_arg(
        "--block-rows",
        type=int,
        default=load.BLOCK_ROWS,
        help=f"cases in each commit; 0 for a single commit (default: {load.BLOCK_ROWS})",
    )
    add_arg(
        "--strict-repair",
        action="store_true",
        help="load deaths dated before the onset too",
    )
    add_command("check", check_store, "tables")
    add_command("check-keys", check_keys, "tables", "output")
    add_command("insert", insert, "feed", "store")
    add_command("change", run_changes, "feed", "store")
    add_arg = add_command("amend", amend, "feed", "store")
    add_arg(
        "--table",
        choices=[table.title for table in amendments.AMENDED_FIELDS],
        required=True,
    )
    add_command("delete-duplicates", delete_duplicates, "store")
    add_arg = add_command("restore", restore, "store", "output")
    add_arg(
        "instant",
        type=_parse_timestamp,
        help="such as 2023-01-01T00:00; UTC unless it names a zone",
    )
    add_command("quality", quality, "tables", "output")
    add_arg = add_command("diff", diff, "store", "output")
    add_arg(
        "--table", choices=[table.name for table in schema.STORE_TABLES], required=True
    )
    add_arg("--since", type=int, required=True, help="the version to compare with")
    add_command("refresh-kpis", refresh_kpis, "store")
    add_arg = add_command("compact", compact, "store")
    add_arg(
        "--buckets", type=int, help="change the number of buckets of the case tables"
    )
    add_command("convert", convert, "csv", "output")
    add_command("validate", validate, "export", "output")
    add_command("deduplicate", deduplicate, "export", "output")
    add_command("duplicates", write_duplicates, "export", "output")
    add_arg = add_command("explore", explore, "export", "output")
    add_arg(
        "--lookups",
        help="store or table folder with the states, instead of the built-in ones",
    )
    add_command("dashboard", build_dashboard, "tables", "output")
    add_arg = add_command("summary", show_summary, "tables")
    add_arg("state", help="the state's abbreviation")
    add_arg("year", type=int)
    add_command("case-table", write_case_table, "tables", "output")
    add_command("seasonality", write_seasonality, "tables", "output")
    add_arg = add_command("state-trends", write_state_trends, "tables", "output")
    add_arg(
        "--states",
        nargs="*",
        default=[],
        help="states of the yearly table (default: all)",
    )
    add_arg = add_command("forecast", forecast, "tables", "output")
    add_arg("--level", choices=["country", *REGIONAL_FORECASTS], default="country")
    defaults = forecasting.ForecastSettings()
    add_arg("--horizon", type=int, default=defaults.horizon, help="4 to 104 weeks")
    add_arg(
        "--flexibility", type=float, default=defaults.flexibility, help="0.01 to 0.5"
    )
    add_command("backtest", backtest, "tables", "output")
    add_arg = add_command("analyse", analyse, "tables", "output")
    add_arg(
        "--first",
        type=int,
        default=10,
        help="weeks to show from the start of the series",
    )
    add_arg("--last", type=int, default=5, help="weeks to show from the end")
    add_arg = add_command("cluster", cluster, "tables", "output")
    add_arg(
        "--k",
        type=int,
        help="number of clusters (default: the one with the best silhouette)",
    )
    add_arg("--top", type=int, default=10, help="municipalities to list per cluster")
    add_arg = add_command("sql", sql, "tables")
    add_arg("statement")
    add_arg(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="binds :NAME"
    )
    add_arg("--output", help="a new folder for the whole result")
    add_arg = add_command("stream", stream, "store")
    add_arg("job", choices=STREAMS)
    add_arg(
        "inbox",
        nargs="+",
        help="folder to watch; 'kpis' takes notifications, then clinical",
    )
    add_arg(
        "--every",
        help="keep running at an interval like '1 minute' (default: catch up once)",
    )
    add_arg("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epiledger").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
