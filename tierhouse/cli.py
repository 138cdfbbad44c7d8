"""Command-line interface for scheduled and interactive use: ``python -m tierhouse <command>``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierhouse.clock import utc
from tierhouse.config import Config
from tierhouse.errors import ConfigError, TierhouseError
from tierhouse.operators.summaries import profile_columns
from tierhouse.plans import (
    activity,
    changes,
    charts,
    events,
    history,
    incremental,
    ingest,
    receipts,
    refresh,
    reports,
)
from tierhouse.plans.adhoc import run_sql
from tierhouse.plans.employees import CHANGE_SCHEMA
from tierhouse.plans.job import LAYERS, Run
from tierhouse.session import open_session
from tierhouse.streaming import employees, landing, topics
from tierhouse.tables import Table, compare_versions, merge, optimize, vacuum
from tierhouse.tables.retention import RETENTION_HOURS

JOBS = {
    "employees": refresh.build_full_refresh_job(),
    "events": events.EVENT_REFRESH,
    "receipts": receipts.RECEIPT_REFRESH,
    "activity": activity.ACTIVITY_REFRESH,
}

FEEDS = {
    "department-stats": employees.department_stats_feed,
    "employee-changes": employees.change_feed,
    "event-files": landing.event_file_feed,
    "messages": topics.raw_message_feed,
    "user-events": topics.user_event_feed,
    "hourly-events": topics.hourly_event_feed,
    "transactions": topics.transaction_feed,
    "payments": topics.payment_feed,
    "daily-users": topics.daily_user_feed,
}

REPORTS = {
    "gold": reports.gold_report,
    "departments": reports.departments_with_company,
    "department-trend": reports.department_trend,
    "department-ranking": partial(
        reports.ask_silver, question=reports.RANK_DEPARTMENTS_SQL
    ),
    "tenure": partial(
        reports.ask_silver, question=reports.TENURE_BY_BAND_AND_DEPARTMENT_SQL
    ),
    "reconciliation": reports.reconcile_layers,
}

CHARTS = {
    "band-share": charts.band_share,
    "departments": charts.departments,
    "salary-scatter": charts.salary_scatter,
    "salary-spread": charts.salary_spread,
    "top-salaries": charts.top_salaries,
}

Arguments = argparse.Namespace
Command = Callable[[Run, Arguments], None]
Option = tuple[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on a failed check or invalid request."""
    args = _build_parser().parse_args(argv)
    try:
        config = Config.load(args.config) if args.config else Config()
        if args.job_source:
            config = config.with_sections(source=args.job_source)
        _set_up_logging(config)
        args.command(Run.begin(spark or open_session(config), config, args.clock), args)
    except (TierhouseError, AnalysisException) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _option(name: str, **kwargs: Any) -> Option:
    return name, kwargs


def _key_value_option(name: str, metavar: str, help_text: str) -> Option:
    """Define a repeatable ``NAME=VALUE`` option."""

    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key.strip(), value

    return _option(
        name,
        metavar=metavar,
        help=help_text,
        type=parse_key_value,
        action="append",
        default=[],
    )


_COMMON_OPTIONS = (
    _option("--config", help="the YAML file"),
    _option(
        "--clock", type=utc, help="the run's time in ISO form, by default the present"
    ),
)
_OUTPUT_OPTIONS = (
    _option("--rows", type=int, default=20, help="how many rows to show"),
    _option(
        "--save-as",
        metavar="TABLE",
        help="overwrite this table with the result instead",
    ),
)
_JOB_SOURCE_OPTION = _option(
    "--source",
    dest="job_source",
    metavar="NAME",
    help="the entry of data_sources to read",
)
_SOURCE_OPTION = _option("source", help="an entry of data_sources")
_TABLE_OPTION = _option(
    "table", help="a path, or a layer and a name such as silver/employees"
)


@_command(
    "refresh",
    _JOB_SOURCE_OPTION,
    _option("job", nargs="?", choices=JOBS, default="employees"),
)
def _refresh(run: Run, args: Arguments) -> None:
    """Rebuild bronze, silver and gold from the configured source."""
    JOBS[args.job].execute(run)


@_command("verify")
def _verify(run: Run, args: Arguments) -> None:
    """Fail if a stored employee layer is missing or empty."""
    _print_layers(refresh.verify_layers(run))


@_command("daily", _JOB_SOURCE_OPTION)
def _daily(run: Run, args: Arguments) -> None:
    """Refresh the employee layers, then verify them."""
    report = refresh.run_daily_refresh(run)
    print(f"refreshed {', '.join(report.refreshed)}")
    _print_layers(report.verified)


@_command("incremental", _JOB_SOURCE_OPTION)
def _incremental(run: Run, args: Arguments) -> None:
    """Take newly arrived employee files through all layers."""
    employees.incremental_refresh(run)


@_command("catch-up")
def _catch_up(run: Run, args: Arguments) -> None:
    """Bring silver and gold in step with what other jobs have written to bronze."""
    result = incremental.catch_up_layers(run)
    print(
        f"read {result.rows_read} bronze rows and wrote {result.rows_written} to silver"
    )


@_command("apply-changes", _SOURCE_OPTION)
def _apply_changes(run: Run, args: Arguments) -> None:
    """Upsert a feed of employee changes into silver, and publish gold anew."""
    print(
        changes.apply_changes(
            run, run.config.batch_source(args.source).read(run.spark, CHANGE_SCHEMA)
        )
    )


@_command("track-changes", _SOURCE_OPTION, _TABLE_OPTION)
def _track_changes(run: Run, args: Arguments) -> None:
    """Merge a feed of employee changes into a table of every state and its period."""
    changes_df = run.config.batch_source(args.source).read(run.spark, CHANGE_SCHEMA)
    print(history.merge_history(_table(run, args.table), changes_df))


@_command("backfill", *_OUTPUT_OPTIONS)
def _backfill(run: Run, args: Arguments) -> None:
    """Store the company's figures for each past bronze version."""
    _save_or_show(
        run,
        args,
        incremental.backfill_company_stats(run).read().orderBy("analysis_date"),
    )


@_command(
    "stream",
    _JOB_SOURCE_OPTION,
    _option("feed", choices=FEEDS),
    _option(
        "--every",
        help="keep running, with a batch at this interval, such as '30 seconds'",
    ),
)
def _stream(run: Run, args: Arguments) -> None:
    """Process what has arrived for a feed, or keep following it."""
    job = FEEDS[args.feed](run)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.drain()


@_command(
    "ingest",
    _option(
        "sources", nargs="*", help="entries of data_sources, by default all but topics"
    ),
)
def _ingest(run: Run, args: Arguments) -> None:
    """Copy data sources into bronze."""
    for name, table in ingest.ingest_all(run, args.sources or None).items():
        print(f"bronze/{name}: {table.version().row_count} rows")


@_command("infer", _SOURCE_OPTION, *_OUTPUT_OPTIONS)
def _infer_schema(run: Run, args: Arguments) -> None:
    """Show the types that a CSV or JSON source's values suggest."""
    _save_or_show(
        run, args, run.config.file_source(args.source).inferred_types(run.spark)
    )


@_command(
    "export",
    _option("name", help="the gold table"),
    _option("target", help="an entry of targets"),
)
def _export(run: Run, args: Arguments) -> None:
    """Publish a gold table to a database target."""
    ingest.export_gold(run, args.name, args.target)


@_command(
    "merge",
    _TABLE_OPTION,
    _SOURCE_OPTION,
    _option("--on", required=True, help="SQL over target and source"),
    _key_value_option("--set", "COLUMN=SQL", "update only these columns"),
    _key_value_option("--insert", "COLUMN=SQL", "insert only these columns"),
)
def _merge(run: Run, args: Arguments) -> None:
    """Upsert a data source into a table."""
    source_df = run.config.batch_source(args.source).read(
        run.spark, run.config.declared_schema(args.source)
    )
    print(
        merge(
            _table(run, args.table),
            source_df,
            args.on,
            dict(args.set),
            dict(args.insert),
        )
    )


@_command(
    "optimize",
    _TABLE_OPTION,
    _option("--z-order-by", nargs="+", metavar="COLUMN"),
    _option(
        "--only-new",
        action="store_true",
        help="leave alone what was already clustered on these columns",
    ),
)
def _optimize(run: Run, args: Arguments) -> None:
    """Compact a table's small files, or cluster it in Z-order."""
    options = {"only_new": args.only_new} if args.z_order_by else {}
    print(
        optimize(_table(run, args.table), args.z_order_by, **options) or "nothing to do"
    )


@_command(
    "vacuum",
    _option(
        "table",
        nargs="?",
        help="a path, or a layer and a name; by default every table of the three layers",
    ),
    _option("--retention-hours", type=float, default=RETENTION_HOURS),
    _option("--force", action="store_true", help="allow a retention below the default"),
)
def _vacuum(run: Run, args: Arguments) -> None:
    """Expire old versions, and print the paths that are then safe to delete. Other runs' files are not deleted."""
    for table in (
        [_table(run, args.table)] if args.table else run.stored_tables().values()
    ):
        if cleanup := vacuum(
            table, args.retention_hours, now=run.clock, force=args.force
        ):
            reclaimable_count = 0
            for (path,) in cleanup.reclaimable.toLocalIterator():
                print(path)
                reclaimable_count += 1
            summary = (
                f"removed {cleanup.removed} paths"
                if cleanup.removed
                else "freed nothing"
            )
            print(
                f"{table.path}: {summary}; {reclaimable_count} paths that other runs wrote are yours to delete",
                file=sys.stderr,
            )


@_command("restore", _TABLE_OPTION, _option("version", type=int))
def _restore(run: Run, args: Arguments) -> None:
    """Make an earlier version of a table current again."""
    print(_table(run, args.table).restore(args.version))


@_command("history", _TABLE_OPTION, *_OUTPUT_OPTIONS)
def _history(run: Run, args: Arguments) -> None:
    """List a table's latest changes."""
    if (history_df := _table(run, args.table).history(args.rows)) is not None:
        _save_or_show(run, args, history_df)


@_command(
    "read",
    _TABLE_OPTION,
    _option("--version", type=int),
    _option("--as-of", type=utc, help="an ISO time"),
    *_OUTPUT_OPTIONS,
)
def _read(run: Run, args: Arguments) -> None:
    """Show a table's first rows, now or as they were."""
    _save_or_show(run, args, _table(run, args.table).read(args.version, args.as_of))


@_command(
    "diff",
    _TABLE_OPTION,
    _option("old", type=int, help="a version"),
    _option(
        "new", type=int, nargs="?", help="another version, by default the current one"
    ),
    *_OUTPUT_OPTIONS,
)
def _diff(run: Run, args: Arguments) -> None:
    """Show the rows in which two versions of a table differ."""
    _save_or_show(
        run, args, compare_versions(_table(run, args.table), args.old, args.new)
    )


@_command("report", _option("name", choices=REPORTS), *_OUTPUT_OPTIONS)
def _report(run: Run, args: Arguments) -> None:
    """Show a report on the stored employee layers."""
    _save_or_show(run, args, REPORTS[args.name](run))


@_command("chart", _option("name", choices=CHARTS), *_OUTPUT_OPTIONS)
def _chart(run: Run, args: Arguments) -> None:
    """Show the numbers for a chart of the silver employees."""
    _save_or_show(
        run, args, CHARTS[args.name](run.table("silver", refresh.EMPLOYEES).read())
    )


@_command("profile", _TABLE_OPTION, *_OUTPUT_OPTIONS)
def _profile(run: Run, args: Arguments) -> None:
    """Count the rows, nulls and distinct values of each column."""
    _save_or_show(run, args, profile_columns(_table(run, args.table).read()))


@_command(
    "sql",
    _option("text"),
    _key_value_option("--view", "NAME=TABLE", "make a table available under a name"),
    *_OUTPUT_OPTIONS,
)
def _sql(run: Run, args: Arguments) -> None:
    """Run SQL over stored tables."""
    _save_or_show(
        run,
        args,
        run_sql(
            run.spark,
            args.text,
            {name: _table(run, table) for name, table in args.view},
        ),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tierhouse", description="Build and maintain bronze, silver and gold tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, job_source=None)
        for option, kwargs in (*_COMMON_OPTIONS, *options):
            subparser.add_argument(option, **kwargs)
    return parser


def _table(run: Run, name: str) -> Table:
    layer, _, table_name = name.partition("/")
    return (
        run.table(layer, table_name)
        if layer in LAYERS and table_name
        else Table(run.spark, name)
    )


def _save_or_show(run: Run, args: Arguments, df: DataFrame) -> None:
    if args.save_as:
        print(_table(run, args.save_as).write(df, "overwrite", replace_schema=True))
    else:
        df.show(args.rows, truncate=False)


def _print_layers(states: Sequence[refresh.TableState]) -> None:
    for state in states:
        print(
            f"verified {state.layer}/{state.table_name}: {state.row_count} rows in version {state.version}"
        )


def _set_up_logging(config: Config) -> None:
    settings = config.section("logging")
    try:
        logging.basicConfig(
            format=settings.get("format", "%(asctime)s %(levelname)s %(message)s")
        )
        logging.getLogger("tierhouse").setLevel(settings.get("level", "INFO"))
    except ValueError as error:
        raise ConfigError(f"logging: {error}") from error
