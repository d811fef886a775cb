"""Load, validate and report employee time and attendance."""

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftbook import schemas
from shiftbook.catalog import QUERIES
from shiftbook.deliveries.admission import LOADED, RejectedFilesError
from shiftbook.deliveries.feeds import EMPLOYEE_FEED, FEEDS, WORKTIME_FEED, Feed
from shiftbook.operators.keys import KeyViolationError
from shiftbook.plans import (
    archive,
    export,
    external,
    load,
    reconcile,
    recovery,
    staging,
    updates,
)
from shiftbook.plans.warehouse import ALL_TABLES, Warehouse
from shiftbook.reports import published
from shiftbook.reports.monthly import REPORTS
from shiftbook.session import build_session
from shiftbook.sources.database import Database
from shiftbook.sources.namespace import Namespace
from shiftbook.streaming import announcements, duty, lines, staged

_FEEDS = {feed.name: feed for feed in FEEDS}
_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}

_STREAM_JOBS = {
    "land": lines.FileLanding,
    "land-lines": lines.LineIngestion,
    "latest": lines.LatestShifts,
    "distinct": lines.ShiftDeduplicator,
    "rejection-rate": lines.RejectionRateMonitor,
    "await-employee": announcements.PendingShiftBuffer,
    "validate": staged.ShiftValidation,
    "totals": staged.RunningTotals,
    "sessions": duty.DutySessions,
    "overtime-alerts": duty.OvertimeAlerts,
}

_OPTIONS = {
    "warehouse": {"help": "folder of the tables"},
    "data_dir": {"help": "a data folder or a warehouse"},
    "table": {
        "choices": list(ALL_TABLES),
        "metavar": "table",
        "help": "a table of the warehouse",
    },
    "statement": {"help": "SQL over the tables and the three reports"},
    "report": {"choices": list(REPORTS)},
    "feed": {"choices": list(_FEEDS)},
    "inbox": {"help": "a delivered file, or a folder of them"},
    "publication": {"choices": ["attendance", "shifts"]},
    "job": {"choices": list(_STREAM_JOBS)},
    "sources": {
        "nargs": "+",
        "help": "a folder for each input: Parquet, or for land text",
    },
    "url": {"help": "JDBC URL of the database"},
    "--employees": {"required": True, "help": "the employee file, or a folder of them"},
    "--worktimes": {"required": True, "help": "the shift file, or a folder of them"},
    "--month": {"required": True, "type": int},
    "--year": {"required": True, "type": int},
    "--cutoff": {"required": True, "type": date.fromisoformat, "help": "as yyyy-mm-dd"},
    "--to": {"required": True, "help": "folder to write to"},
    "--database": {"help": "the name of the tables' database in Spark's catalog"},
    "--lines": {
        "action": "store_true",
        "help": "also record what became of every line",
    },
    "--compact": {
        "action": "store_true",
        "help": "merge small files once nothing is waiting",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail instead of setting faulty input aside",
    },
    "--resume": {"action": "store_true", "help": "go on with a load that stopped"},
    "--redo": {
        "type": date.fromisoformat,
        "help": "replace only the month of this date",
    },
    "--roster": {
        "help": "Parquet table of staged employees, for the jobs that validate"
    },
    "--every": {"help": "keep running with this trigger, such as '5 minutes'"},
    "--delivery": {
        "help": "a name for the delivery, which makes a stopped run safe to repeat"
    },
    "--login": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "--text-type": {"default": Database.text_type, "help": "SQL type for Unicode text"},
    "--time-type": {"default": external.TIME_TYPE, "help": "SQL type for times of day"},
    "--create-tables": {
        "action": "store_true",
        "help": "first create the three output tables",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
    "--show": {"type": int, "default": 50, "help": "how many rows to show"},
}


class UsageError(Exception):
    """Raised when a command is given an invalid combination of options."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(build_session(), options)
    except (UsageError, RejectedFilesError, KeyViolationError, OSError) as error:
        print(f"shiftbook: {error}", file=sys.stderr)
        return 1
    return 0


def _reset(spark: SparkSession, options: Namespace) -> None:
    """Drop the five tables and recreate them empty."""
    warehouse = _open_warehouse(spark, options)
    warehouse.reset()
    _show_replaced_files(warehouse)


def _drop(spark: SparkSession, options: Namespace) -> None:
    """Drop the five tables and their metadata."""
    warehouse = _open_warehouse(spark, options)
    warehouse.drop()
    _show_replaced_files(warehouse)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Register the tables and reports in the Spark catalog and run a SQL statement."""
    warehouse = _open_warehouse(spark, options)
    warehouse.require_loaded()
    warehouse.register_for_sql()
    _write_or_show(spark.sql(options.statement), options)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Import both feeds into empty tables and validate them."""
    warehouse = _open_warehouse(spark, options)
    load.run_load(
        warehouse, options.employees, options.worktimes, options.strict, options.resume
    )
    _show_rejected_files(warehouse, *FEEDS)
    warehouse.summary().show()


def _import(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a staging table with the files that pass validation."""
    warehouse = _open_warehouse(spark, options)
    feed = _FEEDS[options.feed]
    staging.import_files(warehouse, feed, options.inbox, options.strict, options.lines)
    _show_rejected_files(warehouse, feed)


def _import_new(spark: SparkSession, options: Namespace) -> None:
    """Incrementally import unprocessed files into a staging table."""
    job = staging.IncrementalImport(
        _open_warehouse(spark, options), _FEEDS[options.feed], options.inbox
    )
    job.run().show()
    for delivery in job.waiting():
        print(f"{delivery.file_id} was not read: {delivery.reason}")


def _record(spark: SparkSession, options: Namespace) -> None:
    """Archive every line of the new files for delivery history queries."""
    target = _open_warehouse(spark, options).namespace
    staging.DeliveryRecorder(spark, target, _FEEDS[options.feed], options.inbox).run()


def _cleanse(spark: SparkSession, options: Namespace) -> None:
    """Validate staged rows and overwrite the clean tables and the error log."""
    warehouse = _open_warehouse(spark, options)
    for name, row_count in load.cleanse(warehouse, *warehouse.staged()).items():
        print(f"{name}: {row_count} rows")


def _append(spark: SparkSession, options: Namespace) -> None:
    """Validate staged rows and append them to the clean tables, rejecting existing keys."""
    warehouse = _open_warehouse(spark, options)
    updates.append_delivery(
        warehouse, *warehouse.staged(), options.strict, options.delivery
    ).show()


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Validate staged rows, upsert them into the clean tables and log rejected rows."""
    warehouse = _open_warehouse(spark, options)
    actions = updates.merge_delivery(warehouse, *warehouse.staged(), options.delivery)
    actions.groupBy("entity", "action").count().show()


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Repair the rows that a load rejected and add those that then pass validation."""
    warehouse = _open_warehouse(spark, options)
    recovery.recover_rejects(warehouse)
    recovery.recovery_report(warehouse).groupBy("entity", "recovered").count().show()


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Write a reconciliation report with the load outcome of every input line."""
    warehouse = _open_warehouse(spark, options)
    input_paths = (options.employees, options.worktimes)
    outcomes = reconcile.reconcile_files(warehouse, *input_paths, options.to)
    outcomes.groupBy("feed", "fate").count().show()


def _report(spark: SparkSession, options: Namespace) -> None:
    """Report a month's absence, hours or overtime."""
    clean_tables = _open_warehouse(spark, options).clean()
    _write_or_show(
        REPORTS[options.report](*clean_tables, options.month, options.year), options
    )


def _close_month(spark: SparkSession, options: Namespace) -> None:
    """Load both feeds and publish a month's three reports."""
    warehouse = _open_warehouse(spark, options)
    input_paths = (options.employees, options.worktimes)
    load.close_month(
        warehouse, *input_paths, options.month, options.year, options.to, options.strict
    )
    _show_rejected_files(warehouse, *FEEDS)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write employee attendance or shift details to a table partitioned by month."""
    employees, worktimes = Warehouse(spark, options.warehouse).clean()
    target = Namespace(spark, options.to, options.database)
    if options.publication == "attendance":
        published.publish_attendance(employees, worktimes, target, options.redo)
    else:
        published.publish_shift_details(worktimes, target, options.redo)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the available data and show its result."""
    job_class = _STREAM_JOBS[options.job]
    needs_roster = issubclass(job_class, staged.RosterJob)
    if len(options.sources) != len(job_class.inputs) or needs_roster != bool(
        options.roster
    ):
        roster_usage = "with" if needs_roster else "without"
        raise UsageError(
            f"{options.job} takes {len(job_class.inputs)} source(s), {roster_usage} --roster."
        )
    lookups = (
        [spark.read.schema(schemas.EMPLOYEES).parquet(options.roster)]
        if needs_roster
        else []
    )
    job = job_class(spark, Namespace(spark, options.to, options.database), *lookups)
    job.start(*job.watch(*options.sources), every=options.every).awaitTermination()
    if options.compact:
        job.compact()
    _write_or_show(job.result(), options)


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Move inactive employees who are not on the staged roster to an archive warehouse."""
    source = _open_warehouse(spark, options)
    target = Warehouse(spark, options.to)
    archive.archive_departed(
        source, target, source.temp_employees.read(), options.cutoff
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the clean tables as files in the delivery format."""
    employees, worktimes = _open_warehouse(spark, options).clean()
    export.export_feed(employees, EMPLOYEE_FEED, options.to)
    export.export_feed(worktimes, WORKTIME_FEED, options.to)


def _check_keys(spark: SparkSession, options: Namespace) -> None:
    """Fail if the clean tables violate a primary key or foreign key constraint."""
    _open_warehouse(spark, options).check_keys()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files that appends have left in a table."""
    warehouse = _open_warehouse(spark, options)
    warehouse.table(options.table).compact()
    _show_replaced_files(warehouse)


def _cleanse_database(spark: SparkSession, options: Namespace) -> None:
    """Validate the staging tables of a relational database and write the results back."""
    database = _open_database(spark, options)
    if options.create_tables:
        external.create_clean_tables(database, options.time_type)
    external.cleanse_database(database)


def _copy_database(spark: SparkSession, options: Namespace) -> None:
    """Copy the five tables from a relational database into a warehouse."""
    external.copy_to_warehouse(
        _open_database(spark, options), _open_warehouse(spark, options)
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query. Queries never modify their input."""
    query = QUERIES[options.query]
    query_kwargs = {name: getattr(options, name) for name in _get_query_settings(query)}
    _write_or_show(query(spark, options.data_dir, **query_kwargs), options)


_COMMANDS = {
    "reset": (_reset, "warehouse"),
    "drop": (_drop, "warehouse"),
    "sql": (_sql, "warehouse statement --output --show"),
    "load": (_load, "warehouse --employees --worktimes --strict --resume"),
    "report": (_report, "warehouse report --month --year --output --show"),
    "close-month": (
        _close_month,
        "warehouse --employees --worktimes --month --year --to --strict",
    ),
    "import": (_import, "warehouse feed inbox --strict --lines"),
    "import-new": (_import_new, "warehouse feed inbox"),
    "record": (_record, "warehouse feed inbox"),
    "cleanse": (_cleanse, "warehouse"),
    "append": (_append, "warehouse --strict --delivery"),
    "merge": (_merge, "warehouse --delivery"),
    "recover": (_recover, "warehouse"),
    "reconcile": (_reconcile, "warehouse --employees --worktimes --to"),
    "publish": (_publish, "warehouse publication --to --redo"),
    "stream": (_stream, "job sources --to --roster --every --compact --output --show"),
    "archive": (_archive, "warehouse --to --cutoff"),
    "export": (_export, "warehouse --to"),
    "check-keys": (_check_keys, "warehouse"),
    "compact": (_compact, "warehouse table"),
    "cleanse-database": (
        _cleanse_database,
        "url --login --text-type --time-type --create-tables",
    ),
    "copy-database": (_copy_database, "url warehouse --login --text-type"),
    "query": (_query, ""),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shiftbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _add_options(command, option_names)
        if {"warehouse", "job"} & set(option_names.split()):
            _add_options(command, "--database")
        command.set_defaults(run=handler)

    queries = commands.choices["query"].add_subparsers(
        dest="query", required=True, metavar="name"
    )
    for name, query in QUERIES.items():
        command = queries.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        _add_options(command, "data_dir --output --show")
        for setting, default in _get_query_settings(query).items():
            flag = f"--{setting.replace('_', '-')}"
            parse = _PARSERS[type(default)]
            command.add_argument(
                flag, type=parse, default=default, help=f"default: {default}"
            )
    return parser


def _add_options(command: ArgumentParser, names: str) -> None:
    for name in names.split():
        command.add_argument(name, **_OPTIONS[name])


def _get_query_settings(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the query parameters that can be set on the command line, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _PARSERS
    }


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _open_database(spark: SparkSession, options: Namespace) -> Database:
    jdbc_properties = (
        json.loads(options.login.read_text(encoding="utf-8")) if options.login else {}
    )
    return Database(spark, options.url, jdbc_properties, text_type=options.text_type)


def _show_rejected_files(warehouse: Warehouse, *feeds: Feed) -> None:
    for feed in feeds:
        verdicts = staging.verdict_table(warehouse, feed)
        rejected_files = verdicts.read().filter(col("verdict") != LOADED)
        if count := rejected_files.count():
            print(
                f"{count} {feed.name} file(s) refused, all listed in the table {verdicts.path}:"
            )
            rejected_files.orderBy("file_id").show(truncate=False)


def _show_replaced_files(warehouse: Warehouse) -> None:
    if folder := warehouse.replaced_files():
        print(f"Files of earlier runs that no table needs any more are in {folder}")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
