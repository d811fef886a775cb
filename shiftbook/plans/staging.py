"""Full and incremental imports of delivered files into staging tables."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shiftbook.deliveries.admission import (
    LOADED,
    get_accepted_rows,
    compute_file_verdicts,
    build_line_report,
    collect_rejected_files,
    require_all_loaded,
)
from shiftbook.deliveries.feeds import Feed, split_lines
from shiftbook.functions.values import coalesce_zero
from shiftbook.operators.frames import literal_dataframe
from shiftbook.operators.ordered import add_row_numbers
from shiftbook.plans.warehouse import Warehouse
from shiftbook.schemas import LINES
from shiftbook.sources.delimited import (
    Delivery,
    deliveries_to_dataframe,
    list_deliveries,
    read_lines,
)
from shiftbook.sources.footers import extent_of
from shiftbook.sources.namespace import Target
from shiftbook.sources.scratch import scratch_scope
from shiftbook.sources.tables import Table
from shiftbook.streaming.inbox import FOLDER_LEDGER_SCHEMA, WatchedInbox
from shiftbook.streaming.job import StreamJob

_RUN_SUMMARY_SCHEMA = (
    "files_read bigint, files_loaded bigint, rows_added bigint, rows_after bigint"
)


class ScannedInbox(NamedTuple):
    """A feed's deliveries and their parsed lines, materialized in scratch storage."""

    feed: Feed
    deliveries: list[Delivery]
    lines: DataFrame


def import_files(
    warehouse: Warehouse,
    feed: Feed,
    inbox: str,
    strict: bool = False,
    report_lines: bool = False,
) -> DataFrame:
    """Overwrite a feed's staging table with the inbox's valid deliveries and return it.

    Each delivery's verdict and reason are written to the side table ``<feed>_files``. With
    ``report_lines``, each data line's are written to ``<feed>_file_lines``. With ``strict``, any
    rejected or incomplete delivery fails the import and leaves the staging table unchanged.
    """
    with scratch_scope():
        stage_scanned_inbox(
            warehouse, scan_inbox(warehouse.spark, feed, inbox), strict, report_lines
        )
    return warehouse.table(feed.staging_table).read()


def scan_inbox(spark: SparkSession, feed: Feed, inbox: str) -> ScannedInbox:
    """Read the inbox files without accessing any table (first phase of :func:`import_files`)."""
    deliveries = list_deliveries(spark, inbox)
    return ScannedInbox(
        feed, deliveries, read_split_lines(spark, feed, inbox, deliveries)
    )


def stage_scanned_inbox(
    warehouse: Warehouse,
    scanned_inbox: ScannedInbox,
    strict: bool = False,
    report_lines: bool = False,
) -> None:
    """Validate the scanned files and write the tables (second phase of :func:`import_files`)."""
    feed, deliveries, lines = scanned_inbox
    file_verdict_table = verdict_table(warehouse, feed)
    with scratch_scope():
        verdict_draft = file_verdict_table.draft(
            compute_file_verdicts(lines, feed, deliveries),
            refused=collect_rejected_files(),
        )
        line_table(warehouse, feed).drop()
        verdict_draft.publish()
        verdicts = file_verdict_table.read()
        rejected_files = verdict_draft.metrics["refused"]
        if report_lines:
            line_table(warehouse, feed).replace(
                build_line_report(lines, feed, verdicts)
            )
        if strict and rejected_files != []:
            require_all_loaded(file_verdict_table)
        staging_table = warehouse.table(feed.staging_table)
        staging_table.draft(
            get_accepted_rows(lines, feed, verdicts, rejected_files)
        ).publish()


def read_split_lines(
    spark: SparkSession,
    feed: Feed,
    inbox: str,
    deliveries: Sequence[Delivery] | None = None,
) -> DataFrame:
    """Read numbered lines from an inbox, or only from ``deliveries``, parsing each line once."""
    return read_lines(spark, inbox, partial(split_lines, feed=feed), deliveries)


def verdict_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of file verdicts and reasons from a feed's latest :func:`import_files`."""
    return warehouse.table(f"{feed.name}_files")


def line_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of line verdicts, written by :func:`import_files` with ``report_lines``."""
    return warehouse.table(f"{feed.name}_file_lines")


class IncrementalImport:
    """Incrementally append an inbox's deliveries to a staging table, reading each one once.

    The ``ledger`` records the verdict of every processed delivery. Incomplete or hidden deliveries
    are deferred to a later run, so a multipart delivery is validated as a unit. Each run persists
    its batch of deliveries, then their verdicts, then their rows. After an interruption, the next
    run completes that batch before processing newer files. A warehouse reset clears this state.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed, inbox: str):
        self.spark = warehouse.spark
        self.feed = feed
        self.inbox = inbox
        self.staged = warehouse.table(feed.staging_table)
        self.ledger = warehouse.table(f"{feed.name}_ledger")
        self._batch = warehouse.table(f"{feed.name}_open_batch")

    def run(self) -> DataFrame:
        """Import all new, complete deliveries and return a single-row run summary."""
        ready = [
            delivery
            for delivery in list_deliveries(self.spark, self.inbox)
            if not delivery.obstacle
        ]
        for table in (self.staged, self.ledger, self._batch):
            table.create()
        with scratch_scope():
            counts = self._import_batch() if self._batch.is_filled() else Counter()
            unprocessed = deliveries_to_dataframe(self.spark, ready).join(
                self.ledger.read(), "file_id", "left_anti"
            )
            if (batch_draft := self._batch.draft(unprocessed)).metrics["rows"]:
                batch_draft.publish(tag=uuid4().hex)
                counts += self._import_batch()
        summary_row = (
            counts["rows"],
            counts["loaded"],
            counts["added"],
            extent_of(self.staged).rows,
        )
        return literal_dataframe(self.spark, [summary_row], _RUN_SUMMARY_SCHEMA)

    def waiting(self) -> list[Delivery]:
        """Return the deliveries that are not ready to import, each with the reason."""
        return [
            delivery
            for delivery in list_deliveries(self.spark, self.inbox)
            if delivery.obstacle
        ]

    def _import_batch(self) -> Counter:
        tag = self._batch.tag()
        counts = Counter()
        is_loaded = col("verdict") == LOADED
        deliveries = [Delivery(row.file_id) for row in self._batch.read().collect()]
        lines = read_split_lines(self.spark, self.feed, self.inbox, deliveries)
        if self.ledger.tag() != tag:
            verdicts = compute_file_verdicts(
                lines, self.feed, deliveries, self.staged.read()
            )
            ledger_draft = self.ledger.draft(
                verdicts.withColumn("batch", lit(tag)),
                partitions=[],
                loaded=count_if(is_loaded),
                added=coalesce_zero(F.sum(when(is_loaded, col("data_lines")))),
            )
            ledger_draft.publish(tag)
            counts.update(ledger_draft.metrics)
        batch_verdicts = self.ledger.read().filter(col("batch") == tag)
        self.staged.append(get_accepted_rows(lines, self.feed, batch_verdicts), tag)
        self._batch.drop()
        return counts


class DeliveryRecorder(StreamJob):
    """Stream every line of an inbox, valid or not, into the table ``<feed>_lines``.

    Files get sequential ids in arrival order. A multipart folder counts as one file once its
    completion marker exists. Modification times are read as local times in the session time zone.
    """

    def __init__(self, spark: SparkSession, target: Target, feed: Feed, inbox: str):
        super().__init__(spark, target)
        self.checkpoint += f"_{feed.lines_table}"
        schema = f"{LINES.toDDL()}, file_name string"
        self.lines = self.table(feed.lines_table, schema, key="file_id")
        self.inbox = WatchedInbox(
            inbox, self.table(f"{feed.name}_folders", FOLDER_LEDGER_SCHEMA)
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        lines = self.inbox.lines(batch, tag).withColumnRenamed("file_id", "file_name")
        arrival_time = F.max("received_at").alias("received_at")
        last_id = extent_of(self.lines).last_key or 0
        files = lines.groupBy("file_name").agg(arrival_time)
        numbered_files = add_row_numbers(
            files, ["received_at", "file_name"], "file_id", last_id + 1
        )
        lines_with_file_id = lines.drop("received_at").join(numbered_files, "file_name")
        self.lines.append(lines_with_file_id.select(*LINES.names, "file_name"), tag)

    def result(self) -> DataFrame:
        """Return the recorded lines."""
        return self.lines.read()

    def run(self) -> None:
        """Record all new deliveries."""
        self.drain(self.inbox.stream())
