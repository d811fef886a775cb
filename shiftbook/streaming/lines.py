"""Streaming jobs that ingest, deduplicate and monitor raw input lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, window, year

from shiftbook import schemas
from shiftbook.deliveries.feeds import (
    WORKTIME_FEED,
    is_well_formed,
    malformed_lines,
    parse_lines,
    parse_well_formed_lines,
)
from shiftbook.operators.lookup import filter_by_key_ranges
from shiftbook.operators.merge import find_files_with_keys, upsert
from shiftbook.sources.namespace import Target
from shiftbook.sources.scratch import cached
from shiftbook.steps import run_concurrently
from shiftbook.streaming.inbox import FOLDER_LEDGER_SCHEMA, WatchedInbox
from shiftbook.streaming.job import StreamJob, id_bucket, materialize_with_partitions
from shiftbook.validation.rules import check_shift_rows, is_accepted

_POSITION_SCHEMA = "file_id bigint, line_no bigint"
_FIELDS_SCHEMA = (
    "id bigint, employee_id bigint, "
    "start_date string, start_time string, stop_date string, stop_time string"
)


class LineIngestion(StreamJob):
    """Ingest well-formed shift lines and quarantine malformed ones, regardless of source file."""

    inputs = (schemas.LINES,)
    position = _POSITION_SCHEMA

    def __init__(self, spark: SparkSession, target: Target):
        super().__init__(spark, target)
        self.landed = self.table("landed", f"{self.position}, {_FIELDS_SCHEMA}")
        self.quarantine = self.table(
            "quarantine",
            f"{self.position}, column_name string, reason string, raw_line string",
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        parsed = parse_well_formed_lines(batch, WORKTIME_FEED).drop("received_at")
        run_concurrently(
            self.spark,
            partial(self.landed.append, parsed, tag),
            partial(self.quarantine.append, malformed_lines(batch, WORKTIME_FEED), tag),
        )

    def result(self) -> DataFrame:
        return self.landed.read()


class FileLanding(LineIngestion):
    """Ingest shift lines from raw files delivered to an inbox. ``file_id`` is the delivery name.

    A multipart delivery is ingested once its completion marker exists, with lines numbered
    consecutively across its part files.
    """

    position = "file_id string, line_no bigint"

    def __init__(self, spark: SparkSession, target: Target):
        super().__init__(spark, target)
        self.folders = self.table("folders", FOLDER_LEDGER_SCHEMA)

    def watch(self, *folders: str) -> list[DataFrame]:
        """Create a text stream of the deliveries arriving in a single inbox."""
        (inbox,) = folders
        self.inbox = WatchedInbox(inbox, self.folders)
        return [self.inbox.stream()]

    def process(self, batch: DataFrame, tag: str) -> None:
        super().process(self.inbox.lines(batch, tag), tag)


class LatestShifts(StreamJob):
    """Upsert the latest delivered version of each shift, even if versions are read out of order.

    The ``current`` table has one row per ID. Each batch looks up its IDs, appends the new ones and
    rewrites only the files with updated shifts, regardless of bucket size.
    """

    inputs = (schemas.LINES,)

    def __init__(self, spark: SparkSession, target: Target):
        super().__init__(spark, target)
        schema = f"{_FIELDS_SCHEMA}, {_POSITION_SCHEMA}, line_count bigint, bucket int"
        self.current = self.table("current", schema, partition_by="bucket", key="id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_well_formed_lines(stream, WORKTIME_FEED).withColumn(
            "line_count", lit(1)
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        latest, buckets = materialize_with_partitions(
            _get_latest_versions(batch), "bucket"
        )
        if files := find_files_with_keys(self.current, latest, buckets):
            latest = _get_latest_versions(
                latest.unionByName(self.current.read_files(files))
            )
        self.current.replace_files(files, latest, tag)

    def result(self) -> DataFrame:
        return self.current.read().drop("bucket")


class ShiftDeduplicator(StreamJob):
    """Deduplicate shift records, no matter how often or how late they are resent.

    The output table serves as the deduplication state. Unlike streaming ``dropDuplicates``, this
    keeps no second copy of each record in the state store and removes duplicates before the
    shuffle. Each batch reads only the Parquet pages that overlap its ID ranges.
    """

    inputs = (schemas.LINES,)

    def __init__(self, spark: SparkSession, target: Target):
        super().__init__(spark, target)
        schema = f"{_FIELDS_SCHEMA}, bucket int"
        self.records = self.table("records", schema, partition_by="bucket", key="id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = parse_well_formed_lines(stream, WORKTIME_FEED)
        return lines.select(*WORKTIME_FEED.fields, id_bucket("id").alias("bucket"))

    def process(self, batch: DataFrame, tag: str) -> None:
        incoming, buckets = materialize_with_partitions(batch.distinct(), "bucket")
        candidates = filter_by_key_ranges(self.records.read(buckets), incoming, "id")
        duplicates = candidates.join(incoming, WORKTIME_FEED.fields, "left_semi")
        self.records.append(
            incoming.join(duplicates, WORKTIME_FEED.fields, "left_anti"), tag
        )

    def result(self) -> DataFrame:
        return self.records.read().drop("bucket")


class RejectionRateMonitor(StreamJob):
    """Track the shift line rejection rate over seven-day sliding windows starting each midnight.

    The counts are kept in Spark's state store, which needs only one entry per day.
    """

    inputs = (schemas.LINES,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, target: Target):
        super().__init__(spark, target)
        self.windows = self.table(
            "windows",
            "window_start timestamp_ntz, data_lines bigint, malformed_lines bigint, "
            "invalid_lines bigint, fault_rate double, year int",
            partition_by="year",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejected_count = col("malformed_lines") + col("invalid_lines")
        return (
            check_shift_rows(parse_lines(stream, WORKTIME_FEED))
            .groupBy(window("received_at", "7 days", "1 day"))
            .agg(
                count("*").alias("data_lines"),
                count_if(~is_well_formed()).alias("malformed_lines"),
                count_if(is_well_formed() & ~is_accepted()).alias("invalid_lines"),
            )
            .withColumn("window", col("window.start"))
            .withColumnRenamed("window", "window_start")
            .withColumn("fault_rate", rejected_count / col("data_lines"))
            .withColumn("year", year("window_start"))
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            upsert(self.windows, batch, ["window_start"])

    def result(self) -> DataFrame:
        return self.windows.read().drop("year")


def _get_latest_versions(df: DataFrame) -> DataFrame:
    version = struct("file_id", "line_no", *WORKTIME_FEED.fields[1:])
    return (
        df.groupBy("id")
        .agg(F.max(version).alias("version"), F.sum("line_count").alias("line_count"))
        .select("*", "version.*")
        .select(*WORKTIME_FEED.fields, "file_id", "line_no", "line_count")
        .withColumn("bucket", id_bucket("id"))
    )
