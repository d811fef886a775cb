"""Queries over the archived files in a data directory. Tables are written to scratch space."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftbook.deliveries import admission, history
from shiftbook.deliveries.feeds import FEEDS, Feed, malformed_lines, split_lines
from shiftbook.operators.frames import union_with_label
from shiftbook.sources.dataset import read_archive, read_table
from shiftbook.sources.scratch import write_scratch


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that would fail an import, with its file, column and reason."""
    return write_scratch(
        _union_feed_results(spark, data_dir, malformed_lines), "quarantine"
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting versions."""
    return _union_feed_results(spark, data_dir, history.repeated_keys)


def file_admission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files an import would reject, with the first offending line or key."""

    def compute_verdicts(lines: DataFrame, feed: Feed) -> DataFrame:
        return admission.compute_file_verdicts(split_lines(lines, feed), feed)

    return _union_feed_results(spark, data_dir, compute_verdicts)


def replay_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which files would load if each were imported atomically, in order."""
    return admission.replay_imports(*read_archive(spark, data_dir))


def employee_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of employee names from successive roster files."""
    versions = history.name_history(read_table(spark, data_dir, "employee_lines"))
    return write_scratch(versions, "name_history")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late shifts are delivered, to decide when a month can be closed."""
    return history.compute_arrival_lags(read_table(spark, data_dir, "worktime_lines"))


def hours_as_known_at_close(
    spark: SparkSession,
    data_dir: str,
    month: int = 1,
    year: int = 2023,
    close: datetime = datetime(2023, 2, 10),
) -> DataFrame:
    """Compare a month's hours as of the close date with the current totals."""
    return history.compute_hours_at_close(
        read_table(spark, data_dir, "worktime_lines"), month, year, close
    )


def roster_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered shift against the roster as of the shift's arrival time."""
    return history.join_roster_as_of_arrival(*read_archive(spark, data_dir))


def _union_feed_results(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    feeds = zip(read_archive(spark, data_dir), FEEDS, strict=True)
    return union_with_label(
        "feed", {feed.name: transform(lines, feed) for lines, feed in feeds}
    )
