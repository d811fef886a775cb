"""File-level validation. Each file is either loaded in full or rejected.

A file is *valid* if it is entirely UTF-8, all its data lines are well-formed and it contains no
duplicate keys. Its verdict is the first match among ``hidden``, ``incomplete``, ``not_utf8``,
``malformed``, ``repeated_key``, ``key_taken`` and ``loaded``. Files are evaluated in order of
``file_id``, which may be a number or a name.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    format_string,
    lit,
    row_number,
    size,
    when,
)

from shiftbook.deliveries.feeds import (
    EMPLOYEE_FEED,
    ENCODING_ERROR,
    WORKTIME_FEED,
    Feed,
    is_parsed_data_line,
    is_well_formed,
    split_lines,
)
from shiftbook.functions.values import coalesce_zero
from shiftbook.operators.first_come import find_rejected_claimants
from shiftbook.operators.frames import union_with_label
from shiftbook.operators.lookup import filter_by_keys
from shiftbook.operators.ordered import sum_before
from shiftbook.sources.delimited import Delivery, deliveries_to_dataframe
from shiftbook.sources.scratch import materialize
from shiftbook.sources.tables import Table

LOADED = "loaded"

_MAX_FILES_IN_ERROR = 20

# Limits on how many file names are broadcast or inlined in an IN filter.
_MAX_FILES_TO_BROADCAST = 100_000
_MAX_FILES_IN_FILTER = 1000


class RejectedFilesError(Exception):
    """Raised when a strict import rejects one or more files."""


class _RejectionRule(NamedTuple):
    """A verdict, its reason template and an aggregate for the first offending line or key."""

    verdict: str
    reason: str
    first: Column


def compute_file_verdicts(
    lines: DataFrame,
    feed: Feed,
    deliveries: Sequence[Delivery] = (),
    staged: DataFrame | None = None,
) -> DataFrame:
    """Compute each file's ``verdict``, ``data_lines`` and rejection ``reason`` from parsed lines.

    A valid file loads unless one of its keys is in ``staged`` or in an earlier valid file. Every
    file listed in ``deliveries`` gets a verdict, even if it was not read. Only keys and file ids
    are shuffled, and duplicate keys within a file are aggregated before the shuffle.
    """
    # Filter explicitly, or Spark infers it for one branch only and shuffles the key counts twice.
    key_counts = _count_lines_by_key(
        lines.filter(col("file_id").isNotNull()), _valid_line_key(feed)
    )
    has_error = coalesce("garbled_line", "malformed_line", _duplicate_key()).isNotNull()
    invalid_files = (
        key_counts.filter(has_error)
        .select("file_id")
        .distinct()
        .withColumn("unsound", lit(1))
    )
    can_broadcast = 0 < len(deliveries) <= _MAX_FILES_TO_BROADCAST
    key_counts = key_counts.join(
        broadcast(invalid_files) if can_broadcast else invalid_files, "file_id", "left"
    )
    if staged is not None:
        staged_keys = staged.select(col(feed.key).alias("key"))
        key_counts = key_counts.unionByName(
            filter_by_keys(staged_keys, _keys(lines, feed), "key"), True
        )

    # Each key has one row per file, so the file count bounds the window partition size. Nulls
    # sort first, so staged keys rank first, followed by valid files and then invalid files.
    key_rank = row_number().over(
        Window.partitionBy("key").orderBy("unsound", "file_id")
    )
    key_counts = key_counts.withColumn("taken", when(key_rank > 1, col("key"))).dropna(
        subset="file_id"
    )
    key_conflict_rule = _RejectionRule(
        "key_taken", "key %d was delivered before", F.min("taken")
    )
    if not deliveries:
        return _validate_files(key_counts, ["file_id"], key_conflict_rule)
    listed_files = deliveries_to_dataframe(lines.sparkSession, deliveries)
    is_ready = col("obstacle").isNull()
    key_counts = key_counts.unionByName(
        listed_files.filter(is_ready).select("file_id"), True
    )
    skipped_files = listed_files.filter(~is_ready).select(
        "file_id", "obstacle", lit(0), "reason"
    )
    return _validate_files(key_counts, ["file_id"], key_conflict_rule).union(
        skipped_files
    )


def collect_rejected_files() -> Column:
    """Aggregate verdicts into a list of rejected file ids, or null if too many for a filter."""
    file_ids = collect_list(when(col("verdict") != LOADED, col("file_id")))
    return when(size(file_ids) <= _MAX_FILES_IN_FILTER, file_ids)


def get_accepted_rows(
    lines: DataFrame,
    feed: Feed,
    verdicts: DataFrame,
    rejected_file_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return staging rows from the parsed lines of accepted files.

    Passing ``rejected_file_ids`` avoids the join with ``verdicts``.
    """
    data_lines = lines.filter(is_parsed_data_line())
    if rejected_file_ids is not None:
        return data_lines.filter(~col("file_id").isin(*rejected_file_ids)).select(
            *feed.fields
        )
    accepted_files = verdicts.filter(col("verdict") == LOADED)
    return data_lines.join(accepted_files, "file_id", "left_semi").select(*feed.fields)


def build_line_report(lines: DataFrame, feed: Feed, verdicts: DataFrame) -> DataFrame:
    """Report each data line's ``fault`` or parsed fields, and whether its file was ``loaded``."""
    return (
        lines.filter(is_parsed_data_line())
        .join(verdicts, "file_id")
        .select(
            "file_id",
            "line_no",
            "fault",
            (col("verdict") == LOADED).alias("loaded"),
            *(when(is_well_formed(), col(name)).alias(name) for name in feed.fields),
        )
    )


def require_all_loaded(verdicts: Table) -> None:
    """Raise if any file was rejected, listing the first few with their rejection reasons."""
    rejected_files = verdicts.read().filter(col("verdict") != LOADED)
    if first_rejected := rejected_files.orderBy("file_id").take(_MAX_FILES_IN_ERROR):
        details = "; ".join(f"{row.file_id}: {row.reason}" for row in first_rejected)
        raise RejectedFilesError(
            f"{rejected_files.count()} file(s) refused, all listed in the table {verdicts.path}. {details}"
        )


def replay_imports(employee_lines: DataFrame, worktime_lines: DataFrame) -> DataFrame:
    """Simulate sequential imports, returning each file's verdict and the cumulative row count.

    Unlike in :func:`compute_file_verdicts`, a rejected file's keys never block later files.
    """
    file_cols = ["feed", "file_id"]
    counts_by_feed = {
        feed.name: _count_lines_by_duplicate_key(split_lines(lines, feed), feed)
        for feed, lines in (
            (EMPLOYEE_FEED, employee_lines),
            (WORKTIME_FEED, worktime_lines),
        )
    }
    key_counts = materialize(union_with_label("feed", counts_by_feed))
    initial_verdicts = materialize(_validate_files(key_counts, file_cols))
    conflicting_files = find_rejected_claimants(
        _get_valid_file_keys(key_counts, initial_verdicts, file_cols).toDF(
            "queue", "turn", "key"
        )
    )
    verdicts = initial_verdicts.join(
        conflicting_files.toDF(*file_cols).withColumn("refusal", lit("key_taken")),
        file_cols,
        "left",
    ).select(*file_cols, coalesce("refusal", "verdict").alias("verdict"), "data_lines")
    rows_added = when(col("verdict") == LOADED, col("data_lines")).otherwise(0)
    return sum_before(
        verdicts, ["feed"], ["file_id"], rows_added, "rows_before"
    ).select(*verdicts.columns, (col("rows_before") + rows_added).alias("rows_after"))


def _valid_line_key(feed: Feed) -> Column:
    return when(is_parsed_data_line() & is_well_formed(), col(feed.key))


def _duplicate_key() -> Column:
    return when(col("lines") > 1, col("key"))


def _keys(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.filter(is_parsed_data_line() & is_well_formed()).select(
        col(feed.key).alias("key")
    )


def _count_lines_by_key(lines: DataFrame, key: Column) -> DataFrame:
    """Count data lines per file and key. Lines with a null key form one group per file."""
    line_no = col("line_no")
    return lines.groupBy("file_id", key.alias("key")).agg(
        count_if(is_parsed_data_line()).alias("lines"),
        F.min(when(col("fault") == ENCODING_ERROR, line_no)).alias("garbled_line"),
        F.min(when(is_parsed_data_line() & ~is_well_formed(), line_no)).alias(
            "malformed_line"
        ),
    )


def _count_lines_by_duplicate_key(lines: DataFrame, feed: Feed) -> DataFrame:
    """Apply :func:`_count_lines_by_key`, treating keys that occur only once as null."""
    key_counts = _keys(lines, feed).groupBy("key").count()
    duplicate_keys = materialize(key_counts.filter(col("count") > 1).select("key"))
    return _count_lines_by_key(
        lines.join(duplicate_keys, _valid_line_key(feed) == col("key"), "left"),
        col("key"),
    )


def _validate_files(
    key_counts: DataFrame, file_cols: list[str], *extra_rules: _RejectionRule
) -> DataFrame:
    """Compute each file's verdict from the within-file checks, followed by any ``extra_rules``."""
    rules = (
        _RejectionRule("not_utf8", "line %d is not UTF-8", F.min("garbled_line")),
        _RejectionRule("malformed", "line %d is malformed", F.min("malformed_line")),
        _RejectionRule("repeated_key", "key %d is repeated", F.min(_duplicate_key())),
        *extra_rules,
    )
    verdicts = (when(violation.isNotNull(), verdict) for verdict, _, violation in rules)
    reasons = (
        when(violation.isNotNull(), format_string(template, violation))
        for _, template, violation in rules
    )
    return key_counts.groupBy(*file_cols).agg(
        coalesce(*verdicts, lit(LOADED)).alias("verdict"),
        coalesce_zero(F.sum("lines")).alias("data_lines"),
        coalesce(*reasons).alias("reason"),
    )


def _get_valid_file_keys(
    key_counts: DataFrame, verdicts: DataFrame, file_cols: list[str]
) -> DataFrame:
    valid_files = verdicts.filter(col("verdict") == LOADED)
    return (
        key_counts.select(*file_cols, "key")
        .dropna()
        .join(valid_files, file_cols, "left_semi")
    )
