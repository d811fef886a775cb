"""Buffer shifts that arrive before the matching employee record."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, when

from shiftbook import schemas
from shiftbook.deliveries.feeds import (
    EMPLOYEE_FEED,
    WORKTIME_FEED,
    parse_well_formed_lines,
)
from shiftbook.operators.merge import find_files_with_keys
from shiftbook.sources.namespace import Target
from shiftbook.sources.scratch import materialize
from shiftbook.steps import run_concurrently
from shiftbook.streaming.job import (
    EMPLOYEE_BUCKETS,
    StreamJob,
    employee_bucket,
    materialize_with_partitions,
)
from shiftbook.validation.rules import get_valid_employees

MAX_WAIT = timedelta(days=14)

_EMPLOYEE_KEYS = ["employee_id", "bucket"]
_LINE_COLUMNS = ["file_id", "line_no", "id", "employee_id"]
_OUTCOME_SCHEMA = (
    "file_id bigint, line_no bigint, id bigint, employee_id bigint, status string, "
    "released_at timestamp_ntz, received_at timestamp_ntz, bucket int"
)


class PendingShiftBuffer(StreamJob):
    """Release each shift line once its employee record arrives, if that is within ``max_wait``.

    The inputs are a stream of employee lines and a stream of shift lines. A line whose employee
    was ``known`` on arrival is final. Lines with status ``waited`` or ``unmatched`` are stored
    separately, because an employee record processed later may still release them or move their
    release time earlier. A batch rewrites only files with lines for employees whose earliest
    ``announced_at`` it changes, so lines buffered for other employees add no write cost.
    """

    inputs = (schemas.LINES, schemas.LINES)

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        max_wait: timedelta = MAX_WAIT,
        buckets: int = EMPLOYEE_BUCKETS,
    ):
        super().__init__(spark, target)
        self.patience, self.buckets = max_wait, buckets
        # Stores each arrival time that was the earliest for its employee when it was processed.
        announced_schema = "employee_id bigint, bucket int, announced_at timestamp_ntz"
        self.announced = self.table(
            "announced", announced_schema, partition_by="bucket"
        )
        self.final = self.table("final", _OUTCOME_SCHEMA)
        self.held = self.table(
            "held", _OUTCOME_SCHEMA, partition_by="bucket", key="employee_id"
        )

    def prepare(
        self, employee_lines: DataFrame, worktime_lines: DataFrame
    ) -> DataFrame:
        employees = get_valid_employees(
            parse_well_formed_lines(employee_lines, EMPLOYEE_FEED)
        )
        shifts = parse_well_formed_lines(worktime_lines, WORKTIME_FEED).select(
            *_LINE_COLUMNS, "received_at"
        )
        announcements = employees.select(
            "employee_id", col("received_at").alias("announced_at")
        )
        events = shifts.unionByName(announcements, allowMissingColumns=True)
        return events.withColumn("bucket", employee_bucket(self.buckets))

    def process(self, batch: DataFrame, tag: str) -> None:
        is_shift = col("announced_at").isNull()
        is_known = col("status") == "known"
        batch, buckets = materialize_with_partitions(batch, "bucket")
        existing = self.announced.read(buckets)
        existing = existing.join(
            batch.select("employee_id").distinct(), "employee_id", "left_semi"
        )
        incoming = batch.filter(~is_shift).select(*existing.columns)
        earliest = materialize(_earliest_announcements(existing.union(incoming)))
        # Incoming records that set the earliest arrival time. A retried batch finds the same ones.
        changed, buckets = materialize_with_partitions(
            earliest.join(incoming, existing.columns, "semi"), "bucket"
        )
        new_lines = self._decide(
            batch.filter(is_shift)
            .drop("announced_at")
            .join(earliest, _EMPLOYEE_KEYS, "left")
        )
        run_concurrently(
            self.spark,
            partial(self.announced.append, changed, tag),
            partial(self.final.append, new_lines.filter(is_known), tag),
            partial(self._hold, new_lines.filter(~is_known), changed, buckets, tag),
        )

    def result(self) -> DataFrame:
        lines = self.final.read().unionByName(self.held.read())
        return lines.select(*_LINE_COLUMNS, "status", "released_at")

    def _hold(
        self, new_lines: DataFrame, changed: DataFrame, buckets: list[int], tag: str
    ) -> None:
        """Buffer ``new_lines`` and re-evaluate the buffered lines of the ``changed`` employees."""
        files = find_files_with_keys(self.held, changed, buckets) if buckets else []
        lines = self.held.read_files(files).join(changed, _EMPLOYEE_KEYS, "left")
        # For other employees in these files, falling back to released_at preserves the outcome.
        lines = lines.withColumn(
            "announced_at", coalesce("announced_at", "released_at")
        )
        self.held.replace_files(files, new_lines.unionByName(self._decide(lines)), tag)

    def _decide(self, lines: DataFrame) -> DataFrame:
        """Derive each line's status and release time from its employee's first arrival, if any."""
        announced_at = col("announced_at")
        received_at = col("received_at")
        within_max_wait = announced_at <= received_at + self.patience
        status = when(announced_at <= received_at, "known").when(
            within_max_wait, "waited"
        )
        return lines.select(
            *_LINE_COLUMNS,
            status.otherwise("unmatched").alias("status"),
            when(within_max_wait, greatest(announced_at, received_at)).alias(
                "released_at"
            ),
            received_at,
            "bucket",
        )


def _earliest_announcements(announcements: DataFrame) -> DataFrame:
    earliest = F.min("announced_at").alias("announced_at")
    return announcements.groupBy(*_EMPLOYEE_KEYS).agg(earliest)
