"""Streaming sessionization and overtime alerts over cleaned shifts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    when,
)

from shiftbook import schemas
from shiftbook.functions.clock import (
    HOUR,
    WEEK,
    timestamp_to_seconds,
    period_index,
    seconds_to_timestamp,
)
from shiftbook.functions.hours import REGULAR_SHIFT, seconds_above
from shiftbook.functions.values import coalesce_zero, sums
from shiftbook.operators.intervals import merge_intervals
from shiftbook.shifts import worked_shifts
from shiftbook.sources.namespace import Target
from shiftbook.sources.scratch import materialize, materialize_and_measure
from shiftbook.steps import run_concurrently
from shiftbook.streaming.job import (
    EMPLOYEE_BUCKETS,
    StreamJob,
    employee_bucket,
    materialize_with_partitions,
)

MAX_BREAK_SECONDS = 2 * HOUR
YEARLY_OVERTIME_LIMIT = 150 * HOUR

_SESSION_KEYS = ["employee_id", "start", "stop"]
_MEASURES = ["shift_count", "seconds"]
_LONG_SESSION_PARTITION = -1
_EMPLOYEE_YEAR_KEYS = ["part", "employee_id", "work_year"]


class DutySessions(StreamJob):
    """Sessionize each employee's shifts, merging those at most ``gap`` seconds apart.

    A late-arriving shift can merge sessions of any age. Spark's ``session_window`` would either
    drop it or rewrite every session in every batch, and would process a skewed key, such as a
    shared badge, in a single task. Here a batch reads only the weeks around its shifts and rewrites
    only the files with affected sessions. Increasing ``buckets`` further partitions each week of
    the ``sessions`` table by employee.
    """

    inputs = (schemas.WORKTIMES,)

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        gap: int = MAX_BREAK_SECONDS,
        buckets: int = 1,
    ):
        super().__init__(spark, target)
        self.gap, self.buckets = gap, buckets
        self.sessions = self.table(
            "sessions",
            "employee_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
            "shift_count bigint, seconds bigint, part bigint",
            partition_by="part",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return worked_shifts(stream).select(
            *_SESSION_KEYS, lit(1).alias("shift_count"), "seconds"
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        batch = materialize(batch)
        lower_bound = col("start") - self.gap
        upper_bound = col("stop") + self.gap
        weeks = sequence(
            period_index(lower_bound, WEEK), period_index(upper_bound, WEEK) + 1
        )
        lookup_ranges, partitions = materialize_with_partitions(
            batch.withColumn(
                "week", explode(array_append(weeks, _LONG_SESSION_PARTITION))
            )
            .groupBy("employee_id", self._part(col("week")))
            .agg(F.min(lower_bound).alias("since"), F.max(upper_bound).alias("until")),
            "part",
        )
        affected, files = materialize_and_measure(
            self.sessions.read_with_files(partitions)
            .join(lookup_ranges, ["employee_id", "part"])
            .withColumn("start", timestamp_to_seconds(col("session_start")))
            .withColumn("stop", timestamp_to_seconds(col("session_end")))
            .filter((col("stop") >= col("since")) & (col("start") <= col("until")))
            .select(*batch.columns, "session_start", "file"),
            collect_set("file"),
        )
        intervals = batch.unionByName(affected.select(*batch.columns))
        merged = merge_intervals(
            intervals, ["employee_id"], self.gap, _MEASURES
        ).select(
            "employee_id",
            seconds_to_timestamp(col("start")).alias("session_start"),
            seconds_to_timestamp(col("stop")).alias("session_end"),
            *_MEASURES,
            self._part(_partition_week()),
        )
        existing = self.sessions.read_files(files)
        unchanged = existing.join(
            affected, ["employee_id", "session_start"], "left_anti"
        )
        self.sessions.replace_files(files, merged.unionByName(unchanged), tag)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("part")

    def _part(self, week: Column) -> Column:
        return (week * self.buckets + employee_bucket(self.buckets)).alias("part")


class OvertimeAlerts(StreamJob):
    """Emit an alert in the batch where an employee's yearly overtime first exceeds ``limit``.

    Each batch updates the yearly totals in ``standings`` and copies those over the limit to
    ``alerts``. It also appends daily overtime, which is read only when the limit is first exceeded
    or a late-arriving shift could move the crossing date earlier.
    """

    inputs = (schemas.WORKTIMES,)

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        limit: int = YEARLY_OVERTIME_LIMIT,
        buckets: int = EMPLOYEE_BUCKETS,
    ):
        super().__init__(spark, target)
        self.limit, self.buckets = limit, buckets
        keys = "part int, employee_id bigint, work_year int"
        daily_schema = f"{keys}, start_date date, overtime bigint"
        yearly_schema = (
            f"{keys}, crossed_on date, seconds_at_crossing bigint, year_seconds bigint"
        )
        self.days = self.table("overtime_days", daily_schema, partition_by="part")
        self.standings = self.table("standings", yearly_schema, partition_by="part")
        self.alerts = self.table("alerts", yearly_schema, partition_by="part")

    def prepare(self, stream: DataFrame) -> DataFrame:
        year = F.year("start_date")
        return (
            worked_shifts(stream)
            .filter(col("seconds") > REGULAR_SHIFT)
            .withColumn("part", year * self.buckets + employee_bucket(self.buckets))
            .withColumns({"work_year": year, "overtime": seconds_above(col("seconds"))})
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        # Yearly totals are published last, so a retry either sees the same totals or is a no-op.
        if self.standings.tag() == tag:
            return
        daily, partitions = materialize_with_partitions(
            _sum_overtime_by_date(batch), "part"
        )
        _, (yearly, stale_partitions) = run_concurrently(
            self.spark,
            partial(self.days.append, daily, tag),
            partial(self._years, daily, partitions),
        )
        totals = yearly.filter(~col("may_move")).select(*self.standings.schema.names)
        if stale_partitions:
            crossings = self._crossings(yearly.filter("may_move"), stale_partitions)
            totals = totals.unionByName(materialize(crossings))
        drafts = run_concurrently(
            self.spark,
            partial(self.alerts.draft, totals.dropna(subset="crossed_on"), partitions),
            partial(self.standings.draft, totals, partitions),
        )
        for draft in drafts:
            draft.publish(tag)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("part")

    def _years(
        self, daily: DataFrame, partitions: list[int]
    ) -> tuple[DataFrame, list[int]]:
        """Return the updated yearly totals and the partitions where a crossing date may change."""
        total = coalesce_zero("year_seconds") + coalesce_zero("overtime")
        crossed_on = col("crossed_on")
        affects_crossing = coalesce(col("earliest") <= crossed_on, crossed_on.isNull())
        return materialize_and_measure(
            daily.groupBy(*_EMPLOYEE_YEAR_KEYS)
            .agg(*sums("overtime"), F.min("start_date").alias("earliest"))
            .join(self.standings.read(partitions), _EMPLOYEE_YEAR_KEYS, "full")
            .withColumns(
                {
                    "year_seconds": total,
                    "may_move": (total > self.limit) & affects_crossing,
                }
            ),
            collect_set(when(col("may_move"), col("part"))),
        )

    def _crossings(self, yearly: DataFrame, partitions: list[int]) -> DataFrame:
        daily = self.days.read(partitions)
        running_total = F.sum("overtime").over(
            Window.partitionBy(*_EMPLOYEE_YEAR_KEYS).orderBy("start_date")
        )
        return (
            _sum_overtime_by_date(daily.join(yearly, _EMPLOYEE_YEAR_KEYS, "left_semi"))
            .withColumn("so_far", running_total)
            .filter(col("so_far") > self.limit)
            .groupBy(*_EMPLOYEE_YEAR_KEYS)
            .agg(
                F.min("start_date").alias("crossed_on"),
                F.min("so_far").alias("seconds_at_crossing"),
                F.max("so_far").alias("year_seconds"),
            )
        )


def _partition_week() -> Column:
    """Return a session's end week, or a dedicated, always-read partition if it exceeds a week."""
    is_long = col("stop") - col("start") > WEEK
    return when(is_long, _LONG_SESSION_PARTITION).otherwise(
        period_index(col("stop"), WEEK)
    )


def _sum_overtime_by_date(df: DataFrame) -> DataFrame:
    return df.groupBy(*_EMPLOYEE_YEAR_KEYS, "start_date").agg(*sums("overtime"))
