"""Monthly aggregates per employee, from which all monthly reports are derived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from shiftbook.functions.hours import REGULAR_SHIFT, seconds_above, to_microhours
from shiftbook.functions.values import sums
from shiftbook.operators.merge import (
    merge_into_partitions,
    rows_added,
    get_replaced_rows,
)
from shiftbook.shifts import with_month, worked_shifts
from shiftbook.sources.scratch import materialize
from shiftbook.sources.tables import Table

KEYS = ["employee_id", "month_start"]
MEASURES = ["shift_count", "seconds", "overtime_seconds", "overtime_microhours"]


def monthly_totals(
    shifts: DataFrame, regular_seconds: int = REGULAR_SHIFT
) -> DataFrame:
    """Aggregate shifts by employee and month. Requires the duration column ``seconds``.

    Overtime is computed per shift, so short shifts do not offset it. Each shift's overtime is
    truncated to microhours (millionths of an hour) before summing.
    """
    overtime = seconds_above(col("seconds"), regular_seconds)
    return (
        with_month(shifts)
        .groupBy(*KEYS)
        .agg(
            count("*").alias("shift_count"),
            F.sum("seconds").alias("seconds"),
            F.sum(overtime).alias("overtime_seconds"),
            F.sum(to_microhours(overtime)).alias("overtime_microhours"),
        )
    )


def add_to_totals(table: Table, deltas: DataFrame, tag: str | None = None) -> None:
    """Apply signed deltas to a totals table partitioned by month, dropping rows with no shifts."""

    def apply_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _sum_measures(existing.unionByName(incoming)).filter(
            col("shift_count") > 0
        )

    merge_into_partitions(table, deltas, apply_deltas, tag)


def restate_totals(
    table: Table, changes: DataFrame, tag: str | None = None
) -> DataFrame:
    """Incrementally update a totals table after a shift merge and return the changed totals.

    Only the merged shifts are aggregated: replaced versions are subtracted and new versions are
    added, which is equivalent to a full recomputation.
    """
    replaced_totals = monthly_totals(worked_shifts(get_replaced_rows(changes)))
    deltas = monthly_totals(worked_shifts(rows_added(changes))).unionByName(
        replaced_totals.withColumns({name: -col(name) for name in MEASURES})
    )
    deltas = materialize(_sum_measures(deltas))
    add_to_totals(table, deltas, tag)

    measure_labels = {
        "shift_count": "shifts",
        "seconds": "seconds",
        "overtime_seconds": "overtime_seconds",
    }
    has_changed = greatest(*(F.abs(name) for name in measure_labels)) > 0
    changed = deltas.filter(has_changed).select(
        *KEYS, struct(*measure_labels).alias("change")
    )
    columns = []
    for name, label in measure_labels.items():
        old_value = col(name) - col(f"change.{name}")
        columns += [old_value.alias(f"old_{label}"), col(name).alias(f"new_{label}")]
    return changed.join(table.read(), KEYS, "left").fillna(0).select(*KEYS, *columns)


def _sum_measures(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEYS).agg(*sums(*MEASURES))
