"""Decompose shift length into employee effects and date effects.

The model is ``hours = mean + employee effect + date effect``, fitted by ridge regression. Given the
date effects, each employee effect depends only on that employee's shifts, so it can be eliminated
from the equations. The reduced system has one unknown per date and is solved by conjugate gradient.
Each iteration is one distributed pass, and only one value per date is collected or broadcast.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    lit,
    struct,
    unix_date,
)

from shiftbook.functions.clock import HOUR
from shiftbook.functions.values import literal_array, sums
from shiftbook.operators.frames import union_with_label
from shiftbook.operators.ordered import add_row_numbers
from shiftbook.shifts import MAX_PLAUSIBLE_SHIFT_SECONDS
from shiftbook.sources.scratch import materialize

PENALTY = 10.0

_TOLERANCE_HOURS = 1e-10


def fit_employee_and_date_effects(
    shifts: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Return the overall mean shift hours plus the fitted effect, per employee and per start date."""
    if penalty <= 0:
        raise ValueError("The effects are unique only under a positive penalty.")
    employee_days = materialize(
        shifts.filter(col("seconds") <= MAX_PLAUSIBLE_SHIFT_SECONDS)
        .groupBy("employee_id", unix_date("start_date").alias("day"))
        .agg(count("*").alias("shift_count"), F.sum("seconds").alias("seconds"))
    )
    totals = sums("shift_count", "seconds")
    dates = add_row_numbers(
        employee_days.groupBy("day").agg(*totals), ["day"], "slot", first=0
    )
    employees = materialize(
        employee_days.join(broadcast(dates.select("day", "slot")), "day")
        .groupBy("employee_id")
        .agg(*totals, collect_list(struct("slot", "shift_count")).alias("cells"))
    )
    daily_counts = _sum_by_slot(dates, col("shift_count"))
    daily_hours = _sum_by_slot(dates, col("seconds")) / HOUR
    mean = float(daily_hours.sum() / max(daily_counts.sum(), 1))
    demeaned_hours = col("seconds") / HOUR - col("shift_count") * mean

    def compute_employee_effect(target: Column, date_effects: np.ndarray) -> Column:
        return (target - _sum_date_effects(date_effects)) / (
            col("shift_count") + penalty
        )

    def sum_by_date(effect: Column) -> np.ndarray:
        exploded = employees.withColumn("effect", effect).select(
            "effect", inline("cells")
        )
        return _sum_by_slot(exploded, col("shift_count") * col("effect"))

    diagonal = daily_counts + penalty
    employee_contribution = sum_by_date(
        compute_employee_effect(demeaned_hours, np.zeros_like(diagonal))
    )
    date_effects = _solve_conjugate_gradient(
        lambda effects: diagonal * effects
        + sum_by_date(compute_employee_effect(lit(0.0), effects)),
        daily_hours - daily_counts * mean - employee_contribution,
        diagonal,
    )

    def format_effects(rows: DataFrame, member: Column, effect: Column) -> DataFrame:
        adjusted = (effect + mean).alias("adjusted_hours")
        return rows.select(
            member.cast("string").alias("member"), "shift_count", adjusted
        )

    employee_effect = compute_employee_effect(demeaned_hours, date_effects)
    date_effect = literal_array(date_effects.tolist(), "double")[col("slot")]
    return union_with_label(
        "kind",
        {
            "employee": format_effects(employees, col("employee_id"), employee_effect),
            "date": format_effects(dates, date_from_unix_date("day"), date_effect),
        },
    )


def _sum_by_slot(rows: DataFrame, value: Column) -> np.ndarray:
    """Collect the sum of ``value`` per date. ``rows`` must cover every date's ``slot``."""
    totals = sorted(rows.groupBy("slot").agg(F.sum(value)).collect())
    return np.array([total for _, total in totals], dtype=float)


def _sum_date_effects(date_effects: np.ndarray) -> Column:
    """Sum the date effects over an employee's shifts."""
    effects = literal_array(date_effects.tolist(), "double")
    return aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell["shift_count"] * effects[cell["slot"]],
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, using ``diagonal`` as the preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = residual / diagonal
    while np.abs(preconditioned).max(initial=0) > _TOLERANCE_HOURS:
        product = matvec(direction)
        rho = residual @ preconditioned
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = residual / diagonal
        direction = preconditioned + (residual @ preconditioned) / rho * direction
    return solution
