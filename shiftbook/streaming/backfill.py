"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from shiftbook.operators.frames import union_all
from shiftbook.sources.scratch import scratch_folder
from shiftbook.streaming.job import StreamJob

DEFAULT_BATCH_COUNT = 3


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


def backfill(
    job: StreamJob,
    *tables: DataFrame,
    arrival: str,
    batch_count: int = DEFAULT_BATCH_COUNT,
    deliver: Callable[[DataFrame, str], None] = _append_parquet,
) -> DataFrame:
    """Replay whole tables through a job in roughly equal batches and return its result.

    ``arrival`` names a non-null integer column that defines the replay order. Each batch is
    written to an input directory, and the job is restarted from its checkpoint to process it.
    """
    spark, order_col = job.spark, col(arrival)
    probabilities = [i / batch_count for i in range(batch_count)]
    order_values = union_all(table.select(order_col) for table in tables)
    (quantiles,) = order_values.agg(
        percentile_approx(order_col, probabilities, 100)
    ).first()
    boundaries = sorted(set(quantiles or []))[1:]

    folders = [scratch_folder(spark, "arrivals") for _ in tables]
    for lower, upper in pairwise([None, *boundaries, None]):
        lower_filter = lit(True) if lower is None else order_col >= lower
        upper_filter = lit(True) if upper is None else order_col < upper
        for table, folder in zip(tables, folders, strict=True):
            deliver(table.filter(lower_filter & upper_filter), folder)
        job.drain(*job.watch(*folders))
    return job.result()
