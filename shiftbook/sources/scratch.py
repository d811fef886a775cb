"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shiftbook.sources.locations import TemporaryFolder
from shiftbook.sources.namespace import Namespace

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, shared_folder(spark), prefix).path


def scratch_namespace(spark: SparkSession, prefix: str) -> Namespace:
    """Return a namespace backed by a new scratch directory."""
    return Namespace(spark, scratch_folder(spark, prefix))


def scoped_folder(spark: SparkSession, parent: str, prefix: str) -> TemporaryFolder:
    """Create an empty directory that the enclosing :func:`scratch_scope`, if any, cleans up."""
    folder = TemporaryFolder(spark, parent, prefix)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder


def write_scratch(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new scratch directory as Parquet and read it back."""
    spark = rows.sparkSession
    folder = scratch_folder(rows.sparkSession, prefix)
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    output_df.write.parquet(folder, "append", partition_by)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage and freezes the values of non-deterministic columns. It is also used
    before joining a per-key aggregate back to its source rows: with accurate size statistics, Spark
    broadcasts the aggregate only if it is small and otherwise reshuffles both sides, which is the
    only plan that allows it to split skewed partitions.
    """
    spark = rows.sparkSession
    folder = scoped_folder(spark, shared_folder(spark), "step")
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_and_measure(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """:func:`materialize` a DataFrame and collect a small aggregate metric without an extra job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block when it exits, rather than on application exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
