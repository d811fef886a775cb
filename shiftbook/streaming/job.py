"""Base class and shared helpers for streaming jobs.

Shifts can arrive months late and must still be counted, so jobs never set a watermark or drop
rows. Each job keeps its state in its own tables, as output rows that any client can query. A batch
appends new rows and rewrites only the files or partitions with changed rows. Writes are tagged
with the batch ID, which makes them idempotent when Spark retries a failed batch. Results are
therefore independent of batch boundaries, arrival order and restarts.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shiftbook.sources.namespace import Target, resolve_namespace
from shiftbook.sources.scratch import materialize_and_measure, scratch_scope
from shiftbook.sources.tables import Table

# Increase for a large workforce, but never for a job that has already run.
EMPLOYEE_BUCKETS = 16

_IDS_PER_RANGE = 2**14
_ID_BUCKETS = 4096


def employee_bucket(bucket_count: int) -> Column:
    """Return the hash bucket for ``employee_id``."""
    return pmod(xxhash64("employee_id"), bucket_count).cast("int")


def id_bucket(key: str) -> Column:
    """Return the range bucket for ``key``. Adjacent IDs arrive together, so they are colocated."""
    return pmod(floor(col(key) / _IDS_PER_RANGE), _ID_BUCKETS).cast("int")


def materialize_with_partitions(
    df: DataFrame, partition_col: str
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` to scratch storage, collecting its partition values during the write."""
    return materialize_and_measure(df, collect_set(partition_col))


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in a dedicated ``target`` directory."""

    # The schema of each input stream.
    inputs: tuple[StructType, ...] = ()

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: Target):
        self.spark = spark
        self.namespace = resolve_namespace(spark, target)
        self.target = self.namespace.folder.path
        self.checkpoint = f"{self.target}/_checkpoint"
        self.tables: list[Table] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, tag: str) -> None:
        """Process one micro-batch. Must be idempotent when retried with the same tag."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def watch(self, *folders: str) -> list[DataFrame]:
        """Create the job's input streams, one per directory of incoming Parquet files."""
        sources = zip(self.inputs, folders, strict=True)
        return [
            self.spark.readStream.schema(schema).parquet(folder)
            for schema, folder in sources
        ]

    def start(
        self, *streams: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start from the checkpoint with trigger interval ``every``, or ``availableNow`` if None."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, every=None).awaitTermination()

    def compact(self) -> None:
        """Compact the small files appended by micro-batches. The job must not be running."""
        for table in self.tables:
            table.compact()

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        key: str | None = None,
    ) -> Table:
        """Register and return a table for this job, creating it empty if it does not exist."""
        table = Table(self.namespace, name, schema, partition_by, key)
        table.create()
        self.tables.append(table)
        return table

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        for table in self.tables:
            table.recover()
        with scratch_scope():
            self.process(batch, f"batch {batch_id}")
