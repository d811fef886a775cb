"""Stream deliveries from an inbox, ingesting multipart directories only once they are complete.

Spark's file source reads each file as it appears and ignores completion markers, so it is used
only for single files and for ``column=value`` directories committed by a cluster job. Any other
directory is read by the first batch that finds its marker, and is recorded in a ledger table to
prevent reprocessing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shiftbook.sources.delimited import (
    Delivery,
    deliveries_to_dataframe,
    list_multipart_deliveries,
    number_lines,
    read_text,
    watch_files,
)
from shiftbook.sources.tables import Table

FOLDER_LEDGER_SCHEMA = "file_id string, batch string"


class WatchedInbox:
    """An inbox with a ledger table that records which batch claimed each multipart delivery."""

    def __init__(self, inbox: str, ledger: Table):
        self.spark = ledger.spark
        self.inbox = inbox
        self.ledger = ledger

    def stream(self) -> DataFrame:
        """Stream new files as text, forcing a batch per trigger in case only a marker arrived."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        heartbeat = (
            rate_reader.load(rowsPerBatch=1, numPartitions=1)
            .filter(col("value") < 0)
            .select()
        )
        return watch_files(self.spark, self.inbox).unionByName(
            heartbeat, allowMissingColumns=True
        )

    def lines(self, batch: DataFrame, tag: str) -> DataFrame:
        """Return numbered lines from a :meth:`stream` batch and any newly completed directories."""
        if deliveries := self._claim(tag):
            batch = batch.unionByName(read_text(self.spark, self.inbox, deliveries))
        return number_lines(batch, self.inbox)

    def waiting(self) -> list[Delivery]:
        """List the multipart deliveries that are not ready to ingest, each with the reason."""
        return [
            d for d in list_multipart_deliveries(self.spark, self.inbox) if d.obstacle
        ]

    def _claim(self, tag: str) -> list[Delivery]:
        """Claim ready, unprocessed deliveries. Record empty claims too, so retries add no more."""
        ready = [
            d
            for d in list_multipart_deliveries(self.spark, self.inbox)
            if not d.obstacle
        ]
        unprocessed = deliveries_to_dataframe(self.spark, ready).join(
            self.ledger.read(), "file_id", "left_anti"
        )
        self.ledger.append(unprocessed.select("file_id", lit(tag).alias("batch")), tag)
        claimed = (
            self.ledger.read().filter(col("batch") == tag).collect() if ready else []
        )
        return [Delivery(row.file_id) for row in claimed]
