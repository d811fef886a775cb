"""Report the load status of every delivered line, so senders know what to resend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shiftbook.deliveries.admission import LOADED
from shiftbook.deliveries.feeds import FEEDS, Feed, is_parsed_data_line, is_well_formed
from shiftbook.operators.frames import union_with_label
from shiftbook.plans.staging import read_split_lines, verdict_table
from shiftbook.plans.warehouse import Warehouse
from shiftbook.sources.scratch import materialize, scratch_scope


def reconcile_files(
    warehouse: Warehouse, employee_inbox: str, worktime_inbox: str, output_dir: str
) -> DataFrame:
    """Write each data line's status (``fate``) to a new Parquet directory and return the result.

    The output is partitioned by feed and file. A line that cannot be parsed is ``malformed``. Other
    lines in a loaded file are ``clean`` or ``rejected``. In any other file, a line is a
    ``duplicate`` of a staged row, in ``conflict`` with one, or ``lost`` if its key was not staged.
    ``rules`` lists the rules violated by the staged row with the same key. The input files and
    tables are not modified.
    """
    warehouse.require_loaded()
    inboxes = zip(FEEDS, (employee_inbox, worktime_inbox), strict=True)
    with scratch_scope():
        statuses = union_with_label(
            "feed",
            {
                feed.name: _classify_lines(warehouse, feed, inbox)
                for feed, inbox in inboxes
            },
        )
        partition_cols = ["feed", "file_id"]
        statuses.hint("rebalance", *partition_cols).write.parquet(
            output_dir, partitionBy=partition_cols
        )
    return (
        warehouse.spark.read.schema(statuses.schema)
        .parquet(output_dir)
        .select(*statuses.columns)
    )


def _classify_lines(warehouse: Warehouse, feed: Feed, inbox: str) -> DataFrame:
    row_struct = struct(*feed.fields)
    key = col(feed.key)
    validation_results = warehouse.verdicts().filter(col("entity") == feed.name)
    staged = warehouse.table(feed.staging_table).read()
    records = staged.select(key.alias("record_id"), row_struct.alias("staged"))
    status = (
        when(~is_well_formed(), "malformed")
        .when(
            col("verdict") == LOADED,
            when(col("accepted"), "clean").otherwise("rejected"),
        )
        .when(col("staged").isNull(), "lost")
        .when(col("staged") == row_struct, "duplicate")
        .otherwise("conflict")
    )
    return (
        read_split_lines(warehouse.spark, feed, inbox)
        .filter(is_parsed_data_line())
        .withColumn("record_id", when(is_well_formed(), key))
        .join(verdict_table(warehouse, feed).read(), "file_id", "left")
        .join(
            materialize(records.join(validation_results, "record_id", "left")),
            "record_id",
            "left",
        )
        .select("file_id", "line_no", "record_id", status.alias("fate"), "rules")
    )
