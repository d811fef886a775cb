"""Export clean tables as files in the delivery format, for payroll or for a reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from shiftbook.deliveries.feeds import Feed, format_lines
from shiftbook.sources.delimited import SEPARATOR, write_lines


def export_feed(df: DataFrame, feed: Feed, export_dir: str) -> None:
    """Write ``df`` to the new directory ``<export_dir>/<feed>``, never overwriting an existing export."""
    write_lines(format_lines(df, feed), feed.header, f"{export_dir}/{feed.name}")


def read_exported_lines(spark: SparkSession, feed: Feed, export_dir: str) -> DataFrame:
    """Read the data lines of an export, parsing the first field of each as ``record_id``."""
    lines = spark.read.text(f"{export_dir}/{feed.name}").filter(
        col("value") != feed.header
    )
    return lines.select(
        substring_index("value", SEPARATOR, 1).try_cast("long").alias("record_id"),
        col("value").alias("raw_line"),
    )
