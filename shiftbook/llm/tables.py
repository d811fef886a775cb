"""Corpus table readers for jobs where processing costs far more than the scan."""

from pyspark.sql import DataFrame, SparkSession

from shiftbook.sources.locations import Location

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use every core.

    Spark cannot split a row group, so a single file no larger than one would be processed by a
    single task. Such a table is repartitioned first. Other tables keep their input partitioning.
    """
    docs = read_table(spark, data_dir, "documents")
    location = Location(spark, f"{data_dir}/documents.parquet")
    if location.is_file_of_at_most(_ROW_GROUP_BYTES):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs
