"""Table statistics computed from Parquet footers without scanning any rows."""

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shiftbook.sources.locations import literal_path
from shiftbook.sources.tables import Table

# Aggregate pushdown requires the DataSource V2 Parquet reader, which is not the default.
_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class TableStats(NamedTuple):
    """A table's row count and maximum key (``None`` if the table is empty)."""

    rows: int
    last_key: int | None


def extent_of(table: Table) -> TableStats:
    """Return a keyed table's row count and maximum key. Cost scales with files, not rows."""
    row_count, max_key = build_stats_query(table).first()
    return TableStats(row_count or 0, max_key)


def build_stats_query(table: Table) -> DataFrame:
    """Build the :func:`extent_of` query in an isolated session to preserve the caller's config."""
    table.require_readable()
    spark = _new_isolated_session(table.spark)
    # File system options, such as credentials, may have been set on the caller's session only.
    fs_conf = {
        name: value
        for name, value in table.spark.conf.getAll.items()
        if name[:3] == "fs."
    }
    for name, value in {**fs_conf, **_PUSHDOWN_CONF}.items():
        spark.conf.set(name, value)
    df = spark.read.schema(table.schema).parquet(literal_path(table.path))
    return df.agg(count("*"), F.max(table.key))


@lru_cache(maxsize=1)
def _new_isolated_session(spark: SparkSession) -> SparkSession:
    return spark.newSession()
