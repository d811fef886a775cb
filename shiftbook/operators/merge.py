"""Merge rows into a table, rewriting only the affected files or partitions."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shiftbook.operators.lookup import filter_by_key_ranges, filter_by_keys
from shiftbook.operators.sieve import DEFAULT_RANGES, KeyFilter, is_small_source
from shiftbook.sources.scratch import materialize
from shiftbook.sources.tables import Draft, Table


def detect_changes(
    stored: DataFrame, incoming: DataFrame, key: str, is_materialized: bool = False
) -> DataFrame:
    """Return each incoming row with its ``previous`` stored version, if any, and merge ``action``.

    The action is ``inserted``, ``updated`` or ``unchanged``, based on a null-safe comparison. The
    stored rows are filtered to the incoming keys first, so a small delivery scans only the pages
    around its keys and shuffles no stored rows. A large one shuffles little more than the matching
    stored rows, and its rows above the maximum stored key are marked as inserts without a join.

    The incoming rows are read several times, so they are materialized to scratch space first,
    unless ``is_materialized`` indicates that they already are.
    """
    incoming = incoming if is_materialized else materialize(incoming)
    row_struct = struct(*incoming.columns)
    action = (
        when(col("previous").isNull(), "inserted")
        .when(col("previous").eqNullSafe(row_struct), "unchanged")
        .otherwise("updated")
    )

    def join_previous(df: DataFrame) -> DataFrame:
        matched = KeyFilter(materialize(df.select(key)), key).matching(stored)
        return df.join(matched.select(key, row_struct.alias("previous")), key, "left")

    if is_small_source(incoming):
        return join_previous(incoming).withColumn("action", action)
    (max_key,) = (
        filter_by_key_ranges(stored, incoming, key, DEFAULT_RANGES)
        .agg(F.max(key))
        .first()
    )
    may_be_stored = coalesce(col(key) <= lit(max_key), lit(False))
    joined = join_previous(incoming.filter(may_be_stored))
    new_rows = incoming.filter(~may_be_stored)
    return joined.unionByName(new_rows, allowMissingColumns=True).withColumn(
        "action", action
    )


def rows_added(changes: DataFrame) -> DataFrame:
    """Return the inserted and updated rows from a :func:`detect_changes` result."""
    return changes.filter(col("action") != "unchanged").drop("previous", "action")


def get_replaced_rows(changes: DataFrame) -> DataFrame:
    """Return the previous version of each updated row in a :func:`detect_changes` result."""
    return changes.filter(col("action") == "updated").select("previous.*")


def find_files_with_keys(
    table: Table, keys_df: DataFrame, partitions: Iterable | None = None
) -> list[str]:
    """Return the table's files that contain any of the keys, optionally limited to ``partitions``.

    The collected paths are a subset of those Spark has already listed for the scan.
    """
    return _collect_file_paths(
        filter_by_keys(table.read_with_files(partitions), keys_df, table.key)
    )


def draft_changes(table: Table, changes: DataFrame) -> Draft:
    """Create a draft that applies a :func:`detect_changes` result. Rows may change partition.

    Only files containing a replaced row are rewritten, so a correction costs one file regardless
    of the size of its monthly partition. Inserts only add files.
    """
    replaced_keys = get_replaced_rows(changes).select(table.key)
    key_filter = KeyFilter(replaced_keys, table.key)
    files = _collect_file_paths(key_filter.matching(table.read_with_files()))
    retained_rows = key_filter.join(table.read_files(files), "left_anti")
    return table.draft(
        retained_rows.unionByName(rows_added(changes)), partitions=[], files=files
    )


def merge_into_partitions(
    table: Table,
    df: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    tag: str | None = None,
) -> None:
    """Overwrite the partitions present in ``df`` with ``combine(stored, df)``."""
    partitions = table.partitions_of(df)
    table.replace_partitions(partitions, combine(table.read(partitions), df), tag)


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Idempotently insert or replace rows by ``keys``, which must determine the partition."""

    def overwrite(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return incoming.unionByName(
            stored.join(incoming.select(*keys), list(keys), "left_anti")
        )

    merge_into_partitions(table, df, overwrite)


def _collect_file_paths(df: DataFrame) -> list[str]:
    return [row.file for row in df.select("file").distinct().collect()]
