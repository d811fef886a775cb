"""Primary and foreign key checks, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftbook.operators.frames import union_with_label


class KeyViolationError(Exception):
    """Raised when rows would violate a primary or foreign key constraint."""


def find_invalid_primary_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key`` with their ``row_count``."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(col(key).isNull() | (col("row_count") > 1))


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null foreign key values that have no matching parent row."""
    return (
        child_df.select(key)
        .dropna()
        .distinct()
        .join(parent_df.select(key), key, "left_anti")
    )


def require_no_violations(violations: dict[str, DataFrame]) -> None:
    """Raise :class:`KeyViolationError` if any DataFrame in ``violations`` has rows.

    ``violations`` maps each violation type to a DataFrame whose first column is the offending key.
    All checks run as a single query that returns one row per violation type found.
    """
    keys = {name: df.select(df[0].alias("key")) for name, df in violations.items()}
    summary = (
        union_with_label("fault", keys)
        .groupBy("fault")
        .agg(F.count("*"), F.min("key"))
        .collect()
    )
    if summary:
        raise KeyViolationError(
            "; ".join(
                f"{violation}: {count}, such as {key}"
                for violation, count, key in sorted(summary)
            )
        )
