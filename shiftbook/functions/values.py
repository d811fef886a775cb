"""General-purpose column expressions that are not specific to shifts or names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    call_function,
    coalesce,
    count,
    expr,
    lit,
    replace,
    split,
    struct,
    url_decode,
    xxhash64,
)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null values with 0."""
    return coalesce(value, lit(0))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the given bit set, for building bitsets with ``bit_or``."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def decode_uri_path(uri: Column) -> Column:
    """Percent-decode part of a file URI without converting plus signs to spaces."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def lower_median(column: str) -> Column:
    """Return the exact lower median as a double. Memory usage grows with column cardinality."""
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of numbers or dates, sending the values to the JVM in one call."""
    text = ",".join(map(str, values))
    return (split(lit(text), ",") if text else array()).cast(f"array<{element_type}>")


def set_fingerprint(element: Column | str) -> Column:
    """Aggregate distinct elements into a count and an order-independent 128-bit hash.

    This allows groups to be compared by content without collecting them into arrays.
    """
    return struct(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), element)).alias("high"),
        bit_xor(xxhash64(lit(2), element)).alias("low"),
    )
