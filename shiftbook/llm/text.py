"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size, split

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words as a long."""
    return size(words(text)).cast("long")


def lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(null_to_empty(text), "\n")
