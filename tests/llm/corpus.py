"""Small synthetic test corpora and reference tokenizers."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and TRAILING  ",
    "no break space \x1c\x00 control",
    "ÉCOLE École İstanbul ΟΔΟΣ straße 中文 😀 é",
    "line\n\nline\r\nline\n",
]

_CONFLICTING_COLUMN_NAMES = (
    "doc words lines host content spread removed kept size pattern ticket quota quotas ranges "
    "place path gaps matches features row count label bucket shard list sources given:text a.b"
).split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate a random word sequence that is unlikely to be produced by any other seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "or", "dé", "pin"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)]


def text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def lowered_words(content: str | None) -> list[str]:
    return words((content or "").encode().lower().decode())


def documents(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with a single source and sequential IDs starting at 0."""
    rows = [(doc_id, content, "site") for doc_id, content in enumerate(texts)]
    return frame(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )
