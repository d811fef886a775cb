"""Pipeline stages that wrap the operators. Each takes a session, documents and the data directory.

Every stage except the last returns the same columns as its input, and empty input returns no rows.
Stages that modify a text also update ``n_chars``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shiftbook.llm.line_frequency import QualityLimits, apply_quality_rules
from shiftbook.llm.mixing import plan_mix
from shiftbook.llm.near_duplicates import drop_near_duplicates
from shiftbook.llm.packing import pack_documents, explode_pieces
from shiftbook.llm.passthrough import given, restore_columns, stash_columns
from shiftbook.llm.secret_examples import train_default_scanner
from shiftbook.llm.tokenizer import resolve_tokenizer_path

SOURCE_WEIGHTS = (5, 2, 1)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents.

    Near duplicates of an article would mark each other's lines as boilerplate, so at least one copy
    is preserved.
    """
    df = stash_columns(docs, "doc_id", "text", "source")
    flagged_df = apply_quality_rules(df, QualityLimits(spare_articles=True))
    return _replace_text(flagged_df.filter("kept"), col("clean_text"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates. Texts without words are kept; null ids are dropped."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials, keeping every row. Null texts and texts without secrets are unchanged."""
    redacted_df = train_default_scanner(docs).redact(
        stash_columns(docs, "text", "source")
    )
    return _replace_text(redacted_df, col("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Null counts as a source."""
    return plan_mix(docs, SOURCE_WEIGHTS).select(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece.

    Every copy of a duplicate row is packed. A null text contributes only the end token.
    """
    return explode_pieces(
        pack_documents(docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)
    )


def _replace_text(df: DataFrame, text: Column) -> DataFrame:
    dtypes = dict(restore_columns(df).dtypes)
    if "n_chars" not in dtypes:
        return restore_columns(df, text=text)
    length = when(text != given("text"), F.length(text).cast(dtypes["n_chars"]))
    return restore_columns(df, text=text, n_chars=length.otherwise(given("n_chars")))
