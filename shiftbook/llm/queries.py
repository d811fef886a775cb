"""Queries that apply each operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, size

from shiftbook.llm import stages
from shiftbook.llm.class_model import train_class_model
from shiftbook.llm.lexical_search import build_lexical_index
from shiftbook.llm.line_frequency import apply_quality_rules
from shiftbook.llm.mixing import plan_mix
from shiftbook.llm.near_duplicates import find_near_duplicate_groups
from shiftbook.llm.neighbours import build_index
from shiftbook.llm.secret_examples import train_default_scanner
from shiftbook.llm.snapshots import format_conversations
from shiftbook.llm.tables import read_documents, read_table
from shiftbook.llm.text import word_count
from shiftbook.llm.token_counts import count_tokens
from shiftbook.llm.token_store import write_token_store
from shiftbook.llm.tokenizer import resolve_tokenizer_path
from shiftbook.llm.toxicity import sample_labelled_examples
from shiftbook.sources.scratch import materialize, scratch_folder


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids, read them back, and return each document's offset and checksum."""
    docs = read_documents(spark, data_dir)
    store_dir = scratch_folder(spark, "tokens")
    store = write_token_store(
        docs, store_dir, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    return store.read(as_bytes=True).select(
        "doc_id",
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        "byte_length",
        lit(store.manifest["dictionary_sha256"]).alias("dictionary_sha256"),
    )


def class_ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class trigram model, holding out a seventh from training."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = train_class_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    # Each task leaves its last sequence partly empty, so avoid repartitioning a small table.
    docs = read_table(spark, data_dir, "documents")
    return stages.pack_sequences(spark, docs, data_dir).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the distinct conversations that are not a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, amount of boilerplate removed and filter result."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source", "clean_text")


def secret_findings(
    spark: SparkSession, data_dir: str, reviewed_table: str | None = None
) -> DataFrame:
    """List candidate credentials and whether the forest model classifies each as a secret.

    ``reviewed_table`` optionally names a table of labelled findings in the data directory.
    """
    docs = read_documents(spark, data_dir)
    findings = read_table(spark, data_dir, reviewed_table) if reviewed_table else None
    return train_default_scanner(docs, findings).findings(docs)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources at the same total size and return each document's sampled word count."""
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = plan_mix(doc_sizes, stages.SOURCE_WEIGHTS, size=col("size"))
    copies = size("quotas")
    return (
        mix.draw(doc_sizes)
        .join(mix.summary, col("source").eqNullSafe(col("quota")))
        .withColumns({"taken": copies * col("size"), "copies": copies})
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 (harmless) to 3, training on the ``labels`` table."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return (
        sample_labelled_examples(docs, labels, "toxic")
        .graded_by_abuse()
        .fit()
        .score(docs)
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top 20 matches for each benchmark item."""
    index = build_lexical_index(
        read_documents(spark, data_dir), scratch_folder(spark, "terms")
    )
    return index.search(read_table(spark, data_dir, "benchmark"), k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > 512)
