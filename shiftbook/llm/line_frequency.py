"""Remove boilerplate lines repeated across a host's documents: menus, footers, licence notices.

Uses only Spark expressions. Lines are hashed and counted before any shuffle. Full texts are
shuffled only if the caller selects the cleaned text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    countDistinct,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from shiftbook.llm.measures import MEASURES, with_measures
from shiftbook.llm.passthrough import given, restore_columns, stash_columns
from shiftbook.llm.text import lines, null_to_empty, word_count
from shiftbook.operators.frames import evaluate_once
from shiftbook.sources.scratch import materialize

_DOCUMENT_KEYS = ["spread", "host", "content"]
_LINE_KEYS = ["host", "line"]


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``line_docs`` of a host's documents, regardless of
    host size. If ``line_share`` is set, it must also appear in more than that fraction of them. A
    document is flagged ``depleted`` if this removes over ``lost_percent`` of its words. It fails
    the base rules if it has fewer than ``min_words`` words, or if over ``repeat_percent`` of them
    are in repeated n-grams.

    Near-duplicates of an article make each other's lines frequent, so all end up depleted. With
    ``spare_articles``, depleted documents are grouped into a ``family`` by their longest removed
    line. The longest document in each family loses only the lines that are still frequent when each
    family is counted once.
    """

    line_docs: int = 4
    line_share: float = 0.0
    lost_percent: int = 50
    min_words: int = 50
    repeat_percent: int = 50
    spare_articles: bool = False


def apply_quality_rules(
    docs: DataFrame, limits: QualityLimits = QualityLimits(), host_col: str = "source"
) -> DataFrame:
    """Add quality measures, ``clean_text``, removal counts and a ``kept`` flag to every row.

    Line frequencies count distinct texts, so exact duplicates do not turn each other into
    boilerplate; duplicate rows get the same result. A null host is treated as its own host. Null or
    empty texts have no words and fail the base rules, and long texts are not truncated. Other
    columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    keyed_docs = stash_columns(
        docs,
        "text",
        xxhash64("doc_id").alias("spread"),
        xxhash64(isnull(host_col), host_col).alias("host"),
        xxhash64(null_to_empty("text")).alias("content"),
    )
    removals = _find_frequent_lines(keyed_docs, limits)
    annotated_docs = (
        with_measures(keyed_docs).drop("text").join(removals, _DOCUMENT_KEYS, "left")
    )

    removed_lines = coalesce("removed", array())
    n_removed_words = aggregate(
        removed_lines, lit(0).cast("long"), lambda acc, line: acc + line["words"]
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    is_depleted = 100 * n_removed_words > limits.lost_percent * n_words
    return restore_columns(
        annotated_docs,
        **{name: col(name) for name in MEASURES},
        base_failed=base_failed,
        kept=~base_failed & ~is_depleted,
        depleted=is_depleted,
        n_removed_lines=size(removed_lines).cast("long"),
        n_removed_words=n_removed_words,
        clean_text=_remove_lines(given("text"), col("removed.place")),
    )


def normalise_line(line: Column) -> Column:
    """Normalise a line's case, whitespace and numbers, such as dates and counters.

    Lines with no letters keep their numbers, since they have no other content.
    """
    normalised = trim(regexp_replace(lower(line), r"\s{2,}|[\x09-\x0D]", " "))
    return when(
        line.rlike(r"\p{L}"), regexp_replace(normalised, "[0-9]+", "0")
    ).otherwise(normalised)


def _find_frequent_lines(docs: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the position and word count of each line to remove, per affected document."""
    all_lines = docs.select(
        *_DOCUMENT_KEYS, posexplode(lines("text")).alias("place", "line")
    )
    hashed_lines = materialize(
        evaluate_once(all_lines, words=word_count("line"))
        .filter(col("words") > 0)
        .withColumn("line", xxhash64(normalise_line(col("line"))))
    )
    frequent_hashes = (
        hashed_lines.groupBy("host", "line")
        .agg(countDistinct("content").alias("line_docs"))
        .filter(col("line_docs") > limits.line_docs)
    )
    if limits.line_share:
        host_counts = hashed_lines.groupBy("host").agg(
            countDistinct("content").alias("host_docs")
        )
        frequent_hashes = frequent_hashes.join(materialize(host_counts), "host").filter(
            col("line_docs") > limits.line_share * col("host_docs")
        )
    frequent_lines = hashed_lines.join(
        materialize(frequent_hashes.select(*_LINE_KEYS)), _LINE_KEYS, "left_semi"
    )
    if limits.spare_articles:
        frequent_lines = _exclude_article_lines(
            materialize(frequent_lines), hashed_lines, limits
        )
    removed_lines = collect_set(struct("place", "words")).alias("removed")
    return frequent_lines.groupBy(*_DOCUMENT_KEYS).agg(removed_lines)


def _exclude_article_lines(
    frequent_lines: DataFrame, hashed_lines: DataFrame, limits: QualityLimits
) -> DataFrame:
    """Return the frequent lines, excluding article content in each family's longest document."""
    longest_line = F.max(struct("words", "line"))["line"].alias("family")
    depleted_docs = materialize(
        frequent_lines.groupBy(*_DOCUMENT_KEYS)
        .agg(F.sum("words").alias("lost"), longest_line)
        .join(
            hashed_lines.groupBy(*_DOCUMENT_KEYS).agg(F.sum("words").alias("size")),
            _DOCUMENT_KEYS,
        )
        .filter(100 * col("lost") > limits.lost_percent * col("size"))
    )
    longest_doc = F.max(struct("size", "spread", "content")).alias("longest")
    representatives = materialize(
        depleted_docs.groupBy("host", "family")
        .agg(longest_doc)
        .select("host", "longest.*")
    )
    article_lines = materialize(
        frequent_lines.join(depleted_docs, _DOCUMENT_KEYS, "left")
        .groupBy(*_LINE_KEYS)
        .agg(countDistinct(coalesce("family", "content")).alias("holders"))
        .filter(col("holders") <= limits.line_docs)
    )
    retained_lines = frequent_lines.join(
        representatives, _DOCUMENT_KEYS, "left_semi"
    ).join(article_lines, _LINE_KEYS, "left_semi")
    return frequent_lines.join(retained_lines, [*_DOCUMENT_KEYS, "place"], "left_anti")


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_retained_lines(text_lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(text_lines) - 1), positions
        )
        return array_join(
            transform(retained_positions, lambda pos: text_lines[pos]), "\n"
        )

    # Bind the lines to a lambda variable via a single-element array so the text is split only once.
    return when(positions.isNull(), text).otherwise(
        transform(array(lines(text)), join_retained_lines)[0]
    )
