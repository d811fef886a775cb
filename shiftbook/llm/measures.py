"""Text quality measures, computed with Spark expressions in O(n log n) time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftbook.llm.passthrough import restore_columns, stash_columns
from shiftbook.llm.text import WORD_PATTERN, lines, null_to_empty, words
from shiftbook.operators.frames import evaluate_once

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_SIZE = 3


def with_measures(docs: DataFrame) -> DataFrame:
    """Add five counts computed over the full ``text``, replacing columns of the same name.

    The counts are words, code points in words, symbols, duplicates of an earlier line (ignoring
    lines with no words), and words covered by repeated trigrams. All are 0 for null text.
    """
    df = evaluate_once(
        stash_columns(docs, "text"),
        words=words("text"),
        lines=F.filter(lines("text"), lambda line: line.rlike(WORD_PATTERN)),
    )
    df = evaluate_once(df, windows=_sorted_window_hashes(col("words")))
    counts = (
        size("words"),
        length(concat_ws("", "words")),
        regexp_count(null_to_empty("text"), lit(SYMBOL_PATTERN)),
        size("lines") - size(array_distinct("lines")),
        _count_words_in_repeats(col("windows")),
    )
    df = evaluate_once(
        df, **{name: n.cast("long") for name, n in zip(MEASURES, counts)}
    )
    return restore_columns(df, **{name: col(name) for name in MEASURES})


def _sorted_window_hashes(tokens: Column) -> Column:
    """Return each n-gram's hash and position, sorted so that identical n-grams are adjacent."""

    def hash_ngram(position: Column) -> Column:
        ngram_hash = xxhash64(
            *(tokens[position + offset] for offset in range(_WINDOW_SIZE))
        )
        return struct(ngram_hash.alias("content"), position.alias("place"))

    ngrams = transform(sequence(lit(0), size(tokens) - _WINDOW_SIZE), hash_ngram)
    return when(size(tokens) > _WINDOW_SIZE, sort_array(ngrams))


def _count_words_in_repeats(ngrams: Column) -> Column:
    def get_word_positions(index: Column) -> Column:
        pair = (ngrams[index - 1], ngrams[index])
        return array(
            *(
                ngram["place"] + offset
                for ngram in pair
                for offset in range(_WINDOW_SIZE)
            )
        )

    duplicate_indices = F.filter(
        sequence(lit(1), size(ngrams) - 1),
        lambda index: ngrams[index]["content"] == ngrams[index - 1]["content"],
    )
    positions = array_distinct(
        flatten(transform(duplicate_indices, get_word_positions))
    )
    return when(ngrams.isNotNull(), size(positions)).otherwise(0)
