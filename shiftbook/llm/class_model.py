"""Score texts with a class-based n-gram model.

See Brown et al., "Class-based n-gram models of natural language" (1992). A token's probability is
the transition probability of its class given the preceding classes, multiplied by the emission
probability of the token given its class.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only fixed-size data is shipped to
tasks: class assignments, transition probabilities and the counts of the most frequent words. Those
words dominate any text and would skew a join. All other words are looked up with a join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
)

from shiftbook.functions.values import coalesce_zero
from shiftbook.llm.batches import (
    Batches,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
    to_list_array,
)
from shiftbook.llm.exchange import fit_exchange_clustering
from shiftbook.sources.scratch import materialize

_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, "
    "rare array<string>"
)
_WORDS_PER_MERGE = 1_000_000


@dataclass(frozen=True)
class ClusteringVocabulary:
    """The items to cluster: the end-of-text token (ID 0), frequent words and hash buckets.

    Words too rare to have reliable context statistics are hashed into one of ``bundles`` buckets by
    their first byte and last two bytes. This also assigns a class to out-of-vocabulary words.
    """

    words: pa.Array
    bundles: int

    def __len__(self) -> int:
        return 1 + len(self.words) + self.bundles

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the item ID of each word."""
        if not len(words):
            return np.empty(0, np.int64)
        words = words.cast(pa.string())
        offsets = np.frombuffer(
            words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset
        )
        data = np.frombuffer(words.buffers()[2], np.uint8)
        first = offsets[:-1]
        last = offsets[1:] - 1
        hashes = np.zeros(len(words), np.uint32)
        for byte_indices in (first, np.maximum(first, last - 1), last):
            hashes = (hashes + data[byte_indices]) * np.uint32(0x9E3779B1)
        word_indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        return 1 + np.where(
            word_indices >= 0,
            word_indices,
            len(self.words) + (hashes >> 12) % self.bundles,
        )

    def of_texts(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Encode tokenised texts as item IDs, appending the end-of-text token to each text."""
        return np.insert(self.of(words), offsets[1:], 0)


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based n-gram model.

    For each class n-gram, ``log_weights`` holds log10 of the last class's transition probability
    divided by its emission denominator. Adding log10(count + 1) gives a token's log probability.
    """

    vocabulary: DataFrame
    common: pa.RecordBatch
    items: ClusteringVocabulary
    classes: np.ndarray
    log_weights: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    def word_classes(self) -> DataFrame:
        """Return each ``word`` in the training vocabulary with its ``count`` and ``word_class``."""
        items = self.items
        classes = self.classes.astype(np.int32)

        def add_word_class(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "word_class", pa.array(classes[items.of(batch["word"])])
                )

        return self.vocabulary.mapInArrow(
            add_word_class, "word string, count long, word_class int"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability and ``perplexity`` of each row's full ``text``.

        ``base_score`` is the log10 probability under an add-one unigram baseline, and ``n_known``
        counts the tokens seen in training. A null or empty text is a single end-of-text token.
        Duplicate rows and null IDs are scored normally, and other columns are ignored.
        """
        model_args = (
            self.common,
            self.items,
            self.classes,
            self.log_weights,
            self.n_texts,
        )
        texts_df = docs.select(col("doc_id").cast("long"), "text")
        partial_scores_df = map_text_batches(
            texts_df, partial(_score_common_words, *model_args), _PARTIAL_SCORES_SCHEMA
        )
        partial_scores_df = materialize(
            partial_scores_df.withColumn("row", monotonically_increasing_id())
        )
        # Sum as decimals so that scores do not depend on row order.
        log_count = log10(col("count") + 1).cast("decimal(16,14)")
        rare_scores_df = (
            partial_scores_df.select("row", explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(count("*").alias("rare_known"), F.sum(log_count).alias("rare_logs"))
        )
        log_counts = col("log_counts") + coalesce_zero(col("rare_logs").cast("double"))
        score = log_counts + col("log_classes")
        n_tokens = col("n_tokens")
        base_score = log_counts - n_tokens * float(
            np.log10(self.n_tokens + self.n_distinct + 1)
        )
        return partial_scores_df.join(rare_scores_df, "row", "left").select(
            "doc_id",
            n_tokens,
            (col("n_known") + coalesce_zero("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def train_class_model(
    docs: DataFrame,
    *,
    classes: int = 64,
    order: int = 3,
    single_words: int = 1000,
    bundles: int = 1000,
    sweeps: int = 6,
    carried_words: int = 100_000,
) -> ClassModel:
    """Train on each full ``text``, tokenised into ASCII-lowercased words and an end-of-text token.

    The ``single_words`` most frequent words are clustered individually, and the rest in ``bundles``
    hash buckets. All counts cover the full corpus. Transitions are interpolated with lower-order
    models, and emissions use add-one smoothing within each class, with an extra slot for unknown
    words. ``carried_words`` is the number of word counts shipped to tasks. It trades task memory
    for shuffle size and does not affect scores. An empty corpus produces a uniform model.
    """
    if classes < 2 or order < 1 or classes**order > 2**24:
        raise ValueError("Use at least two classes, and at most 2^24 n-grams of them.")
    texts_df = docs.select("text")
    word_counts_df = map_text_batches(texts_df, _count_words, "word string, count long")
    vocabulary_df = materialize(
        word_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    top_words_df = vocabulary_df.orderBy(desc("count"), "word").limit(
        max(single_words, carried_words)
    )
    common = pa.record_batch(
        [column.combine_chunks() for column in top_words_df.toArrow().columns],
        top_words_df.columns,
    )
    items = ClusteringVocabulary(common["word"][:single_words], bundles)

    def encode_item_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        return _encode_ngrams(
            items.of_texts(*split_words(chunk["text"])), len(items), 2
        )

    bigram_counts = _compute_histogram(texts_df, encode_item_bigrams, (len(items),) * 2)
    item_classes = fit_exchange_clustering(bigram_counts, classes, sweeps)

    def encode_class_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        return _encode_ngrams(
            item_classes[items.of_texts(*split_words(chunk["text"]))], classes, order
        )

    ngram_counts = _compute_histogram(texts_df, encode_class_ngrams, (classes,) * order)
    token_counts = ngram_counts.reshape(-1, classes).sum(axis=0)
    words_df = vocabulary_df.select(col("word").alias("text"))
    distinct_counts = _compute_histogram(
        words_df, lambda chunk: item_classes[items.of(chunk["text"])], (classes,)
    )
    log_weights = np.log10(
        estimate_transition_probabilities(ngram_counts)
        / (token_counts + distinct_counts + 1)
    )
    totals = (
        int(token_counts[0]),
        int(token_counts.sum()),
        int(distinct_counts.sum()) + bool(token_counts[0]),
    )
    return ClassModel(
        vocabulary_df, common[:carried_words], items, item_classes, log_weights, *totals
    )


def estimate_transition_probabilities(ngram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(class | history), using the lower-order model as a Dirichlet prior.

    The prior strength is chosen to maximise the leave-one-out likelihood of the n-grams.
    """
    n_classes = len(ngram_counts)
    if ngram_counts.ndim == 1:
        return (ngram_counts + 1) / (ngram_counts.sum() + n_classes)
    lower_order_probs = estimate_transition_probabilities(ngram_counts.sum(axis=0))
    history_counts = ngram_counts.sum(axis=-1, keepdims=True)

    def leave_one_out_log_likelihood(strength: float) -> float:
        smoothed_counts = np.maximum(ngram_counts - 1, 0) + strength * lower_order_probs
        return (
            ngram_counts
            * np.log(smoothed_counts / (np.maximum(history_counts - 1, 0) + strength))
        ).sum()

    strength = max(2.0 ** np.arange(18), key=leave_one_out_log_likelihood)
    return (ngram_counts + strength * lower_order_probs) / (history_counts + strength)


def _encode_ngrams(symbols: np.ndarray, base: int, order: int) -> np.ndarray:
    """Encode the n-gram ending at each symbol as an integer, left-padding with end-of-text (0)."""
    codes, previous = symbols.copy(), symbols
    for lag in range(1, order):
        shifted = np.concatenate(([0], previous[:-1]))
        previous = shifted if lag == 1 else np.where(previous == 0, 0, shifted)
        codes += previous * base**lag
    return codes


def _compute_histogram(
    texts_df: DataFrame,
    get_bin_indices: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute a fixed-shape histogram of the flat indices from ``get_bin_indices`` over all rows."""
    n_bins = int(np.prod(shape))

    def count_bins(chunks: Batches) -> Batches:
        counts = np.zeros(n_bins, np.int64)
        for chunk in chunks:
            np.add.at(counts, get_bin_indices(chunk), 1)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_bins.astype(np.int32), "count": counts[nonzero_bins]}
        )

    bin_counts = (
        map_text_batches(texts_df, count_bins, "cell int, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return (
        np.bincount(bin_counts[0].to_numpy(), bin_counts[1].to_numpy(), n_bins)
        .astype(float)
        .reshape(shape)
    )


def _count_words(chunks: Batches) -> Batches:
    def merge_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by("word", use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    pending = []
    for chunk in chunks:
        word_counts = split_words(chunk["text"])[0].value_counts()
        pending.append(pa.record_batch(word_counts.flatten(), ["word", "count"]))
        if sum(map(len, pending)) >= _WORDS_PER_MERGE:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _score_common_words(
    common: pa.RecordBatch,
    items: ClusteringVocabulary,
    classes: np.ndarray,
    log_weights: np.ndarray,
    n_texts: int,
    chunks: Batches,
) -> Batches:
    """Compute partial scores for each text, leaving its ``rare`` word counts to a later join."""
    log_counts = np.append(np.log10(common["count"].to_numpy() + 1), 0)
    for chunk in chunks:
        words, offsets = split_words(chunk["text"])
        word_indices = (
            pc.index_in(words, value_set=common["word"]).fill_null(-1).to_numpy()
        )
        rare_offsets = lengths_to_offsets(word_indices < 0)[offsets]
        token_classes = classes[items.of_texts(words, offsets)]
        ngrams = _encode_ngrams(token_classes, len(log_weights), log_weights.ndim)
        text_starts = offsets[:-1] + np.arange(len(chunk))
        log_count_sums = np.bincount(
            offsets_to_parent_indices(offsets), log_counts[word_indices], len(chunk)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets) + 1,
                "n_known": np.diff(offsets - rare_offsets) + bool(n_texts),
                "log_counts": log_count_sums + np.log10(n_texts + 1),
                "log_classes": np.add.reduceat(
                    log_weights.ravel()[ngrams], text_starts
                ),
                "rare": to_list_array(words.filter(word_indices < 0), rare_offsets),
            }
        )
