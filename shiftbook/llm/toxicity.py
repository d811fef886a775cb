"""Toxicity severity scoring using ordinal regression on term features.

A term is a lowercased alphanumeric sequence, the stem of a long one, or a marker that either occurs
more than once. Features are binary, so a few insults carry the same weight in a long text as in a
short one. Spark runs feature selection over all terms in the labelled texts, the regression is fit
on the selected terms, and scoring is a single pass without a shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    lit,
    sqrt,
    when,
    xxhash64,
)

from shiftbook.llm.batches import (
    Batches,
    flatten_list_array,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    matrix_to_list_array,
    split_words,
    to_list_array,
)
from shiftbook.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_cumulative_link,
)
from shiftbook.sources.scratch import materialize

_SCORE_SCHEMA = (
    "doc_id long, expected_severity double, toxic boolean, toxic_probability double, "
    "grade int, grade_probabilities array<double>"
)
_STEM_LENGTH = 5


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with per-term weights and thresholds between the ascending ``grades``."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's expected grade, median grade and probability of a grade above 0.

        Null or empty text is scored as having no known terms, and long texts are not truncated.
        Duplicate rows and null ids are scored normally, other columns are ignored, and empty input
        returns no rows.
        """
        return map_text_batches(
            docs.select(col("doc_id").cast("long"), "text"), self._score, _SCORE_SCHEMA
        )

    def _score(self, chunks: Batches) -> Batches:
        for chunk in chunks:
            latent = _document_term_matrix(chunk["text"], self.terms).times(
                self.weights
            )
            exceedance_probs = exceedance_probabilities(latent, self.thresholds)
            grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
            toxic_probs = grade_probs[:, self.grades > 0].sum(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "expected_severity": grade_probs @ self.grades,
                    "toxic": toxic_probs > 0.5,
                    "toxic_probability": toxic_probs,
                    "grade": self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(
                        np.int32
                    ),
                    "grade_probabilities": matrix_to_list_array(grade_probs),
                }
            )


@dataclass(frozen=True)
class Examples:
    """Labelled training examples as a sparse matrix with one feature per entry in ``terms``."""

    terms: pa.Array
    rows: SparseRows
    grades: np.ndarray

    def fit(
        self, l1: float = 0.5, l2: float = 0.02, max_iter: int = 100
    ) -> SeverityModel:
        """Fit the model. It predicts only observed grades, or 0 if there are no examples."""
        grades, ranks = np.unique(self.grades, return_inverse=True)
        if len(grades) < 2:
            return SeverityModel(
                self.terms[:0], np.empty(0), np.empty(0), np.append(grades, 0)[:1]
            )
        weights, thresholds = fit_cumulative_link(self.rows, ranks, l1, l2, max_iter)
        nonzero = np.flatnonzero(weights)
        return SeverityModel(
            self.terms.take(nonzero), weights[nonzero], thresholds, grades
        )

    def graded_by_abuse(self, n_grades: int = 3) -> "Examples":
        """Refine binary labels into up to ``n_grades`` toxic grades. Graded labels are unchanged.

        An initial model estimates how much each term raises the odds of being flagged, and a text's
        abuse score is the sum over its terms. Flagged texts are binned by score quantile, so grades
        are about equal in size regardless of the number of labels. Tied scores share a grade.
        """
        is_flagged = self.grades > 0
        if len(np.unique(self.grades[is_flagged])) != 1:
            return self
        model = self.fit()
        weights = np.zeros(len(self.terms))
        weights[pc.index_in(model.terms, value_set=self.terms).to_numpy()] = (
            model.weights
        )
        abuse_scores = self.rows.times(np.maximum(weights, 0))
        unique_scores, counts = np.unique(abuse_scores[is_flagged], return_counts=True)
        fraction_below = dict(zip(unique_scores[1:], counts.cumsum() / counts.sum()))
        cutoffs = []
        for grade in range(1, min(n_grades, len(unique_scores))):
            cutoffs.append(
                min(
                    fraction_below,
                    key=lambda score: abs(fraction_below[score] - grade / n_grades),
                )
            )
            del fraction_below[cutoffs[-1]]
        bin_indices = np.searchsorted(sorted(cutoffs), abuse_scores, "right")
        return replace(self, grades=is_flagged * (1 + bin_indices))


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    *,
    max_labelled: int = 50_000,
    min_z_score: float = 4.0,
) -> Examples:
    """Build training examples from a deterministic sample of at most ``max_labelled`` labels.

    Grade 0 means non-toxic, and null grades are ignored. If an id or text has multiple labels, the
    highest is used, and identical texts are deduplicated into one example. A term is selected as a
    feature if it is overrepresented in some grade by at least ``min_z_score`` standard errors. This
    test counts every labelled row, including duplicates. Terms found in only one row score 0.
    """
    max_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(col(grade_col).cast("int")).alias("grade"))
        .dropna()
    )
    sample = materialize(max_grades.orderBy(xxhash64("doc_id")).limit(max_labelled))
    grade_counts = dict(sample.groupBy("grade").count().collect())
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")

    def compute_z_score(grade: int) -> Column:
        prior = grade_counts[grade] / (sum(grade_counts.values()) + 1)
        doc_freq = F.sum("texts")
        observed = F.sum(when(col("grade") == grade, col("texts")))
        z_score = (observed - prior * doc_freq) / sqrt(prior * (1 - prior) * doc_freq)
        return when(doc_freq > 1, z_score)

    selected_terms = (
        map_text_batches(
            labelled_docs, _term_totals, "term string, grade int, texts long"
        )
        .groupBy("term")
        .agg(
            array_max(array(lit(0), *map(compute_z_score, grade_counts))).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= min_z_score)
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    terms = selected_terms["term"].combine_chunks().cast(pa.string())

    def add_features(chunks: Batches) -> Batches:
        for chunk in chunks:
            matrix = _document_term_matrix(chunk["text"], terms)
            offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=len(chunk)))
            features = to_list_array(
                matrix.features[np.lexsort((matrix.features, matrix.rows))], offsets
            )
            yield chunk.select(["content", "grade"]).append_column("features", features)

    labelled_docs = labelled_docs.withColumn("content", xxhash64("text"))
    examples = (
        map_text_batches(
            labelled_docs, add_features, "content long, grade int, features array<int>"
        )
        .groupBy("content", "features")
        .agg(F.max("grade").alias("grade"))
        .toArrow()
        .sort_by("content")
    )
    features, offsets = flatten_list_array(examples["features"])
    rows = SparseRows(
        offsets_to_parent_indices(offsets), features, (len(examples), len(terms))
    )
    return Examples(terms, rows, examples["grade"].to_numpy())


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return the vocabulary of the texts and their binary document-term matrix."""
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(words.dictionary), r"[^\pL\pN]+")
    part_counts = pc.list_value_length(parts).to_numpy()
    codes = words.indices.to_numpy()
    rows = np.repeat(offsets_to_parent_indices(offsets), part_counts[codes])
    token_indices = ranges(lengths_to_offsets(part_counts)[codes], part_counts[codes])

    tokens = parts.flatten().cast(pa.string())
    lengths = pc.utf8_length(tokens).to_numpy()
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens, 0, _STEM_LENGTH), "-", ""
    )
    terms = pa.concat_arrays([tokens, stems]).dictionary_encode()
    term_codes = terms.indices.to_numpy().reshape(2, -1)[:, token_indices]
    is_valid = lengths[token_indices] > [[0], [_STEM_LENGTH]]
    pairs, counts = np.unique(((rows << 32) | term_codes)[is_valid], return_counts=True)
    rows, term_ids = pairs >> 32, pairs & (2**32 - 1)

    repeated_ids, repeat_indices = np.unique(term_ids[counts > 1], return_inverse=True)
    repeat_terms = pc.binary_join_element_wise(
        terms.dictionary.take(repeated_ids), "+", ""
    )
    rows = np.append(rows, rows[counts > 1])
    term_ids = np.append(term_ids, len(terms.dictionary) + repeat_indices)
    vocabulary = pa.concat_arrays([terms.dictionary, repeat_terms])
    return vocabulary, SparseRows(rows, term_ids, (len(texts), len(vocabulary)))


def _document_term_matrix(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Return the binary document-term matrix restricted to the given terms."""
    vocabulary, matrix = _extract_terms(texts)
    features = (
        pc.index_in(vocabulary, value_set=terms)
        .fill_null(-1)
        .to_numpy()[matrix.features]
    )
    return SparseRows(
        matrix.rows[features >= 0], features[features >= 0], (len(texts), len(terms))
    )


def _term_totals(chunks: Batches) -> Batches:
    for chunk in chunks:
        terms, matrix = _extract_terms(chunk["text"])
        grades = chunk["grade"].to_numpy()
        for grade in np.unique(grades):
            doc_freq = matrix.sums(grades == grade).astype(np.int64)
            totals = {
                "term": terms,
                "grade": np.full(len(terms), grade),
                "texts": doc_freq,
            }
            yield pa.record_batch(totals).filter(doc_freq > 0)
