"""Segments of a length-stratified inverted index, and top-k search over them.

A document's score depends on its length only through the integer normaliser ``m``. Documents with
equal ``m`` form a *stratum*, and a term's postings in a stratum form one *run* per term frequency,
in descending order. All documents in a run have the same impact, so it is computed once. A term's
first run gives its maximum contribution in the stratum, and the sum over a query's terms is an
upper bound on every score there. Strata are searched in descending order of upper bound, stopping
once none can reach the top k.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftbook.llm.batches import (
    get_utf8_buffers,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    runs,
    split_words,
    to_list_array,
    to_string_array,
)

# Segment-local document ids are 16 bits.
MAX_DOCUMENTS = 1 << 16

# Query terms scored per batch, which limits how many postings are expanded at once.
_TERMS_PER_STEP = 512

_TERM_BYTE_MAP = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of ASCII-lowercased terms and each text's offset into it.

    Terms are delimited by non-alphanumeric ASCII characters. A null text has no terms.
    """
    data, offsets = get_utf8_buffers(texts.fill_null("").cast(pa.string()))
    return split_words(to_string_array(_TERM_BYTE_MAP[data], offsets))


class Bm25(NamedTuple):
    """BM25 in integer arithmetic, so that scores do not depend on summation order."""

    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequencies, scaled by 1,000."""
        return np.floor(
            1000 * np.log((2 * self.n_documents + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)

    def normalisers(self, lengths: np.ndarray) -> np.ndarray:
        """Return the normaliser ``m`` for each document length in terms (100 at average length)."""
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * self.n_documents) // self.n_terms
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Return each term frequency's score contribution, in millionths of the term's weight."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * m)


class Segment(NamedTuple):
    """An index segment, with documents sorted by stratum and one row of ``runs`` per ``term``."""

    doc_ids: np.ndarray
    normalisers: np.ndarray
    stratum_sizes: np.ndarray
    postings: pa.RecordBatch

    @staticmethod
    def of(doc_ids: np.ndarray, texts: pa.Array, scorer: Bm25) -> "Segment | None":
        """Build a segment from the documents, or return None if they contain no terms."""
        terms, offsets = split_terms(texts)
        if not len(terms):
            return None
        m = scorer.normalisers(np.diff(offsets))
        order = np.lexsort((doc_ids, m))
        normalisers, strata, sizes = np.unique(
            m[order], return_inverse=True, return_counts=True
        )

        encoded = terms.dictionary_encode()
        local_ids = np.repeat(np.argsort(order), np.diff(offsets))
        occurrences = (
            encoded.indices.to_numpy().astype(np.int64) * MAX_DOCUMENTS + local_ids
        )
        pairs, tf = np.unique(occurrences, return_counts=True)
        term, document = np.divmod(pairs, MAX_DOCUMENTS)
        stratum = strata[document]
        # Postings are already sorted by term and stratum, so only term frequency needs sorting.
        run_key = (np.cumsum(_is_run_start(term * MAX_DOCUMENTS + stratum)) << 32) - tf
        run_order = np.argsort(run_key, kind="stable")
        starts = np.flatnonzero(_is_run_start(run_key[run_order]))
        all_runs = pa.StructArray.from_arrays(
            [
                stratum[starts].astype(np.uint16),
                tf[run_order[starts]].astype(np.uint32),
                to_list_array(
                    document[run_order].astype(np.uint16),
                    np.append(starts, len(run_order)),
                ),
            ],
            ["stratum", "tf", "documents"],
        )
        runs_by_term = to_list_array(
            all_runs, lengths_to_offsets(np.bincount(term[starts]))
        )
        postings = pa.record_batch({"term": encoded.dictionary, "runs": runs_by_term})
        return Segment(doc_ids[order], normalisers, sizes, postings)

    def narrowed(self, vocabulary: pa.Array) -> "Segment":
        """Filter the postings to terms in ``vocabulary``, replacing each term with its index."""
        term_ids = pc.index_in(self.postings["term"], value_set=vocabulary)
        postings = self.postings.set_column(0, "term", term_ids).filter(
            term_ids.is_valid()
        )
        return self._replace(postings=postings)

    def document_frequencies(self) -> np.ndarray:
        """Return the number of documents containing each term."""
        runs_by_term = self.postings["runs"]
        _, run_offsets = flatten_list_array(runs_by_term.flatten().field("documents"))
        return np.diff(
            run_offsets[lengths_to_offsets(runs_by_term.value_lengths().to_numpy())]
        )


class EncodedQueries(NamedTuple):
    """Each query's distinct terms as vocabulary indices, with weights scaled by term count."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class TopKCollector:
    """Tracks each query's top ``k`` documents and minimum competitive score."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query = self.doc_id = self.score = np.empty(0, np.int64)
        self.floor = np.ones(n_queries, np.int64)

    def offer(self, query: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        """Merge scored documents into the top ``k``, breaking ties by smallest id."""
        is_competitive = score >= self.floor[query]
        query, doc_id, score = (
            np.concatenate((old, new[is_competitive]))
            for old, new in (
                (self.query, query),
                (self.doc_id, doc_id),
                (self.score, score),
            )
        )
        order = np.lexsort((doc_id, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_k = order[rank < self.k]
        kth = order[rank == self.k - 1]
        self.query, self.doc_id, self.score = query[top_k], doc_id[top_k], score[top_k]
        self.floor[query[kth]] = score[kth]


class SegmentSearcher:
    """Runs a set of queries over segments, using earlier results to prune later segments."""

    def __init__(self, queries: EncodedQueries, scorer: Bm25, k: int):
        self._queries, self._scoring = queries, scorer
        batches = runs(queries.offsets[:-1] // _TERMS_PER_STEP)
        self._steps = [
            (start, end, TopKCollector(end - start, k)) for start, end in batches
        ]
        self.strata_visited = 0

    def visit(self, segment: Segment) -> None:
        """Search a segment that has been filtered to the query vocabulary with ``narrowed``."""
        offsets, terms, weights = self._queries
        impacts = _Impacts(segment, self._scoring)
        rows = pc.index_in(pa.array(terms), value_set=segment.postings["term"])
        rows = rows.fill_null(-1).to_numpy().astype(np.int64)
        for start, end, collector in self._steps:
            matched = offsets[start] + np.flatnonzero(
                rows[offsets[start] : offsets[end]] >= 0
            )
            batch_offsets = np.searchsorted(matched, offsets[start : end + 1])
            self._visit_strata(
                impacts,
                EncodedQueries(batch_offsets, rows[matched], weights[matched]),
                collector,
            )

    def leaders(self) -> pa.RecordBatch:
        """Return the ``query``, ``doc_id`` and ``score`` of the top hits across all segments."""
        parts = [
            (start + collector.query, collector.doc_id, collector.score)
            for start, _, collector in self._steps
        ]
        return pa.record_batch(
            [*map(np.concatenate, zip(*parts))], ["query", "doc_id", "score"]
        )

    def _visit_strata(
        self, impacts: "_Impacts", queries: EncodedQueries, collector: TopKCollector
    ) -> None:
        """Score strata for all queries at once, doubling the number of strata in each round."""
        upper_bounds = impacts.bounds(queries)
        visit_order = np.argsort(-upper_bounds, axis=1)
        for round_index in range(upper_bounds.shape[1].bit_length()):
            strata = visit_order[:, 2**round_index - 1 : 2 ** (round_index + 1) - 1]
            is_competitive = (
                np.take_along_axis(upper_bounds, strata, axis=1)
                >= collector.floor[:, None]
            )
            if not is_competitive.any():
                return
            self.strata_visited += np.count_nonzero(is_competitive)
            collector.offer(
                *impacts.scores(
                    queries, np.nonzero(is_competitive)[0], strata[is_competitive]
                )
            )


class _Impacts:
    """A segment's runs and their impacts. A *cell* holds the runs of one (term, stratum) pair."""

    def __init__(self, segment: Segment, scorer: Bm25):
        self._segment = segment
        self._strata = len(segment.normalisers)
        runs_by_term = segment.postings["runs"]
        stratum, tf, documents = runs_by_term.flatten().flatten()
        stratum = stratum.to_numpy().astype(np.int64)
        tf = tf.to_numpy().astype(np.int64)
        self._documents, self._run_offsets = flatten_list_array(documents)
        self._impacts = scorer.impacts(tf, segment.normalisers[stratum])
        term = offsets_to_parent_indices(
            lengths_to_offsets(runs_by_term.value_lengths().to_numpy())
        )
        self._cells = term * self._strata + stratum
        self._first_runs = np.flatnonzero(_is_run_start(self._cells))
        self._cells_of_terms = np.searchsorted(
            term[self._first_runs], np.arange(len(runs_by_term) + 1)
        )

    def bounds(self, queries: EncodedQueries) -> np.ndarray:
        """Return an upper bound on document scores for each query and stratum."""
        counts = np.diff(self._cells_of_terms)[queries.terms]
        first_runs = self._first_runs[
            ranges(self._cells_of_terms[queries.terms], counts)
        ]
        indices = (
            np.repeat(offsets_to_parent_indices(queries.offsets), counts),
            self._cells[first_runs] % self._strata,
        )
        upper_bounds = np.zeros((len(queries.offsets) - 1, self._strata), np.int64)
        np.add.at(
            upper_bounds,
            indices,
            np.repeat(queries.weights, counts) * self._impacts[first_runs],
        )
        return upper_bounds

    def scores(
        self, queries: EncodedQueries, query: np.ndarray, stratum: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, id and score of every document in the given (query, stratum) pairs."""
        sizes = self._segment.stratum_sizes[stratum]
        stratum_starts = lengths_to_offsets(self._segment.stratum_sizes)[stratum]
        output_offsets = lengths_to_offsets(sizes)

        term_counts = np.diff(queries.offsets)[query]
        term = ranges(queries.offsets[query], term_counts)
        pair = np.repeat(np.arange(len(query)), term_counts)
        cell = queries.terms[term] * self._strata + stratum[pair]
        first_run, end_run = np.searchsorted(self._cells, (cell, cell + 1))

        run = ranges(first_run, end_run - first_run)
        contributions = (
            np.repeat(queries.weights[term], end_run - first_run) * self._impacts[run]
        )
        shifts = np.repeat(
            (output_offsets[:-1] - stratum_starts)[pair], end_run - first_run
        )
        lengths = self._run_offsets[run + 1] - self._run_offsets[run]
        documents = self._documents[ranges(self._run_offsets[run], lengths)]

        scores = np.zeros(output_offsets[-1], np.int64)
        np.add.at(
            scores,
            documents + np.repeat(shifts, lengths),
            np.repeat(contributions, lengths),
        )
        return (
            np.repeat(query, sizes),
            self._segment.doc_ids[ranges(stratum_starts, sizes)],
            scores,
        )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0
