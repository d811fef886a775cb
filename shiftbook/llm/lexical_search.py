"""Exact BM25 ranking over a length-stratified index.

Each task indexes its own partition into bounded-size segments, so indexing needs no shuffle and
large strata or very common terms are spread across all tasks. A search scans the index once and
keeps only the postings for the query terms. Only document frequencies and each task's top-k results
are shuffled.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_set,
    desc,
    floor,
    inline,
    lit,
    octet_length,
    row_number,
    uuid,
)

from shiftbook.llm.batches import (
    Batches,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from shiftbook.llm.strata import (
    MAX_DOCUMENTS,
    Bm25,
    EncodedQueries,
    SegmentSearcher,
    Segment,
    split_terms,
)
from shiftbook.llm.text import null_to_empty
from shiftbook.operators.frames import empty_dataframe, union_all
from shiftbook.operators.ordered import sum_before
from shiftbook.sources.locations import Location
from shiftbook.sources.scratch import materialize, materialize_and_measure

SEGMENT_BYTES = 16 << 20
QUERY_BLOCK_BYTES = 4 << 20

_SEGMENTS_SCHEMA = "doc_ids array<long>, normalisers array<long>, stratum_sizes array<long>, postings binary"
_BYTES_PER_ID = 64


def build_lexical_index(
    docs: DataFrame,
    index_dir: str,
    k1_tenths: int = 12,
    b_percent: int = 25,
    segment_bytes: int = SEGMENT_BYTES,
) -> "LexicalIndex":
    """Build an inverted index of ``text`` by integer ``doc_id`` in a new shared directory.

    Null or empty texts have no terms and are excluded from corpus statistics and search results.
    Rows with a null id are dropped. Duplicate rows are counted and returned as separate documents.
    Texts longer than ``segment_bytes`` are indexed in full. Other columns are ignored, and empty
    input produces an empty index.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")

    def count_docs_and_terms(batches: Batches) -> Batches:
        for batch in batches:
            lengths = np.diff(split_terms(batch["text"])[1])
            yield pa.record_batch(
                {"docs": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
            )

    totals = (
        map_text_batches(docs, count_docs_and_terms, "docs long, terms long")
        .groupBy()
        .sum()
        .first()
    )
    scoring = Bm25(totals[0] or 0, totals[1] or 0, k1_tenths, b_percent)

    def build_segments(batches: Batches) -> Batches:
        for batch in _rebatch_into_segments(batches, segment_bytes):
            if segment := Segment.of(
                batch["doc_id"].to_numpy(), batch["text"], scoring
            ):
                yield _serialise_segment(segment)

    map_text_batches(docs, build_segments, _SEGMENTS_SCHEMA).write.parquet(
        f"{index_dir}/segments", compression="none"
    )
    Location(spark, f"{index_dir}/scoring.json").create_text(
        json.dumps(scoring._asdict())
    )
    return LexicalIndex.open(spark, index_dir)


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted index with one row per segment, plus the corpus statistics."""

    segments: DataFrame
    scoring: Bm25

    @staticmethod
    def open(spark: SparkSession, index_dir: str) -> "LexicalIndex":
        """Load a completed index written by :func:`build_lexical_index`."""
        scoring = Bm25(
            **json.loads(Location(spark, f"{index_dir}/scoring.json").read_text())
        )
        return LexicalIndex(
            spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{index_dir}/segments"),
            scoring,
        )

    def search(
        self, queries: DataFrame, k: int = 20, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Return the top ``k`` hits per ``text`` as ``item_id``, ``rank``, ``doc_id``, ``score``.

        Only positive scores are returned, with ties broken by ascending id. Terms are weighted by
        their frequency in the query. Each row is a separate query, even with a null or duplicate
        ``item_id``. Queries with no terms return no results, and other columns are ignored. Queries
        are broadcast in blocks of about ``block_bytes`` and are never split across blocks. Each
        block requires one scan of the index.
        """
        queries = queries.select("item_id", null_to_empty("text").alias("text"))
        row_bytes = (octet_length("text") + _BYTES_PER_ID).cast("long")
        queries, total_bytes = materialize_and_measure(queries, F.sum(row_bytes))
        if (total_bytes or 0) <= block_bytes:
            return self._search_block(queries, k)
        with_offsets = materialize(queries.withColumns({"all": lit(0), "row": uuid()}))
        with_offsets = sum_before(with_offsets, ["all"], ["row"], row_bytes, "start")
        block_id = floor(col("start") / block_bytes)
        with_offsets, block_ids = materialize_and_measure(
            with_offsets, collect_set(block_id)
        )
        return union_all(
            self._search_block(with_offsets.filter(block_id == i), k) for i in block_ids
        )

    def _search_block(self, queries: DataFrame, k: int) -> DataFrame:
        spark = queries.sparkSession
        scoring = self.scoring
        block = queries.toArrow()
        terms, offsets = split_terms(block["text"].combine_chunks())
        if not len(terms):
            schema = (
                queries.select("item_id")
                .schema.add("rank", "integer")
                .add("doc_id", "long")
            )
            return empty_dataframe(spark, schema.add("score", "long"))
        encoded_terms = terms.dictionary_encode()
        segments, doc_freqs = self._narrowed(encoded_terms.dictionary)
        pair_keys = (
            offsets_to_parent_indices(offsets) * len(doc_freqs)
            + encoded_terms.indices.to_numpy()
        )
        pair_keys, term_freqs = np.unique(pair_keys, return_counts=True)
        query_ids, term_ids = np.divmod(pair_keys, len(doc_freqs))
        offsets = lengths_to_offsets(np.bincount(query_ids, minlength=len(block)))
        encoded_queries = EncodedQueries(
            offsets,
            term_ids.astype(np.int32),
            scoring.weights(doc_freqs)[term_ids] * term_freqs,
        )
        broadcast_queries = spark.sparkContext.broadcast(tuple(encoded_queries))

        def search_partition(batches: Batches) -> Batches:
            searcher = SegmentSearcher(
                EncodedQueries(*broadcast_queries.value), scoring, k
            )
            for segment in _deserialise_segments(batches):
                searcher.visit(segment)
            yield searcher.leaders()

        candidates = segments.mapInArrow(
            search_partition, "query long, doc_id long, score long"
        )
        item_lookup = pa.table(
            {"query": np.arange(len(block)), "item_id": block["item_id"]}
        )
        return (
            _rank_top_k(candidates, k)
            .join(broadcast(spark.createDataFrame(item_lookup)), "query")
            .select("item_id", "rank", "doc_id", "score")
        )

    def _narrowed(self, vocabulary: pa.Array) -> tuple[DataFrame, np.ndarray]:
        """Return the segments filtered to ``vocabulary`` and each term's document frequency."""
        broadcast_vocab = self.segments.sparkSession.sparkContext.broadcast(vocabulary)

        def filter_postings(batches: Batches) -> Batches:
            for segment in _deserialise_segments(batches):
                if len((segment := segment.narrowed(broadcast_vocab.value)).postings):
                    term_ids = segment.postings["term"].to_numpy().astype(np.int64)
                    yield _serialise_segment(
                        segment, term=term_ids, df=segment.document_frequencies()
                    )

        schema = f"{_SEGMENTS_SCHEMA}, term array<long>, df array<long>"
        segments = materialize(self.segments.mapInArrow(filter_postings, schema))
        counts = (
            segments.select(inline(arrays_zip("term", "df"))).groupBy("term").sum("df")
        )
        term_ids, totals = (column.to_numpy() for column in counts.toArrow().columns)
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        doc_freqs[term_ids] = totals
        return segments.drop("term", "df"), doc_freqs


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _rebatch_into_segments(batches: Batches, segment_bytes: int) -> Batches:
    """Rebatch the input to about ``segment_bytes`` and at most ``MAX_DOCUMENTS`` rows per batch."""
    buffer, num_bytes, num_rows = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), MAX_DOCUMENTS):
            chunk = batch.slice(start, MAX_DOCUMENTS)
            if num_bytes >= segment_bytes or num_rows + len(chunk) > MAX_DOCUMENTS:
                yield pa.concat_batches(buffer)
                buffer, num_bytes, num_rows = [], 0, 0
            buffer.append(chunk)
            num_bytes = num_bytes + chunk.nbytes
            num_rows = num_rows + len(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def _serialise_segment(segment: Segment, **extra_columns: np.ndarray) -> pa.RecordBatch:
    """Serialise a segment to one row, storing its postings as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, segment.postings.schema, options=options) as writer:
        writer.write_batch(segment.postings)
    values = {
        **segment._asdict(),
        "postings": sink.getvalue().to_pybytes(),
        **extra_columns,
    }
    return pa.record_batch({name: [value] for name, value in values.items()})


def _deserialise_segments(batches: Batches) -> Iterator[Segment]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for *list_fields, postings in zip(*batch.columns, strict=True):
            reader = pa.ipc.open_stream(postings.as_py(), options=options)
            yield Segment(
                *(field.values.to_numpy() for field in list_fields),
                reader.read_next_batch(),
            )
