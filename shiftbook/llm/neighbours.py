"""Nearest-neighbour search by inner product, using an IVF index and an adaptive dimension scan.

Neither the vectors nor the queries are broadcast. Each inverted list is stored in pages, and
consecutive pages form a shard (the ``shelf`` column). A query is shuffled once to each shard that
holds any of its lists, so shards are as large as possible: one per shuffle partition, capped to fit
in task memory. Each task rotates one shard into column blocks and scans it for a bounded batch of
queries. A skewed list, even one with a third of all vectors, simply spans more shards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from shiftbook.functions.values import literal_array
from shiftbook.llm.batches import (
    Batches,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_list_array,
)
from shiftbook.llm.dimension_scan import (
    NO_MATCHES,
    Matches,
    Vectors,
    merge_top_k,
    to_column_blocks,
    l2_normalise,
    scan_top_k,
)
from shiftbook.operators.frames import shuffle_partitions
from shiftbook.sources.scratch import materialize

_PAGES_SCHEMA = (
    "shelf long, list int, ids array<long>, value_type string, original binary"
)
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_PER_SHARD = 1 << 23
_ROWS_PER_STEP = 1024
_KMEANS_ITERATIONS = 10
_TRAINING_VECTORS_PER_LIST = 8


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata shared by all tasks. Its size does not grow with the number of vectors."""

    centroids: np.ndarray
    rotation: np.ndarray
    block_width: int

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> Vectors:
        """Convert rows of ``vec_id`` and ``embedding`` to the scan's column-block layout."""
        original = _to_matrix(rows["embedding"], len(self.rotation))
        blocks = to_column_blocks(original, self.rotation, self.block_width)
        return Vectors(rows["vec_id"].to_numpy(), original, blocks)

    def closeness(self, embeddings: pa.Array) -> np.ndarray:
        """Return the inner product of each vector with each list centroid."""
        return _to_matrix(embeddings, len(self.rotation)) @ self.centroids.T


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index that stores each valid vector once, in the pages of its inverted list."""

    layout: IndexLayout
    list_sizes: np.ndarray
    shelf_vectors: int
    pages: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        probes: int | None = None,
        margin: float = 3.0,
        batch_queries: int = 8192,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours, excluding itself.

        The columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Scores are exact, and ties
        go to the smaller id. A query probes its ``probes`` nearest lists (estimated by
        ``probes_for`` by default), and more if they hold too few vectors. The nearest list is
        scanned first, and its k-th best score is the pruning threshold for the others.
        """
        queries = filter_valid_vectors(queries)
        probes = probes or self.probes_for(queries, k)
        route = partial(
            _select_probe_lists, self.layout, self.list_sizes, probes, k + 1
        )
        routed = materialize(
            _with_derived_column(queries, route, "lists", "array<int>")
        )
        scan = partial(
            self._read_lists, k=k, margin=margin, batch_queries=batch_queries
        )

        first_probe = routed.withColumns(
            {"lists": F.slice("lists", 1, 1), "floor": lit(-math.inf)}
        )
        first_matches = materialize(_rank_top_k(scan(first_probe), k))
        thresholds = (
            first_matches.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        remaining = routed.join(thresholds, "vec_id", "left").fillna(-math.inf, "floor")
        remaining = remaining.withColumn(
            "lists", F.slice("lists", 2, len(self.list_sizes))
        )
        return _rank_top_k(scan(remaining).unionByName(first_matches.drop("rank")), k)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 256
    ) -> int:
        """Estimate how many lists to probe to reach the target ``recall`` on sampled queries.

        The ground truth comes from an exact search of the sample against all vectors.
        """
        layout = self.layout
        sample = _sample_vectors(filter_valid_vectors(queries), sample_size)
        if not len(sample):
            return 1
        query_vectors = layout.vectors(sample)
        thresholds = np.full(len(sample), -math.inf)

        def search_exhaustively(batches: Batches) -> Batches:
            for pages in batches:
                for list_id, page in _deserialise_pages(pages, layout):
                    matches = _to_batch(
                        scan_top_k(page, query_vectors, thresholds, k, math.inf),
                        query_vectors,
                    )
                    yield matches.append_column(
                        "list", pa.repeat(list_id, len(matches))
                    )

        matches = self.pages.mapInArrow(
            search_exhaustively, f"{_MATCHES_SCHEMA}, list long"
        )
        ground_truth = _rank_top_k(matches, k, "list").collect()
        list_scores = dict(
            zip(sample["vec_id"].to_pylist(), layout.closeness(sample["embedding"]))
        )
        list_ranks = [
            (list_scores[m.query_id] >= list_scores[m.query_id][m.list]).sum()
            for m in ground_truth
        ]
        return int(np.quantile(list_ranks or [1], recall, method="higher"))

    def _read_lists(
        self, routed: DataFrame, k: int, margin: float, batch_queries: int
    ) -> DataFrame:
        layout, keys = self.layout, ("shelf", "batch")
        shard_queries = self._visits(routed)
        n_batches = ceil(F.count("*") / batch_queries).alias("batches")
        batch_counts = materialize(shard_queries.groupBy("shelf").agg(n_batches))
        all_batch_ids = explode(sequence(lit(0), col("batches") - 1))
        query_batch_id = pmod(xxhash64("vec_id"), "batches")
        grouped_pages, grouped_queries = (
            df.join(batch_counts.alias("loads"), "shelf")
            .select(
                *(col(name).alias(name) for name in df.columns), batch_id.alias("batch")
            )
            .repartition(shuffle_partitions(df), *keys)
            .groupBy(*keys)
            for df, batch_id in (
                (self.pages, all_batch_ids),
                (shard_queries, query_batch_id),
            )
        )
        return grouped_pages.cogroup(grouped_queries).applyInArrow(
            lambda shard, batch: _scan_shard(shard, batch, layout, k, margin),
            _MATCHES_SCHEMA,
        )

    def _visits(self, routed: DataFrame) -> DataFrame:
        """Explode each query into one row per probed shard, with its ``lists`` in that shard."""
        offsets = lengths_to_offsets(self.list_sizes)
        first, last = (
            _per_list_lookup(pos // self.shelf_vectors)
            for pos in (offsets[:-1], offsets[1:] - 1)
        )
        shards = flatten(
            transform("lists", lambda list_id: sequence(first[list_id], last[list_id]))
        )
        shard_lists = F.filter(
            "lists", lambda list_id: col("shelf").between(first[list_id], last[list_id])
        )
        shard_queries = routed.withColumn("shelf", explode(array_distinct(shards)))
        return shard_queries.withColumn("lists", shard_lists)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def build_index(
    vectors: DataFrame,
    *,
    lists: int | None = None,
    training_vectors: int = 32_768,
    page_vectors: int = 2048,
    block_width: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows, fitting the centroids on a sample of ``training_vectors`` rows.

    ``lists`` defaults to a quarter of the square root of the row count. Shorter vectors are
    zero-padded to the longest. A duplicate id appears once in a query's results. Empty input gives
    an index that returns no matches, and other columns are ignored.
    """
    vectors = filter_valid_vectors(vectors)
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimensions = dimensions or 1
    sample = _to_matrix(
        _sample_vectors(vectors, training_vectors, count)["embedding"], dimensions
    )
    lists = min(
        lists or math.isqrt(count) // 4, len(sample) // _TRAINING_VECTORS_PER_LIST
    )
    padded_dims = -(-dimensions // block_width) * block_width
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dims, padded_dims))
    )[0]
    layout = IndexLayout(
        _fit_centroids(l2_normalise(sample), lists), rotation[:dimensions], block_width
    )

    def assign_nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(layout.closeness(embeddings).argmax(axis=1), pa.int32())

    assigned = _with_derived_column(vectors, assign_nearest_list, "list", "int")
    sizes = _count_vectors_per_list(assigned, len(layout.centroids))
    target_shard_size = min(
        count // shuffle_partitions(vectors), _VALUES_PER_SHARD // dimensions
    )
    shard_size = (target_shard_size // page_vectors + 1) * page_vectors
    list_id = col("list")
    # Lists are laid out contiguously, and each vector is hashed to a position within its list.
    list_size = _per_list_lookup(np.maximum(sizes, 1))[list_id]
    position = _per_list_lookup(lengths_to_offsets(sizes))[list_id] + pmod(
        xxhash64("vec_id"), list_size
    )
    pages = (
        assigned.withColumn("page", floor(position / page_vectors))
        .withColumn("shelf", floor(position / shard_size))
        .groupBy("list", "page")
        .applyInArrow(lambda rows: _to_page(rows, layout), _PAGES_SCHEMA)
    )
    return VectorIndex(layout, sizes, shard_size, materialize(pages))


def _sample_vectors(
    vectors: DataFrame, size: int, count: int | None = None
) -> pa.Table:
    id_hash = xxhash64(lit("sample"), "vec_id")
    stride = max(1, (vectors.count() if count is None else count) // size)
    return (
        vectors.filter(pmod(id_hash, lit(stride)) == 0)
        .orderBy(id_hash)
        .limit(size)
        .toArrow()
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, offsets = flatten_list_array(embeddings)
    rows = offsets_to_parent_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(embeddings), dimensions))
    in_bounds = columns < dimensions
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _fit_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Fit the list centroids with spherical k-means."""
    if lists < 2:
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:lists]
    chunks = np.array_split(sample, len(sample) // _ROWS_PER_STEP + 1)
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids.copy()
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = l2_normalise(sums)
    return centroids


def _with_derived_column(
    vectors: DataFrame,
    compute: Callable[[pa.Array], pa.Array],
    name: str,
    data_type: str,
) -> DataFrame:
    """Add a column computed from the embeddings in chunks of bounded size."""

    def add_column(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                chunk = batch.slice(start, _ROWS_PER_STEP)
                yield chunk.append_column(name, compute(chunk["embedding"]))

    return vectors.mapInArrow(
        add_column, vectors.withColumn(name, lit(None).cast(data_type)).schema
    )


def _select_probe_lists(
    layout: IndexLayout,
    sizes: np.ndarray,
    probes: int,
    least_vectors: int,
    embeddings: pa.Array,
) -> pa.Array:
    order = np.argsort(-layout.closeness(embeddings), axis=1, kind="stable").astype(
        np.int32
    )
    vectors_before = sizes[order].cumsum(axis=1) - sizes[order]
    is_probed = (
        (np.arange(len(sizes)) < probes) | (vectors_before < least_vectors)
    ) & (sizes[order] > 0)
    return to_list_array(order[is_probed], lengths_to_offsets(is_probed.sum(axis=1)))


def _count_vectors_per_list(df: DataFrame, lists: int) -> np.ndarray:
    counts = dict(df.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(lists)])


def _per_list_lookup(values: np.ndarray) -> Column:
    return literal_array(values.tolist(), "bigint")


def _to_page(rows: pa.Table, layout: IndexLayout) -> pa.Table:
    original = _to_matrix(rows["embedding"], len(layout.rotation))
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort((original @ layout.rotation[:, 0], ids))
    unique_rows = order[np.unique(ids[order], return_index=True)[1]]
    # Single-precision input can be stored as float32 without loss.
    value_type = "<f4" if rows["embedding"].type.value_type == pa.float32() else "<f8"
    return pa.table(
        {
            "shelf": rows["shelf"][:1],
            "list": rows["list"][:1],
            "ids": [ids[unique_rows]],
            "value_type": [value_type],
            "original": [original[unique_rows].astype(value_type).tobytes()],
        }
    )


def _deserialise_pages(
    pages: pa.Table | pa.RecordBatch, layout: IndexLayout
) -> Iterator[tuple[int, Vectors]]:
    """Yield each page's list id and vectors. Rotating on read halves storage and shuffle size."""
    for row in range(len(pages)):
        ids = pages["ids"][row].values.to_numpy()
        values = np.frombuffer(
            pages["original"][row].as_buffer(), pages["value_type"][row].as_py()
        )
        original = values.astype(float).reshape(len(ids), -1)
        page = Vectors(
            ids,
            original,
            to_column_blocks(original, layout.rotation, layout.block_width),
        )
        yield pages["list"][row].as_py(), page


def _scan_shard(
    shard: pa.Table, queries: pa.Table, layout: IndexLayout, k: int, margin: float
) -> pa.Table:
    """Return each query's top ``k`` matches from its probed lists in one shard.

    The matches from each page raise the pruning thresholds for the next.
    """
    pages = list(_deserialise_pages(shard, layout))
    results = []
    for batch in queries.combine_chunks().to_batches(_ROWS_PER_STEP):
        query_vectors = layout.vectors(batch)
        top_k = NO_MATCHES
        thresholds = batch["floor"].to_numpy().copy()
        lists, offsets = flatten_list_array(batch["lists"])
        query_indices = offsets_to_parent_indices(offsets)
        for list_id, page in pages:
            if len(rows := query_indices[lists == list_id]):
                matches = scan_top_k(
                    page, query_vectors.take(rows), thresholds[rows], k, margin
                )
                top_k = merge_top_k(
                    top_k, matches._replace(query=rows[matches.query]), k, thresholds
                )
        results.append(_to_batch(top_k, query_vectors))
    return pa.Table.from_batches(results)


def _to_batch(matches: Matches, queries: Vectors) -> pa.RecordBatch:
    query, vec_id, score = matches
    return pa.record_batch(
        {"query_id": queries.ids[query], "vec_id": vec_id, "score": score}
    )


def _rank_top_k(matches: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(
            F.max("score").alias("score"),
            *(F.min(name).alias(name) for name in extra_cols),
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score", *extra_cols)
        .filter(col("rank") <= k)
    )
