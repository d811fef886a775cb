"""Test ranked search against brute-force BM25 scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftbook.llm import queries
from shiftbook.llm.lexical_search import LexicalIndex, build_lexical_index
from shiftbook.llm.strata import Bm25, EncodedQueries, SegmentSearcher, Segment
from shiftbook.statements import statement
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns
from tests.support import (
    frame,
    on_every_action,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    settings,
)

ITEMS_SCHEMA = "item_id long, text string"


def terms(content):
    lowered = (content or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_bm25(docs, items, k=20, k1=12, b=25):
    term_counts = [
        (doc_id, Counter(terms(content))) for doc_id, content in docs if terms(content)
    ]
    n_docs = len(term_counts)
    n_terms = sum(tf.total() for _, tf in term_counts)
    doc_freq = Counter(term for _, tf in term_counts for term in tf)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freq.items()
    }
    length_norms = [
        100 - b + b * tf.total() * n_docs // n_terms for _, tf in term_counts
    ]
    results = []
    for item_id, content in items:
        query_terms, scored = Counter(terms(content)), []
        for (doc_id, tf), norm in zip(term_counts, length_norms, strict=True):
            term_scores = (
                query_tf
                * idf[term]
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
                for term, query_tf in query_terms.items()
                if term in tf
            )
            scored.append((-sum(term_scores), doc_id))
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_k
            if neg_score < 0
        ]
    return sorted(results, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))


def test_search_matches_brute_force_bm25(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs, items = (
        collect_sorted_rows(
            pq.read_table(f"{data_dir}/{name}.parquet", columns=[key, "text"])
        )
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    actual = queries.ranked_search(spark, data_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(actual) == brute_force_bm25(docs, items)


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement("ranked_search")).to_arrow_table()
    actual = queries.ranked_search(spark, data_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "k, k1, b, block_bytes", [(3, 12, 25, 1 << 20), (50, 20, 100, 700)]
)
def test_handles_edge_cases_ties_and_duplicates_across_block_sizes(
    spark, tmp_path, k, k1, b, block_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["One-two, ONE_2"] * 30,
        text(1, 300_000),
        "one " * 70_000,
        "x" * 10**6,
    ]
    docs = [
        *enumerate(texts, -5),
        (3, texts[8]),
        *((100 + n, text(n, n)) for n in range(60)),
    ]
    query_texts = [
        *EDGE_CASE_TEXTS,
        "one two two",
        "?!",
        "unheard",
        text(1, 3000),
        text(7, 5),
        "x" * 10**5,
    ]
    items = [*enumerate(query_texts), (3, "one"), (None, "École")]
    docs_df = frame(
        spark, [*docs, (None, "one")], "doc_id long, text string"
    ).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        build_lexical_index(
            with_conflicting_columns(docs_df), str(tmp_path), k1, b, segment_bytes=2000
        )
    index = LexicalIndex.open(spark, str(tmp_path))
    assert index.segments.count() > 3
    actual = index.search(
        with_conflicting_columns(frame(spark, items, ITEMS_SCHEMA)), k, block_bytes
    )
    assert collect_sorted_rows(actual) == brute_force_bm25(docs, items, k, k1, b)


@pytest.mark.parametrize(
    "texts, asked", [([], ["one"]), ([None, "?"], ["one"]), (["one"], [])]
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(
    spark, tmp_path, texts, asked
):
    index = build_lexical_index(documents(spark, texts), str(tmp_path))
    actual = index.search(frame(spark, enumerate(asked), ITEMS_SCHEMA))
    assert (actual.columns, actual.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_oversized_stratum_is_split_without_shuffle(spark, tmp_path):
    text_expr = "if(id % 2 = 0, 'all even', 'all odd') AS text"
    docs = spark.range(70_000, numPartitions=1).selectExpr("-id AS doc_id", text_expr)
    plans = []
    with on_every_action(spark, lambda df: plans.append(get_physical_plan(df))):
        index = build_lexical_index(docs, str(tmp_path))
    assert "Exchange" not in plans[-1] and index.segments.count() == 2
    actual = index.search(frame(spark, [(1, "all"), (2, "odd")], ITEMS_SCHEMA), k=2)
    assert collect_sorted_rows(actual.drop("score")) == [
        (2, 1, -69_999),
        (2, 2, -69_997),
    ]


def test_postings_are_frequency_ordered_and_score_bounds_prune_most_strata():
    rng = random.Random(0)
    texts = [
        "common " * rng.randint(1, 3) + "filler " * rng.randrange(300)
        for _ in range(500)
    ]
    texts += ["common rare"] * 3
    bm25 = Bm25(len(texts), sum(len(terms(content)) for content in texts), 12, 25)
    segment = Segment.of(np.arange(len(texts)), pa.array(texts), bm25)
    runs = [(run["stratum"], -run["tf"]) for run in segment.postings["runs"][0].as_py()]
    assert runs == sorted({*runs}) and len(segment.normalisers) > 40

    segment = segment.narrowed(pa.array(["common", "rare"]))
    weights = bm25.weights(segment.document_frequencies()) + 1
    searcher = SegmentSearcher(
        EncodedQueries(np.array([0, 2]), np.array([0, 1], np.int32), weights), bm25, k=3
    )
    searcher.visit(segment)
    assert searcher.leaders()["doc_id"].to_pylist() == [500, 501, 502]
    assert searcher.strata_visited == 1
