"""End-to-end pipeline tests on a corpus that exercises every stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shiftbook.llm import queries
from shiftbook.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, text, with_conflicting_columns
from tests.support import frame, collect_sorted_rows, get_sample_data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus(spark, texts: dict):
    rows = [
        (i, content, None, "ab"[(i or 0) % 2], len(content or ""))
        for i, content in texts.items()
    ]
    return frame(spark, rows, SCHEMA)


def test_each_stage_applies_its_transformation(spark):
    # The password is a dummy value for this test.
    text_with_secret = f"{text(1000, 80)} password=93fa07c2be5d1846a0"
    texts = {i: f"{text(i, 80)}\nAll rights reserved" for i in range(70)}
    texts |= {100: text(4, 78), 101: "too short", 102: text_with_secret, 103: None}
    docs, outputs = make_corpus(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_corpus(spark, {}).dtypes
        docs = materialize(stage(spark, docs, "unused"))
        outputs[name] = docs.collect()

    cleaned = {row.doc_id: row.text for row in outputs["quality_rules"]}
    assert cleaned == {
        **{i: text(i, 80) for i in range(70)},
        100: texts[100],
        102: text_with_secret,
    }
    assert sorted(row.doc_id for row in outputs["near_dedup"]) == [*range(70), 102]
    redacted = [
        row.text for row in outputs["secret_scan"] if row.text != cleaned[row.doc_id]
    ]
    assert redacted == [f"{text(1000, 80)} password=[REDACTED]"]
    assert all(row.n_chars == len(row.text) for row in outputs["source_mix"])
    assert Counter(row.source for row in outputs["source_mix"]) == {"a": 51, "b": 20}
    packed_doc_counts = Counter(
        chunk.doc_id for chunk in outputs["packing"] if chunk.start == 0
    )
    assert packed_doc_counts == Counter(row.doc_id for row in outputs["source_mix"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, name, stage):
    docs = make_corpus(
        spark,
        {**dict(enumerate(EDGE_CASE_TEXTS)), 20: text(1, 20_000), None: text(2, 60)},
    )
    null_metadata_docs = docs.withColumns({"source": lit(None), "n_chars": lit(None)})
    docs = with_conflicting_columns(docs.union(null_metadata_docs))
    result = stage(spark, docs.union(docs), "unused")
    assert result.dtypes == docs.dtypes
    assert {value for row in result.collect() for value in row[5:]} == {"mine"}


def test_packing_handles_edge_case_rows(spark):
    docs = make_corpus(
        spark,
        {**dict(enumerate(EDGE_CASE_TEXTS)), 20: text(1, 20_000), None: text(2, 60)},
    )
    _, pack = corpus_pipeline.STAGES[-1]
    chunks = pack(spark, with_conflicting_columns(docs.union(docs)), "unused").collect()
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == {
        row.doc_id: 2 for row in docs.collect()
    }
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


@pytest.mark.parametrize("run", [corpus_pipeline.run, queries.harmonic_packing])
def test_full_table_is_packed_into_contiguous_sequences(spark, run):
    chunks = run(spark, get_sample_data_dir("sf0.001"))
    sequence_lengths, total_tokens = Counter(), 0
    for sequence_id, offset, length, start, doc_tokens in collect_sorted_rows(
        chunks.select("sequence_id", "offset", "length", "start", "doc_tokens")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length
        total_tokens += doc_tokens * (start == 0)
    assert sequence_lengths.total() == total_tokens > 0


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_corpus(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
