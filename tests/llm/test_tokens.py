"""Tests for encoding, the token store and packing, checked against whole-text tokenization."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, pre_tokenizers

from shiftbook.llm import queries
from shiftbook.llm.packing import HarmonicPacker, Piece, pack_documents, explode_pieces
from shiftbook.llm.token_store import TokenStore, write_token_store
from shiftbook.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    text,
    with_conflicting_columns,
)
from tests.support import (
    frame,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_data_dir,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def ids_of(model: Tokenizer, content: str | None, end_id: int) -> list[int]:
    return [*model.encode(content or "", add_special_tokens=False).ids, end_id]


def assert_encodes_like_whole_texts(model: Tokenizer, texts: list[str | None]) -> None:
    encoder = Encoder(model.to_str(), end_id=2)
    for start in range(0, len(texts), 1000):
        ids, offsets = encoder.encode(pa.array(texts).slice(start, 1000))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            ids_of(model, content, 2) for content in texts[start : start + 1000]
        ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@pytest.mark.parametrize("memory", [0, 1 << 30])
def test_splitting_and_caching_preserve_token_ids(monkeypatch, name, memory):
    monkeypatch.setattr("shiftbook.llm.tokenizer._REMEMBERED_BYTES", memory)
    alphabet = [*"ab  .,\n\n\t\r'sé×1Σİ中😀́ \u0085　क़\x1c", "<|endoftext|>"]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(4000)
    ]
    assert_encodes_like_whole_texts(
        tokenizer(name), [*EDGE_CASE_TEXTS, text(1, 3000), *random_texts]
    )


def test_prefix_space_tokenizer_encodes_texts_without_splitting():
    model = Tokenizer.from_str(tokenizer(BYTES).to_str())
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encodes_like_whole_texts(model, ["one, two.\nthree", "four"])


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        text(0, 400_000),
        *(text(seed, 40) for seed in range(400)),
    ]
    rows = [
        (2**62 + 7 - 3 * index, content, None)
        for index, content in enumerate(texts[:20])
    ]
    rows += [(100 - index, content, None) for index, content in enumerate(texts[20:])]
    rows += [rows[-1], (None, "no id", None)]
    docs_df = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )
    store_dir = tmp_path_factory.mktemp("stores") / "token store"
    return rows, write_token_store(
        docs_df, str(store_dir), resolve_tokenizer_path(BYTES), 2, docs_per_shard=40
    )


def test_store_returns_all_documents_in_order(stored):
    rows, store = stored
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded_docs = [ids_of(tokenizer(BYTES), content, 2) for _, content, _ in rows]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (start, row[0], len(ids), ids)
        for start, row, ids in zip(starts, rows, encoded_docs)
    ]
    assert (
        collect_sorted_rows(store.read().select("start", "doc_id", "n_tokens", "ids"))
        == expected
    )


def test_document_decompresses_from_its_byte_range_and_dictionary(stored):
    rows, store = stored
    expected = ids_of(tokenizer(BYTES), next(row[1] for row in rows if row[0] == 5), 2)
    entry = store.index().filter("doc_id = 5").first()
    shard_bytes = Path(store.folder, "shards", entry.file).read_bytes()
    compressed = shard_bytes[entry.byte_offset : entry.byte_offset + entry.byte_length]
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    raw_bytes = decompressor.decompress(compressed)
    assert np.frombuffer(raw_bytes, "<u2").tolist() == expected == store.ids_of(5)
    assert len(compressed) < 0.85 * len(zstandard.compress(raw_bytes))
    with pytest.raises(KeyError):
        store.ids_of(12345)


@pytest.mark.parametrize("count, length", [(300, 1500), (2, 100_000)])
def test_dictionary_improves_compression_of_long_texts(spark, tmp_path, count, length):
    texts = [text(seed, length) for seed in range(count)]
    store = write_token_store(
        documents(spark, texts), str(tmp_path), resolve_tokenizer_path(BYTES), 2
    )
    raw_bytes = np.array(ids_of(tokenizer(BYTES), texts[1], 2), "<u2").tobytes()
    assert store.index().filter("doc_id = 1").first().byte_length < len(
        zstandard.compress(raw_bytes)
    )


def test_duplicate_doc_ids_are_stored_in_deterministic_order(spark, tmp_path):
    rows = [(7, text(seed, 5 + seed), None) for seed in range(4)]
    results = []
    for name, input_rows in (("forwards", rows), ("backwards", rows[::-1])):
        docs_df = frame(spark, input_rows, DOCUMENTS_SCHEMA)
        store_dir = str(tmp_path / name)
        store = write_token_store(docs_df, store_dir, resolve_tokenizer_path(BYTES), 2)
        results.append(collect_sorted_rows(store.read().select("start", "ids")))
    assert results[0] == results[1] and len(results[0]) == 4


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    docs_df = documents(spark, ["too few to train on"])
    tokenizer_path = resolve_tokenizer_path(BYTES)
    store = write_token_store(docs_df, str(tmp_path), tokenizer_path, end_id=70_000)
    assert store.ids_of(0) == ids_of(tokenizer(BYTES), "too few to train on", 70_000)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), tokenizer_path, end_id=2)
    (tmp_path / ".dictionary.zstd.crc").unlink()
    (tmp_path / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenStore(spark, str(tmp_path))


def test_empty_input_produces_empty_store_and_no_sequences(spark, tmp_path):
    docs_df = documents(spark, [])
    assert (
        write_token_store(docs_df, str(tmp_path), resolve_tokenizer_path(BYTES), 2)
        .read()
        .count()
        == 0
    )
    assert pack_documents(docs_df, resolve_tokenizer_path(WORDS), 1).count() == 0


def test_token_store_query_returns_checksum_per_document(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    ids_by_doc = {
        doc_id: np.array(ids_of(tokenizer(BYTES), content, 2), "<u4")
        for doc_id, content in rows
    }
    actual = collect_sorted_rows(
        queries.token_store(spark, data_dir).select("doc_id", "ids_crc32")
    )
    assert actual == [(doc_id, zlib.crc32(ids)) for doc_id, ids in ids_by_doc.items()]


def get_packed_lengths(
    lengths: list[int], **packer_kwargs
) -> list[tuple[int, list[int]]]:
    packer = HarmonicPacker(**packer_kwargs)
    pieces = (
        Piece(index, size, 0, np.zeros(size)) for index, size in enumerate(lengths)
    )
    sequences = [
        *(sequence for piece in pieces for sequence in packer.add(piece)),
        *packer.finish(),
    ]
    return [
        (size_class, [len(piece.ids) for piece in packed_pieces])
        for size_class, packed_pieces in sequences
    ]


def test_size_class_k_sequence_is_emitted_after_k_whole_documents():
    actual = get_packed_lengths(
        [50, 31, 70, 41, 40, 35, 5, 250], capacity=120, classes=5, slack=1
    )
    assert actual == [
        (1, [70]),
        (2, [50, 41]),
        (3, [31, 40, 35]),
        (1, [120]),
        (1, [120]),
        (5, [5, 10]),
    ]


@pytest.mark.parametrize("lengths", [[1025] * 500, [1] * 9000, list(range(1, 5000, 7))])
def test_padding_stays_within_slack(lengths):
    sequences = get_packed_lengths(lengths, capacity=2048, classes=12, slack=0.03)
    assert sum(sum(sizes) for _, sizes in sequences) == sum(lengths)
    assert all(0.965 * 2048 <= sum(sizes) <= 2048 for _, sizes in sequences[:-1])
    assert all(
        len(sizes) == size_class for size_class, sizes in sequences if size_class < 12
    )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        text(0, 60_000),
        *(text(seed, 7 * seed) for seed in range(120)),
    ]
    sequences_df = pack_documents(
        with_conflicting_columns(documents(spark, texts)),
        resolve_tokenizer_path(WORDS),
        1,
    )
    pieces = explode_pieces(sequences_df).collect()
    ids_by_doc = defaultdict(list)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        seq_lengths[piece.sequence_id] += piece.length
    assert ids_by_doc == {
        i: ids_of(tokenizer(WORDS), content, 1) for i, content in enumerate(texts)
    }
    assert max(seq_lengths.values()) <= 2048 and sum(
        seq_lengths.values()
    ) > 0.97 * 2048 * len(seq_lengths)


def test_packing_keeps_duplicates_and_ignores_row_order_within_partition(spark):
    rows = [(seed % 20 or None, text(seed % 20, 300), None) for seed in range(40)]

    def pack_rows(input_rows):
        return pack_documents(
            frame(spark, input_rows, DOCUMENTS_SCHEMA).coalesce(1),
            resolve_tokenizer_path(WORDS),
            1,
        )

    sequences = pack_rows(rows).collect()
    assert sequences == pack_rows(rows[::-1]).collect()
    total_tokens = sum(
        len(ids_of(tokenizer(WORDS), content, 1)) for _, content, _ in rows
    )
    assert sum(sequence.n_tokens for sequence in sequences) == total_tokens
    assert "Exchange" not in get_physical_plan(pack_rows(rows))
