"""Compare token counts with the tokenizer libraries run on whole texts. All texts are synthetic."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiftbook.llm import queries
from shiftbook.llm.pretokens import PreTokenizer
from shiftbook.llm.token_counts import (
    LengthTable,
    TwoTierCounter,
    WordCounter,
    count_tokens,
    encoded_lengths,
    find_frequent_pretokens,
)
from shiftbook.llm.tokenizer import resolve_tokenizer_path
from shiftbook.llm.word_pieces import drops_whitespace, uses_space_prefix, word_lengths
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns
from tests.support import (
    frame,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_data_dir,
)

EDGE_CASE_FRAGMENTS = [
    *"    \n\n\t\r'''astmdZ019.,!-<|>",
    *"\x00\x0b\x1c\x85\xa0 ᠎  ​　﻿́ßé²٣中😀𝒜\U00031350",
    *["ll", "re", "ve", " the", "<|endoftext|>", "<|endoftext"],
]


def make_reference_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda content: len(processor.encode(content or ""))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda content: len(
        tokenizer.encode(content or "", add_special_tokens=False)
    )


def make_two_tier_counter(frequent_pretokens, cache_entries):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    table = LengthTable.of(
        pa.array(frequent_pretokens, pa.string()),
        encoded_lengths(tokenizer, frequent_pretokens),
    )
    return TwoTierCounter(tokenizer, table, cache_entries)


def test_query_counts_match_reference_tokenizer(spark):
    data_dir = get_sample_data_dir("sf0.01")
    reference_count = make_reference_counter("byte_bpe_50k.json")
    rows = collect_sorted_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, len((content or "").encode()), reference_count(content))
        for doc_id, content in rows
    ]
    assert collect_sorted_rows(queries.token_counts(spark, data_dir)) == [
        (*row, row[2] > 512) for row in expected
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_edge_case_rows_without_shuffle(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b<|endoftext|>",
        "x" * 5000,
        text(1, 60_000),
    ]
    rows = [(0, None), *enumerate(texts), (None, "no id")]
    reference_count = make_reference_counter(name)
    docs_df = with_conflicting_columns(frame(spark, rows, "doc_id int, text string"))
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(name), table_entries=100, cache_entries=50
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len((content or "").encode()), reference_count(content))
        for doc_id, content in rows
    ]
    assert count_tokens(docs_df.limit(0), resolve_tokenizer_path(name)).count() == 0


@pytest.mark.parametrize(
    "frequent, cache_entries", [([], 0), ([" the", " ", "'s", "\n"], 300)]
)
def test_two_tier_counter_matches_reference_on_fuzzed_texts(frequent, cache_entries):
    rng = random.Random(cache_entries)
    counter = make_two_tier_counter(frequent, cache_entries)
    reference_count = make_reference_counter("byte_bpe_50k.json")
    for _ in range(40):
        random_chars = [
            chr(rng.choice((rng.randrange(0xD800), rng.randrange(0xE000, 0x20000))))
        ]
        fragments = EDGE_CASE_FRAGMENTS + random_chars * 5
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(400)
        ]
        assert counter.count(pa.array(texts)[1:]).tolist() == [
            *map(reference_count, texts[1:])
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_word_counter_matches_whole_text_count(name):
    rng = random.Random(name)
    reference_count = make_reference_counter(name)
    frequent_words = [" the", " ", " a"]

    def encode(content):
        return range(reference_count(content))

    table = LengthTable.of(
        pa.array(frequent_words), word_lengths(encode, frequent_words)
    )
    counter = WordCounter(encode, table, cache_entries=300)
    assert counter.count(pa.array(["", ""])).tolist() == [0, 0]
    counter.count(pa.array(["the rare a rare the"]))
    assert counter.encoded == 1

    fragments = [
        *EDGE_CASE_FRAGMENTS,
        *"   \u2581\u2581\u03a3\u0130\xc1",
        " " * 17,
        "<s>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(10_000)
    ]
    assert counter.count(pa.array(texts)[1:]).tolist() == [
        *map(reference_count, texts[1:])
    ]


def test_counts_by_word_only_when_tokenizer_respects_word_boundaries(spark, tmp_path):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes()
    )
    assert uses_space_prefix(model) and drops_whitespace(tokenizer_config)

    phrase_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    phrase_tokenizer.add_tokens(["night shift"])
    phrase_tokenizer.save(path := str(tmp_path / "phrases.json"))
    assert count_tokens(documents(spark, ["a night shift"]), path).first().n_tokens == 2


def test_pretokenizer_matches_reference_splits():
    pretokens, offsets = PreTokenizer().cut(pa.array(["Née  12.5,x\n\n y ", "", "z"]))
    assert pretokens.to_pylist() == [
        "Née",
        " ",
        " 12",
        ".",
        "5",
        ",",
        "x",
        "\n\n",
        " y",
        " ",
        "z",
    ]
    assert offsets.tolist() == [0, 10, 10, 11]


def test_length_table_lookup_matches_only_stored_pretokens():
    pretokens = [f"{number:0{1 + number % 15}d}" for number in range(4094)] + [
        "a",
        "a" * 15,
    ]
    lengths = np.arange(len(pretokens)) % 15 + 1
    table = LengthTable.of(pa.array(pretokens), lengths)
    assert table.look_up(pa.array(pretokens)).tolist() == lengths.tolist()
    assert not table.look_up(pa.array(["a\x00", "a" * 16, "a" * 271, "b", ""])).any()
    assert sum(column.nbytes for column in table) == 34 * len(pretokens)


def test_encodes_only_pretokens_missing_from_table_and_cache():
    counter = make_two_tier_counter([" the"], cache_entries=100)
    counter.count(pa.array([" the rare rare the"]))
    assert counter.encoded == 1
    counter.count(pa.array([" rare new"]))
    assert counter.encoded == 2


def test_finds_most_frequent_pretokens(spark):
    docs_df = documents(spark, [f"{text(seed, 5)} the the of" for seed in range(40)])
    assert find_frequent_pretokens(docs_df, 2, sampled_documents=30).to_pylist() == [
        " the",
        " of",
    ]
