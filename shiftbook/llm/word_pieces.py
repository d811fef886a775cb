"""Pre-tokenization for tokenizers that encode each word independently.

Some tokenizers drop whitespace, while SentencePiece models attach it to the start of a token. In
both cases no token spans a word and the following space, so texts can be split there. Whether a
tokenizer behaves this way is determined from its definition.
"""

from collections.abc import Callable, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shiftbook.llm.batches import get_utf8_buffers, to_string_array

# SentencePiece's symbol for a space. It is also treated as a space in input text.
_SPACE_MARKER = "▁"

# Pipeline steps in a ``tokenizers`` file that process each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_DROPPING_PRETOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


def drops_whitespace(definition: dict) -> bool:
    """Return whether a parsed ``tokenizers`` definition is known to encode words independently."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            step.get(sequence_key, [step]) if (step := definition.get(section)) else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        first_step in _WHITESPACE_DROPPING_PRETOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            " " in token["content"] for token in definition.get("added_tokens", [])
        )
    )


def uses_space_prefix(model: SentencePieceProcessor) -> bool:
    """Return whether a SentencePiece model encodes space-prefixed words independently.

    The model must merge by rank, normalise text only by adding a leading space, and have spaces
    only at the start of its pieces.
    """
    ids = list(range(model.get_piece_size()))
    all_characters = (
        "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000)))) + "  "
    )
    return (
        all(score.is_integer() for score in model.get_score(ids))
        and not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER)
            for piece in model.id_to_piece(ids)
        )
        and model.normalize(all_characters)
        == f" {all_characters}".replace(" ", _SPACE_MARKER)
    )


class WordSplitter:
    """Splits texts into words with their leading spaces, adding a space before the first word."""

    def cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split non-null texts and return the flattened words with per-text offsets."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        content, bounds = get_utf8_buffers(prefixed)
        may_be_space = (content == ord(" ")) | (content == _SPACE_MARKER.encode()[-1])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = (content[1:] == ord(" ")) & ~may_be_space[:-1]
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return to_string_array(content, split_offsets), np.searchsorted(
            split_offsets, bounds
        )


def word_lengths(encode: Callable[[str], Sized], words: list[str]) -> np.ndarray:
    """Return the number of tokens each word adds when it follows another word."""
    return np.array([len(encode(f"a{word}")) for word in words], np.int64) - len(
        encode("a")
    )
