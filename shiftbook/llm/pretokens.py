"""Vectorised pre-tokenization for byte-level BPE tokenizers.

These tokenizers first split a text into runs of letters, digits, whitespace or other characters,
each with an optional leading space. Tokens never cross these boundaries, so the token count of a
text is the sum of the token counts of its pre-tokens.
"""

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from shiftbook.llm.batches import get_utf8_buffers, to_string_array

_UNSEEN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)


def splits_by_character_class(config: dict) -> bool:
    """Return whether a parsed ``tokenizers`` config splits text as this module describes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and not pre_tokenizer.get("add_prefix_space", True)
    has_context_sensitive_tokens = any(
        token[option]
        for token in config.get("added_tokens", [])
        for option in ("lstrip", "rstrip", "single_word")
    )
    uses_classes = is_plain_byte_level and pre_tokenizer.get("use_regex", True)
    return (
        uses_classes
        and not config.get("normalizer")
        and not has_context_sensitive_tokens
    )


class PreTokenizer:
    """Splits texts into pre-tokens using array operations.

    Each character's class is looked up once in the tokenizer library and cached, which avoids
    Unicode version mismatches between the two.
    """

    def __init__(self) -> None:
        self._library = ByteLevel(add_prefix_space=False)
        self._classes = np.zeros(0x110000, np.uint8)
        self._learn(np.arange(0x80))

    def cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split non-null texts and return the pre-tokens and each text's offset into them.

        An apostrophe stays attached to the letters after it, since they may form a contraction such
        as ``'ll``. Such a span may contain several pre-tokens, which are resolved during encoding.
        """
        content, offsets = get_utf8_buffers(texts)
        classes = self._classes_of_bytes(content)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True

        transitions = (
            np.flatnonzero((classes[1:] != classes[:-1]) & ~is_boundary[1:-1]) + 1
        )
        prev_bytes = content[transitions - 1]
        is_contraction = (prev_bytes == ord("'")) & (classes[transitions] == _LETTER)
        is_boundary[transitions[(prev_bytes != ord(" ")) & ~is_contraction]] = True

        # Split off the last character of a whitespace run unless the run ends the text.
        last_spaces = transitions[classes[transitions - 1] == _SPACE] - 1
        for _ in range(2):
            last_spaces -= content[last_spaces] >> 6 == 0b10
        is_boundary[last_spaces] = True

        boundaries = np.flatnonzero(is_boundary)
        return to_string_array(content, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _classes_of_bytes(self, content: np.ndarray) -> np.ndarray:
        classes = self._classes[:256].take(content)
        lead_positions = np.flatnonzero(content >= 0xC0)
        widths = (
            2 + (content[lead_positions] >= 0xE0) + (content[lead_positions] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_positions[widths == width]
            code_points = (content[starts] & (0x7F >> width)).astype(np.int32)
            for offset in range(1, width):
                code_points = code_points << 6 | content[starts + offset] & 0x3F
            self._learn(np.unique(code_points[self._classes[code_points] == _UNSEEN]))
            for offset in range(width):
                classes[starts + offset] = self._classes[code_points]
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify and cache each code point by which sample it forms a single pre-token with."""
        for code_point in code_points.tolist():
            self._classes[code_point] = _SPACE
            for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
                if len(self._library.pre_tokenize_str(sample + chr(code_point))) == 1:
                    self._classes[code_point] = char_class
