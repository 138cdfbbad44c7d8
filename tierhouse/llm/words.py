"""Vectorized word tokenization and hashing for batches of texts."""

import functools
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.arrays import (
    RollingHash,
    mix64,
    hash_multipliers,
    parent_indices,
    unpack,
)

_SEQUENCE_SEED = 1


def not_space(character: str) -> bool:
    """Match non-whitespace characters, so words are split on whitespace and keep their punctuation."""
    return not character.isspace()


def letter_or_digit(character: str) -> bool:
    """Match letters, combining marks and digits, so any other character is a word separator."""
    return unicodedata.category(character)[0] in "LMN"


class Words:
    """A batch of texts tokenized into words, lowercased by default.

    ``starts`` and ``ends`` are byte offsets into ``data``, the concatenated texts, and ``offsets`` delimits
    each text's words. Characters outside the Basic Multilingual Plane always count as word characters.
    """

    def __init__(
        self, texts: pa.Array, in_word: Callable[[str], bool], lower: bool = True
    ):
        self.data, self.text_offsets = unpack(pc.utf8_lower(texts) if lower else texts)
        word_mask = _get_word_byte_mask(self.data, _build_character_table(in_word))
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.rolling = RollingHash(self.data)
        self.hashes = mix64(self.rolling.between(self.starts, self.ends))

    @functools.cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.offsets)

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of the given texts."""
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_offsets[text_indices]
        return (
            positions
            - text_starts
            - (
                np.searchsorted(continuation_bytes, positions)
                - np.searchsorted(continuation_bytes, text_starts)
            )
        )


def sequence_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the given offsets from each position, zero-padding past the end of the sequence."""
    padded = np.concatenate((hashes, np.zeros(max(offsets), np.uint64)))
    multipliers = hash_multipliers(max(offsets) + 1, _SEQUENCE_SEED)
    total = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        total += padded[offset : offset + len(hashes)] * multipliers[offset]
    return mix64(total)


@functools.cache
def _build_character_table(in_word: Callable[[str], bool]) -> np.ndarray:
    return np.array([in_word(chr(code_point)) for code_point in range(2**16)])


def _get_word_byte_mask(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to words, decoding two- and three-byte UTF-8 characters to classify them."""
    word_mask = np.frombuffer(
        bytearray(data).translate(table[:128].tobytes() + b"\1" * 128), bool
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    for width, prefix in ((2, 0b110), (3, 0b1110)):
        starts = lead_positions[data[lead_positions] >> (7 - width) == prefix]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        word_mask[starts[~table[code_points], None] + np.arange(width)] = False
    return word_mask
