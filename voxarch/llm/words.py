"""Vectorized tokenization of text batches into 64-bit word hashes.

A word is a run of letters, digits and marks, or a single character of a script written without
spaces. Text is NFKC-normalized and case-folded, and punctuation is not hashed.
"""

import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from voxarch.llm import ragged

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_CHARS = 1 << 16


class CharClass(IntEnum):
    """Character classes. Members before ``SPACE`` are word characters."""

    LETTER, CAPITAL, DIGIT, IDEOGRAPH, SPACE, PUNCTUATION, SYMBOL = range(7)


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text ``n`` are ``hashes[offsets[n]:offsets[n + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a line feed after each text, and the text offsets."""
    joined = "\n".join([*texts, ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), ragged.sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return CharClass.IDEOGRAPH
    if category[0] in "LM":
        return CharClass.CAPITAL if category == "Lu" else CharClass.LETTER
    if category[0] == "N":
        return CharClass.DIGIT
    if character.isspace():
        return CharClass.SPACE
    return (
        CharClass.PUNCTUATION
        if category[0] == "P" and character not in "#%&*@/\\_{}[]"
        else CharClass.SYMBOL
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the :class:`CharClass` of each code point."""
    alphabet = np.append(
        np.arange(128), ragged.value_counts(code_points[code_points >= 128])[0]
    )
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint8)
    lookup_table[alphabet] = [
        _classify_char(chr(code_point)) for code_point in alphabet
    ]
    return lookup_table.take(code_points)


def hash_words(texts: Sequence[str]) -> WordHashes:
    """Tokenize each text and return its word hashes in order."""
    code_points, offsets = to_code_points(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts]
    )
    char_classes = classify_code_points(code_points)
    is_word_char = char_classes < np.uint8(CharClass.SPACE)
    is_joinable = char_classes < np.uint8(CharClass.IDEOGRAPH)
    is_word_start = is_word_char.copy()
    is_word_start[1:] &= ~(is_joinable[1:] & is_joinable[:-1])
    starts = np.flatnonzero(is_word_start)
    return WordHashes(
        _polynomial_hashes(code_points * is_word_char, starts),
        np.searchsorted(starts, offsets),
    )


def _polynomial_hashes(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of the code points from each start offset to the next, ignoring trailing zeros."""
    bounds = np.append(starts, len(code_points))
    max_block_size = min(
        len(code_points), max(_BLOCK_CHARS, np.diff(bounds).max(initial=0))
    )
    powers, inverses = (
        np.cumprod(np.full(max_block_size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    hashes = np.empty(len(starts), np.uint64)
    for batch in ragged.batch_slices(np.diff(bounds), _BLOCK_CHARS):
        block = code_points[bounds[batch.start] : bounds[batch.stop]]
        local_starts = starts[batch] - starts[batch.start]
        hashes[batch] = (
            np.add.reduceat(block * powers[: len(block)], local_starts)
            * inverses[local_starts]
        )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, word_offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram given by the ascending relative ``word_offsets`` at every position where it fits."""
    n_grams = max(0, len(hashes) - word_offsets[-1])
    ngram_hashes = np.zeros(n_grams, np.uint64)
    for offset in word_offsets:
        ngram_hashes = (
            ngram_hashes * np.uint64(_HASH_BASE) + hashes[offset : offset + n_grams]
        )
    return ngram_hashes
