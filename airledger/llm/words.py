"""Vectorized word tokenization and hashing for batches of texts.

Words and word n-grams are identified by 64-bit hashes, with a pairwise collision probability of about 1 in 10^19.
"""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airledger.llm.batches import lengths_to_offsets, utf8_buffers

HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)
SEPARATOR, LOWER, UPPER, DIGIT, SIGN = range(5)
# Unicode general categories of word characters. Marks and caseless letters are treated as lowercase.
CHAR_KIND_BY_CATEGORY = {
    "Lu": UPPER,
    "Lt": UPPER,
    "Nd": DIGIT,
    "Nl": DIGIT,
    "No": DIGIT,
    "Sc": SIGN,
} | dict.fromkeys(("Ll", "Lm", "Lo", "Mn", "Mc"), LOWER)
# Beyond the first two Unicode planes, no character is cased or acts as a word separator.
CASED_PLANES_END = 0x20000


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Hashes any span of an integer sequence in constant time, using prefix sums of a polynomial rolling hash."""

    def __init__(self, values: np.ndarray):
        sums = np.full(len(values) + 1, HASH_BASE, np.uint64).cumprod()
        sums[0] = 0
        sums[1:] *= values
        self._sums = sums.cumsum(out=sums)
        self._unshift = np.full(len(values) + 1, INVERSE_HASH_BASE, np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        return mix64(polynomial + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Word spans for a batch of texts: word i is `characters[starts[i]:ends[i]]`, and `offsets` groups them by text."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return SpanHasher(self.characters)(self.starts, self.ends)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split the UTF-8 bytes of each text on ASCII whitespace, lowercasing A-Z."""
    data, text_offsets = utf8_buffers(texts)
    lowercased = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
    return _extract_word_spans(
        lowercased, (data != 32) & (data - np.uint8(9) > 4), text_offsets, text_offsets
    )


class UnicodeWordSplitter:
    """Splits texts in any script into lowercase alphanumeric words, ignoring punctuation."""

    def __init__(self):
        characters = [chr(code_point) for code_point in range(CASED_PLANES_END)]
        self._kind = np.full(sys.maxunicode + 1, LOWER, np.uint8)
        self._kind[:CASED_PLANES_END] = [
            CHAR_KIND_BY_CATEGORY.get(unicodedata.category(c), SEPARATOR)
            for c in characters
        ]
        self._kind[ord("%")] = SIGN
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )

    def words(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the word spans and each character's kind before lowercasing.

        Periods and commas between digits stay part of the number, and a currency or percent sign next to a digit is a
        separate word. Sharp s is normalized to "ss" so that it matches its uppercase form.
        """
        strings = [text.replace("ß", "ss") for text in texts.to_pylist()]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in strings])
        code_points = np.frombuffer(
            "".join(f"{text} " for text in strings).encode("utf-32-le"), np.uint32
        ).copy()
        kinds = self._kind.take(code_points)
        upper_indices = np.flatnonzero(kinds == UPPER)
        digit_indices = np.flatnonzero(kinds == DIGIT)
        code_points[upper_indices] = self._lower[code_points[upper_indices]]

        word_mask = (kinds != SEPARATOR) & (kinds != SIGN)
        between_digits = digit_indices[:-1][np.diff(digit_indices) == 2] + 1
        word_mask[
            between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
        ] = True
        digit_neighbors = np.concatenate([digit_indices - 1, digit_indices + 1])
        sign_indices = digit_neighbors[kinds[digit_neighbors] == SIGN]
        word_mask[sign_indices] = True
        return (
            _extract_word_spans(
                code_points,
                word_mask,
                np.concatenate([text_offsets, sign_indices, sign_indices + 1]),
                text_offsets,
            ),
            kinds,
        )


def _extract_word_spans(
    characters: np.ndarray,
    word_mask: np.ndarray,
    split_indices: np.ndarray,
    text_offsets: np.ndarray,
) -> Words:
    """Extract the runs selected by `word_mask`, split before each of `split_indices` and grouped by `text_offsets`."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[split_indices] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return Words(
        characters,
        starts,
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )
