"""Encode texts with the `tokenizers` library, caching token ids per distinct word."""

import os
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airledger.llm.batches import (
    ragged_to_binary,
    lengths_to_offsets,
    concat_ranges,
    utf8_buffers,
)

END_ID = 2
# Larger slices contain more repeated words, so they benefit more from deduplication.
ENCODING_SLICE_BYTES = 1 << 21
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 256
# Cased letters that take two bytes in UTF-8: accented Latin, Greek, Cyrillic and Armenian. Any that lowercase to a
# letter plus a combining mark are excluded, because the mark would merge with the punctuation that follows.
TWO_BYTE_LETTERS = [
    x
    for x in map(chr, range(0x80, 0x800))
    if category(x) in ("Ll", "Lu") and x.lower().isalpha()
]
IS_TWO_BYTE_LETTER = np.isin(
    np.arange(1 << 16), [int.from_bytes(letter.encode()) for letter in TWO_BYTE_LETTERS]
)
# Covers every boundary type in `_find_word_boundaries`, next to characters a tokenizer might merge across it.
PROBE_TEXT = "It's  a test, of 3.14,5 e.g. words.\n\n  New line\nété à  b...\t'll x,y (z).\r\n\n end.com да, é. \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes full texts without special tokens and appends `end_id` to each.

    Most tokenizers never merge characters across word boundaries, so texts can be encoded word by word and repeated
    words cached. Falls back to encoding full texts if word-by-word encoding changes the result for `PROBE_TEXT`.
    Broadcast the encoder so that each Python worker shares one cache across its tasks.
    """

    def __init__(self, path: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache: dict[bytes, bytes] = {}
        self._by_word = True
        expected_ids = self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = (
            self.encode(pa.array([PROBE_TEXT]))[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian 32-bit integers, and the per-text offsets into them."""
        data, text_offsets = utf8_buffers(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = ragged_to_binary(data, boundaries).dictionary_encode()
        encoded, byte_offsets = utf8_buffers(
            pa.array(self._lookup(words.dictionary), pa.binary())
        )
        word_idx = words.indices.to_numpy()
        lengths = (np.diff(byte_offsets) // 4)[word_idx]
        ids = encoded.view("<u4")[concat_ranges((byte_offsets // 4)[word_idx], lengths)]
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _lookup(self, distinct_words: pa.Array) -> list[bytes]:
        """Return each word's token ids as bytes. The cache never evicts, since frequent words tend to appear early."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._cache.get, words))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            has_capacity = len(self._cache) < MAX_CACHED_WORDS
            for i, ids in zip(
                indices, self._tokenize([words[i].decode() for i in indices])
            ):
                results[i] = ids
                if has_capacity and len(words[i]) <= MAX_CACHED_WORD_BYTES:
                    self._cache[words[i]] = ids
        return results

    def _tokenize(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4").tobytes()
        byte_offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        return [ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Boundaries fall between texts, before a space next to a word, before a line break that ends a word, and before a
    period or comma that follows a letter. A single line break is also split from the next word. Only printable ASCII
    and cased letters count as visible characters, because any other character could be whitespace.
    """
    is_letter = _letter_mask(data)
    is_visible = is_letter | (data - np.uint8(ord("!")) < 94)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a one- or two-byte cased letter."""
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    lead_idx = np.flatnonzero(data[:-1] >= 0xC0)
    lead_idx = lead_idx[
        IS_TWO_BYTE_LETTER[data[lead_idx].astype(np.uint16) << 8 | data[lead_idx + 1]]
    ]
    is_letter[lead_idx] = is_letter[lead_idx + 1] = True
    return is_letter
