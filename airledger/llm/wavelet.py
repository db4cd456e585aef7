"""Wavelet matrix (Claude and Navarro, 2012): a sequence stored as bit planes for access, rank and select queries.

Plane 0 holds the most significant bit of every symbol. The symbols are then stably sorted by that bit, plane 1 holds
their next bit in the new order, and so on. Mapping a position or range through the planes takes a rank query per plane.
"""

import numpy as np

WORD_BITS = 64


class BitPlane:
    """A bit vector with a rank directory that stores the number of set bits before each 64-bit word."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        self._words = np.frombuffer(
            packed.ljust(8 * (length // WORD_BITS + 1), b"\0"), "<u8"
        )
        popcounts = np.bitwise_count(self._words)
        self._ones_before = popcounts.cumsum(dtype=np.int64) - popcounts
        self.zeros = length - int(popcounts.sum(dtype=np.int64))

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self._words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions // WORD_BITS]
            >> (positions % WORD_BITS).astype(np.uint64)
            & np.uint64(1)
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions % WORD_BITS).astype(np.uint64)) - np.uint64(
            1
        )
        return self._ones_before[positions // WORD_BITS] + np.bitwise_count(
            self._words[positions // WORD_BITS] & mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        word_ranks = (
            self._ones_before
            if bit
            else WORD_BITS * np.arange(len(self._words)) - self._ones_before
        )
        word_indices = np.searchsorted(word_ranks, ranks, side="right") - 1
        bits = np.unpackbits(
            self._words[word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, WORD_BITS)
        prefix_counts = (bits == bit).cumsum(axis=1, dtype=np.uint8)
        return WORD_BITS * word_indices + (
            prefix_counts <= (ranks - word_ranks[word_indices])[:, None]
        ).sum(axis=1)

    def follow(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions to the next plane, given their symbols' bits in this plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of token ids. A symbol is a token's index in `alphabet`, which is sorted by descending frequency.

    This ordering leaves the high-order planes mostly zero, so they compress to about the entropy of the tokens.
    """

    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]):
        self.alphabet, self.planes = alphabet, planes

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty array of token ids."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype("<u4")
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = token_to_symbol.take(token_ids)
        planes = []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = symbols & (1 << shift) != 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(token_ids))
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = 2 * symbols + bits
            positions = plane.follow(positions, bits)
        return self.alphabet[symbols]

    def decode(self) -> np.ndarray:
        """Decode all tokens. Inverting each plane's permutation bottom-up is much faster than per-position access."""
        symbols = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            reordered = np.empty_like(symbols)
            reordered[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            reordered[np.flatnonzero(bits)] = symbols[plane.zeros :] | (1 << shift)
            symbols = reordered
        return self.alphabet.take(symbols)

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in the range [start, end)."""
        bottom_start, bottom_end = self._bottom_range(
            token, start, len(self) if end is None else end
        )
        return bottom_end - bottom_start

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._bottom_range(token, 0, len(self)))
        for plane in reversed(self.planes):
            bit = bool(len(positions)) and positions[0] >= plane.zeros
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom_range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Map a token's occurrences in [start, end) to the contiguous range they occupy after the last plane."""
        symbols = np.flatnonzero(self.alphabet == token)
        if not len(symbols):
            return 0, 0
        bounds = np.array([start, end])
        for depth, plane in enumerate(self.planes, start=1):
            bounds = plane.follow(
                bounds, bool(symbols[0] >> (len(self.planes) - depth) & 1)
            )
        return int(bounds[0]), int(bounds[1])
