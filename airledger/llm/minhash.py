"""Shingling, MinHash signatures and pairwise similarity checks for near-duplicate detection."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from airledger.llm.batches import lengths_to_offsets, concat_ranges
from airledger.llm.words import SpanHasher, mix64, split_on_whitespace

PARITY_BITS = 1024
SHINGLES_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings and similarity checks for MinHash near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` percent. `coordinates` is the signature length. `miss_chance` bounds the false negative probability: that
    a pair exactly at the threshold has too few signature collisions to become a candidate. This probability drops
    sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_chance: float = 1e-7

    def min_collisions(self) -> int:
        """Return the minimum number of matching signature coordinates required for a candidate pair."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with fewer than `shingle_words` words produces one shingle, and a text with no words produces none.
        """
        words = split_on_whitespace(texts)
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        widths = np.minimum(n_words, self.shingle_words)
        hashes = SpanHasher(words.hashes())(
            starts, starts + np.repeat(widths, n_shingles)
        )
        return [
            _distinct(shingles)
            for shingles in np.split(hashes, lengths_to_offsets(n_shingles)[1:-1])
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set. Each 64-bit value hashes a coordinate with its minimum-hash shingle."""
        seeds = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32)[:, None] | np.uint32(1)
        min_shingles = np.zeros((len(shingle_sets), self.coordinates), np.uint64)
        for row, shingles in zip(min_shingles, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                batch = shingles[start : start + SHINGLES_PER_BATCH]
                batch = np.concatenate([row, batch]) if start else batch
                row[:] = batch[(multipliers * batch.astype(np.uint32)).argmin(axis=1)]
        return mix64(min_shingles + seeds)

    def summaries(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a sketch per set: shingle count parities in PARITY_BITS buckets, plus one byte per coordinate."""
        bucket_ids = (
            (shingles >> np.uint64(32)).astype(np.int64) % PARITY_BITS
            for shingles in shingle_sets
        )
        parities = np.stack(
            [
                np.packbits(np.bincount(ids, minlength=PARITY_BITS) & 1)
                for ids in bucket_ids
            ]
        )
        return np.hstack([parities, self.signatures(shingle_sets).astype(np.uint8)])

    def candidates(
        self,
        sizes: np.ndarray,
        sketches: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the (`left`, `right`) row pairs that pass pruning and reach `min_collisions()`.

        Two filters prune pairs without false negatives: a length filter on set sizes, and a bitmap filter, as each
        differing parity bit implies a shingle in the symmetric difference (Sandes et al., 2020). Comparing a single
        byte per coordinate can overcount collisions but never undercount them.
        """
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        pairs = np.flatnonzero(100 * smaller >= self.percent * larger)
        differences = sketches.take(left[pairs], axis=0) ^ sketches.take(
            right[pairs], axis=0
        )
        hamming_dist = np.bitwise_count(
            differences[:, : PARITY_BITS // 8].view(np.uint64)
        ).sum(axis=1, dtype=np.int64)
        within_bound = (100 + self.percent) * hamming_dist <= (100 - self.percent) * (
            smaller + larger
        )[pairs]
        collisions = (differences[within_bound, PARITY_BITS // 8 :] == 0).sum(axis=1)
        return pairs[within_bound][collisions >= self.min_collisions()]

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold, using exact integer arithmetic."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
