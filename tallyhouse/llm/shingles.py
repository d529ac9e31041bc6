"""Word shingles and their b-bit MinHash sketches.

See Li and König, "b-Bit Minwise Hashing" (2010). A sketch keeps only the lowest bits of each
MinHash value. Different values can then collide, which the similarity estimate corrects for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, signature binary, buckets array<bigint>"
)
SHINGLE_BATCH_SIZE = 512

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` words, in order."""
    windows = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for offset in range(size):
        windows = windows * _GOLDEN + hashes[offset : offset + len(windows)]
    return mix64(windows)


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `size`-word shingles, ASCII-lowercased. Shorter texts yield just one."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def hash_shingles(text: bytes, size: int) -> np.ndarray:
    """Return the 64-bit hashes of the shingles in `shingle_set`, in ascending order."""
    hashes = hash_words(text.lower().split())
    windows = np.sort(hash_windows(hashes, min(size, len(hashes)) or 1))
    return np.delete(windows, np.flatnonzero(windows[1:] == windows[:-1]))


@dataclass(frozen=True)
class BitMinHash:
    """b-bit MinHash for finding texts whose shingle Jaccard similarity is at least `percent`.

    The LSH bands and the minimum candidate estimate are chosen so that each has a false negative
    rate of at most `miss` for pairs at the threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 4
    miss: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.bits <= 32
        ):
            raise ValueError(
                "Give at least one word, 1 to 100 percent and 1 to 32 bits."
            )
        if self.permutations % 64 or not self.band_rows:
            raise ValueError(
                "Give a multiple of 64 permutations, enough for so few misses."
            )

    @cached_property
    def band_rows(self) -> int:
        """The maximum number of rows per LSH band with a false negative rate of at most `miss`."""
        similarity = self.percent / 100
        num_perm = self.permutations
        miss_rates = {
            rows: (1 - similarity**rows) ** (num_perm // rows)
            for rows in range(1, num_perm + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss), default=0
        )

    @cached_property
    def least_estimate(self) -> float:
        """The cutoff on estimated similarity that gives a false negative rate of at most `miss`."""
        num_perm = self.permutations
        match_prob = 1 - (1 - self.percent / 100) * (1 - 2**-self.bits)
        binomial_pmf = (
            math.comb(num_perm, count)
            * match_prob**count
            * (1 - match_prob) ** (num_perm - count)
            for count in range(num_perm + 1)
        )
        return self._corrected(
            sum(cdf <= self.miss for cdf in accumulate(binomial_pmf))
        )

    def sketch(
        self, text: bytes
    ) -> tuple[int, bytes | None, bytes | None, np.ndarray | None]:
        """Return a text's shingle count, shingle set digest, packed signature and LSH buckets."""
        shingles = hash_shingles(text, self.shingle_words)
        if not len(shingles):
            return 0, None, None, None
        minhashes = self._minima(shingles.astype(np.uint32))
        bit_planes = (minhashes >> np.arange(self.bits, dtype=np.uint64)[:, None]) & 1
        banded = minhashes[: self.permutations - self.permutations % self.band_rows]
        buckets = banded.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        signature = np.packbits(bit_planes.astype(bool)).tobytes()
        return len(shingles), xxhash.xxh3_128_digest(shingles), signature, buckets

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by text, bit plane and word."""
        words = np.frombuffer(b"".join(signatures), np.uint64)
        return words.reshape(-1, self.bits, self.permutations // 64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity of the unpacked signatures in `left` and `right`."""
        mismatches = np.zeros((len(left), len(right)), np.int32)
        for word in range(self.permutations // 64):
            diff_mask = np.zeros(mismatches.shape, np.uint64)
            for bit in range(self.bits):
                diff_mask |= left[:, bit, word, None] ^ right[:, bit, word]
            mismatches += np.bitwise_count(diff_mask)
        return self._corrected(self.permutations - mismatches)

    def confirms(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def _corrected(self, num_matches):
        collision_prob = 2**-self.bits
        return (num_matches / self.permutations - collision_prob) / (1 - collision_prob)

    @cached_property
    def _seeds(self) -> np.ndarray:
        return mix64(np.arange(1, self.permutations + 1, dtype=np.uint64) * _GOLDEN)

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, mixed so that its bits are independent.

        Each permutation multiplies the hashes by an odd number, modulo 2^32.
        """
        multipliers = self._seeds.astype(np.uint32) | 1
        minhashes = np.full(self.permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            permuted = shingles[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        return mix64(minhashes + self._seeds)
