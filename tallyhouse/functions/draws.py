"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed, a salt and the row's key columns. Unlike `rand`, the result does not
depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_STEPS = 2**40


class DeterministicRandom:
    """Generates one independent random value per salt for each row identified by `key_columns`."""

    def __init__(self, seed: int, *key_columns: Column | str):
        self._seed = seed
        self._identity = key_columns

    def below(self, salt: str, count: Column | int) -> Column:
        """Return a uniform random integer in `[0, count)`."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._identity), F.lit(count)
        )

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random integer from `low` to `high`, inclusive."""
        return self.below(salt, high - low + 1) + low

    def one_of(self, salt: str, choices: Sequence) -> Column:
        """Return a random element of `choices`. Listing one twice doubles its weight."""
        return F.get(F.lit(list(choices)), self.below(salt, len(choices)).cast("int"))

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.below(salt, PROBABILITY_STEPS) < round(
            probability * PROBABILITY_STEPS
        )

    def distinct_below(self, salt: str, count: int, size: int) -> list[Column]:
        """Sample `size` integers from `[0, count)` without replacement, in random order.

        Each value is drawn from a range one smaller than the previous one, then shifted past the
        earlier samples. This avoids resampling, and the cost does not depend on `count`.
        """
        samples: list[Column] = []
        for i in reversed(range(size)):
            sample = self.below(f"{salt} {i}", count - i)
            samples = [
                sample,
                *(value + (value >= sample).cast("int") for value in samples),
            ]
        return samples
