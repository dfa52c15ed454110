"""Deterministic random column generation.

`rand(seed)` depends on partitioning and can change when a task is retried. These values are
derived only from a hash of the seed, the row key and a tag, so they are reproducible.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from paysieve.functions.times import DAY, add_seconds, seconds_between

DEFAULT_SEED = 42

# The number of bits of precision in a double.
RANDOM_BITS = 53


class Draws:
    """Generates deterministic random columns per row `key`. Different tags are independent."""

    def __init__(self, *key: str, seed: int = DEFAULT_SEED):
        self.key = key
        self.seed = seed

    def bits(self, tag: str) -> Column:
        """Return a uniform random integer with `RANDOM_BITS` bits."""
        return shiftrightunsigned(self._hash(tag), 64 - RANDOM_BITS)

    def uniform(self, tag: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        return self.bits(tag) / float(2**RANDOM_BITS)

    def chance(self, tag: str, probability: Column | float) -> Column:
        """Return true with the given probability."""
        return self.uniform(tag) < probability

    def below(self, tag: str, upper_bound: Column | int) -> Column:
        """Return a uniform random integer in [0, upper_bound), or 0 if `upper_bound` is 0."""
        return floor(self.uniform(tag) * upper_bound)

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a uniform random integer between `low` and `high`, inclusive."""
        return self.below(tag, high - low + 1) + low

    def choice(self, tag: str, values: Sequence) -> Column:
        """Sample one of `values` uniformly."""
        return get(lit(list(values)), self.below(tag, len(values)).cast("int"))

    def weighted(self, tag: str, weights: Mapping) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        if min(weights.values(), default=0) < 0 or not any(weights.values()):
            raise ValueError(
                "weights must be non-negative, and at least one must be positive"
            )
        *bounds, total = itertools.accumulate(weights.values())
        sample = self.uniform(tag)
        index = sum(((sample >= bound / total).cast("int") for bound in bounds), lit(0))
        return get(lit(list(weights)), index)

    def log_uniform(
        self, tag: str, low_exponent: float, high_exponent: float
    ) -> Column:
        """Return 10 raised to a uniformly sampled exponent."""
        return F.pow(
            10.0, low_exponent + (high_exponent - low_exponent) * self.uniform(tag)
        )

    def time_between(self, tag: str, start: Column, end: Column) -> Column:
        """Sample a whole-second timestamp uniformly from [start, end); `start` if that is empty."""
        duration_seconds = greatest(seconds_between(start, end), lit(0))
        return add_seconds(start, self.below(tag, duration_seconds))

    def trending_time(self, tag: str, start: Column, days: int, trend: float) -> Column:
        """Sample a timestamp in the `days` days from `start`.

        Daily weights increase linearly from 1 to 1 + `trend`.
        """
        weights = {day: 1 + trend * day / max(1, days - 1) for day in range(days)}
        day = self.weighted(f"{tag}.day", weights)
        return add_seconds(start, day * DAY + self.below(f"{tag}.second", DAY))

    def uuid(self, tag: str) -> Column:
        """Return 128 random bits in the 8-4-4-4-12 UUID format."""
        halves = (
            lpad(F.hex(self._hash(f"{tag}.{half}")), 16, "0")
            for half in ("high", "low")
        )
        hex_digits = lower(concat(*halves))
        return regexp_replace(hex_digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")

    def ip_address(self, tag: str) -> Column:
        """Return a random dotted-decimal IPv4 address with a nonzero first octet."""
        min_octets = (1, 0, 0, 0)
        octets = (
            self.integer(f"{tag}.{index}", low, 255)
            for index, low in enumerate(min_octets)
        )
        return concat_ws(".", *(octet.cast("string") for octet in octets))

    def _hash(self, tag: str) -> Column:
        return xxhash64(lit(f"{self.seed}:{tag}"), *self.key, lit(tag))
