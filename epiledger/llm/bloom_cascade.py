"""Exact set membership over a known universe of keys, using a Bloom filter cascade.

The first level encodes the member keys. The second encodes the first level's false positives in
the universe, the third encodes the members that are false positives of the second, and so on until
none remain (Larisch et al., 2017). The first level to reject a key determines its membership.
Levels are built by aggregation and probed with a column expression, so no join is needed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    when,
    xxhash64,
)

from epiledger.sources.scratch import materialize

# The filters are embedded in the query plan, so their size is checked before they are built. This
# limit allows about five million member keys in a universe of a hundred billion.
MAX_BYTES = 16 << 20

_MAX_LEVELS = 100


class CascadeTooLarge(ValueError):
    """Raised when the cascade would exceed its size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, with hash functions salted by ``level``."""

    level: int
    hashes: int
    words: tuple[int, ...]

    def positions(self, key: Column) -> list[Column]:
        num_bits = lit(64 * len(self.words))
        salts = [
            (lit(self.level), lit(hash_index)) for hash_index in range(self.hashes)
        ]
        return [pmod(xxhash64(*salt, key), num_bits) for salt in salts]

    def might_contain(self, key: Column) -> Column:
        # Spark constant-folds this into one array; a literal per word would be much slower.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(position: Column) -> Column:
            word = words[shiftright(position, 6).cast("int")]
            return getbit(word, (position % 64).cast("int")) == 1

        first, *rest = self.positions(key)
        # Short-circuit on the first bit: it rejects half of all keys, skipping their other hashes.
        return is_set(first) & forall(array(*rest).cast("array<long>"), is_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @property
    def size_bytes(self) -> int:
        return sum(8 * len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Check whether the key is a member. The result is exact only for keys in the universe."""
        is_member = when(key.isNull(), False)
        for bloom_filter in self.levels:
            is_member = is_member.when(
                ~bloom_filter.might_contain(key), bloom_filter.level % 2 == 1
            )
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Both DataFrames need a ``key`` column; nulls are ignored and duplicates are allowed. The
    universe is scanned twice, and only the distinct keys that pass the first level are shuffled.
    """
    members, universe = (df.select("key").dropna() for df in (members, universe))
    num_keys = members.distinct().count()
    if not num_keys:
        return BloomCascade(())
    # The cascade is smallest when the first level has about as many false positives as members.
    universe_size = universe.agg(approx_count_distinct("key")).first()[0]
    error_rate = min(0.5, num_keys / (math.sqrt(2) * max(universe_size, 1)))
    levels = [_build_bloom_filter(members, num_keys, 0, error_rate, max_bytes)]

    candidates = universe.filter(levels[0].might_contain(col("key")))
    labelled_keys = members.withColumn("listed", lit(True)).union(
        candidates.select("key", lit(False))
    )
    unresolved = materialize(
        labelled_keys.groupBy("key").agg(F.max("listed").alias("listed"))
    )
    for level in range(1, _MAX_LEVELS):
        should_encode = col("listed") == (level % 2 == 0)
        num_keys = unresolved.filter(should_encode).count()
        if not num_keys:
            return BloomCascade(tuple(levels))
        remaining_bytes = max_bytes - BloomCascade(tuple(levels)).size_bytes
        levels.append(
            _build_bloom_filter(
                unresolved.filter(should_encode),
                num_keys,
                level,
                1 / 8,
                remaining_bytes,
            )
        )
        unresolved = unresolved.filter(levels[-1].might_contain(col("key")))
    raise RuntimeError(f"The keys aren't told apart after {_MAX_LEVELS} levels.")


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, level: int, error_rate: float, max_bytes: int
) -> BloomFilter:
    num_hashes = math.ceil(-math.log2(error_rate))
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
    if 8 * num_words > max_bytes:
        raise CascadeTooLarge(
            f"{num_keys} keys need {8 * num_words} bytes, and {max_bytes} are left."
        )
    words = [0] * num_words
    positions = BloomFilter(level, num_hashes, tuple(words)).positions(col("key"))
    nonzero_words = (
        keys.select(explode(array(*positions)).alias("position"))
        .groupBy(shiftright("position", 6))
        .agg(expr("bit_or(shiftleft(1L, int(position % 64)))"))
    )
    for index, word in nonzero_words.collect():
        words[index] = word
    return BloomFilter(level, num_hashes, tuple(words))
