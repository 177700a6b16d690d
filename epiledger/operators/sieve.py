"""Bloom filter for pruning most non-matching rows without shuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, shiftright

from epiledger.sources.scratch import materialize

# Capped because the filter is broadcast. Extra keys add false positives, never false negatives.
MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of 64-bit hashes, stored as 64-bit words.

    There are no false negatives, but false positives are possible, so an exact match must follow.
    """

    def __init__(self, key_hashes: DataFrame):
        key_hashes = materialize(key_hashes.toDF("_digest"))
        word_count = min(key_hashes.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
        bit_exprs = (
            f"shiftleft(1L, int((_digest >> {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
        self._bits = expr(" | ".join(bit_exprs))
        self._place = pmod(shiftright("_digest", 6 * _BITS_PER_KEY), lit(word_count))
        word = bit_or(self._bits).alias("_word")
        self._words = key_hashes.groupBy(self._place.alias("_word_no")).agg(word)

    def mark(self, df: DataFrame, key_hash: Column, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` that is false only if ``key_hash`` is definitely absent."""
        return (
            df.withColumn("_digest", key_hash)
            .join(broadcast(self._words), self._place == col("_word_no"), "left")
            .withColumn(
                flag_column, col("_word").bitwiseAND(self._bits).eqNullSafe(self._bits)
            )
            .drop("_digest", "_word_no", "_word")
        )

    def keep(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose ``key_hash`` might be in the filter."""
        return self.mark(df, key_hash, "_passes").filter("_passes").drop("_passes")
