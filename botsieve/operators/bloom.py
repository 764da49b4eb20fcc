"""A distributed Bloom filter stored as a DataFrame, so it is not limited to one machine's memory.

All bits of a key are in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007), so building is an aggregation and probing is an equi-join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.integers import bit_mask

# These give a false positive rate of about 1% at up to 3.2 bytes per key, including word indexes.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 6


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """Filter of ``word_count`` words. ``words`` holds the non-zero ones (``word_no``, ``bits``)."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from the values of ``key``. Duplicates and row order have no effect."""
        word_count = df.select(F.xxhash64(key)).distinct().count() // _KEYS_PER_WORD + 1
        words = df.groupBy(_word_index(key, word_count).alias("word_no")).agg(
            F.bit_or(_key_bit_mask(key)).alias("bits")
        )
        return cls(words, word_count)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col``: true for every key in the filter and for rare false positives."""
        key_mask = _key_bit_mask(key)
        has_all_bits = F.col("bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
        return (
            df.withColumn("word_no", _word_index(key, self.word_count))
            .join(self.words, "word_no", "left")
            .select(*df.columns, has_all_bits.alias(output_col))
        )


def _word_index(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count))


def _key_bit_mask(key: str) -> Column:
    secondary_hash = F.xxhash64(F.xxhash64(key))
    bits = (bit_mask(F.shiftright(secondary_hash, 6 * n)) for n in range(_BITS_PER_KEY))
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
