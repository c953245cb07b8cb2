"""A blocked Bloom filter that is built and probed using only DataFrame functions.

A 64-bit hash selects one block of four words and one bit per word, so a probe is a single lookup
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_signals.session import materialize

# Cap the filter at 32 MB of bits to bound the broadcast size. Beyond about 16 million keys the
# false positive rate rises, but there are still no false negatives.
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 4

# 16 bits per key gives a false positive rate of about 0.4%.
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``n_blocks`` blocks (a power of two) that stores only non-empty blocks."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter containing the key of every row."""
        n_blocks = _next_power_of_two(min(df.count() // _KEYS_PER_BLOCK, max_blocks))
        hashes_df = df.select(F.xxhash64(key).alias("hash"))
        return cls._from_cells(_explode_bit_positions(hashes_df, n_blocks), n_blocks)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter of duplicate keys from the bit patterns that occur more than once.

        Each key's block index and bit positions are packed into one integer, and only that is
        counted. The counts grow with the table but stay distributed, while the filter is bounded.
        """
        n_counting_blocks = _next_power_of_two(df.count() // _KEYS_PER_BLOCK)
        n_blocks = min(n_counting_blocks, _next_power_of_two(max_blocks))
        bit_pattern = (
            F.xxhash64(key)
            .bitwiseAND((n_counting_blocks << 6 * _WORDS_PER_BLOCK) - 1)
            .alias("hash")
        )
        duplicates_df = df.groupBy(bit_pattern).count().filter("count > 1")
        return cls._from_cells(
            _explode_bit_positions(duplicates_df, n_blocks), n_blocks
        )

    @classmethod
    def _from_cells(cls, bit_positions_df: DataFrame, n_blocks: int) -> "BloomFilter":
        words = [
            F.expr(f"bit_or(if(word = {i}, shiftleft(1L, bit), 0))")
            for i in range(_WORDS_PER_BLOCK)
        ]
        block_index = F.col("block").bitwiseAND(n_blocks - 1).alias("bloom_block")
        blocks_df = bit_positions_df.groupBy(block_index).agg(
            F.array(*words).alias("bloom_words")
        )
        return cls(materialize(blocks_df, "bloom-filter"), n_blocks)

    def probe(self, df: DataFrame, key: Column) -> DataFrame:
        """Add a ``maybe`` column that is false only if the key is definitely not in the filter.

        The filter is broadcast, so the input is not shuffled.
        """
        hashed_df = df.withColumn("bloom_hash", F.xxhash64(key))
        hash_value = F.col("bloom_hash")
        joined_df = hashed_df.withColumn(
            "bloom_block", _block(hash_value, self.n_blocks)
        ).join(F.broadcast(self.blocks), "bloom_block", "left")
        bit_checks = [
            F.getbit(F.get("bloom_words", i), bit) == 1
            for i, bit in enumerate(_bit_positions(hash_value))
        ]
        might_contain = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
        return joined_df.select(*df.columns, might_contain.alias("maybe"))


def _explode_bit_positions(hashes_df: DataFrame, n_blocks: int) -> DataFrame:
    hash_value = F.col("hash")
    return hashes_df.select(
        _block(hash_value, n_blocks).alias("block"),
        F.posexplode(F.array(*_bit_positions(hash_value))).alias("word", "bit"),
    )


def _block(hash_value: Column, n_blocks: int) -> Column:
    return F.shiftrightunsigned(hash_value, 6 * _WORDS_PER_BLOCK).bitwiseAND(
        n_blocks - 1
    )


def _bit_positions(hash_value: Column) -> list[Column]:
    return [
        F.shiftright(hash_value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    ]


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()
