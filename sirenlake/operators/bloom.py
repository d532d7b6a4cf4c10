"""A distributed Bloom filter, stored as a DataFrame so it need not fit on a single machine.

This is a blocked filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007). Each value hashes to a row of eight 64-bit words and sets one bit in each word.
The filter is built with an aggregation and probed with an equi-join. Twelve bits per value give a
false positive rate of about 0.5%.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_VALUE = 12
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def _block_index(column: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(block_count))


def _bit_mask_exprs(column: str) -> dict[str, str]:
    """Return SQL for each word's single-bit mask, chosen by six bits of a second hash."""
    return {
        f"word_{word}": f"shiftleft(1L, int(shiftright(xxhash64(1, `{column}`), {6 * word}) & 63))"
        for word in range(_WORDS_PER_BLOCK)
    }


class BloomFilter(NamedTuple):
    """A Bloom filter with ``block_count`` blocks. Only non-empty ones are stored in ``blocks``."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, bits_per_value: int = BITS_PER_VALUE
    ) -> "BloomFilter":
        """Build a filter from non-null ``column`` values. Duplicates and order have no effect."""
        non_null_df = df.where(F.col(column).isNotNull())
        (distinct_count,) = non_null_df.agg(F.approx_count_distinct(column)).first()
        block_count = max(1, math.ceil(distinct_count * bits_per_value / _BLOCK_BITS))
        blocks = non_null_df.groupBy(
            _block_index(column, block_count).alias("block_no")
        ).agg(
            *(
                F.expr(f"bit_or({mask}) AS {word}")
                for word, mask in _bit_mask_exprs(column).items()
            )
        )
        return cls(blocks, block_count)

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add boolean ``output_col``, false only if ``column`` is definitely not in the filter."""
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in _bit_mask_exprs(column).items()
        )
        return (
            df.withColumn("block_no", _block_index(column, self.block_count))
            .join(self.blocks, "block_no", "left")
            .select(
                *df.columns,
                F.expr(f"coalesce({all_bits_set}, false)").alias(output_col),
            )
        )
