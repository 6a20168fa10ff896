"""A blocked Bloom filter (Putze et al., 2007) stored as a table, built and probed with DataFrame operations."""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from clickmill.llm.rows import with_lookup_columns
from clickmill.sources.storage import materialize

# A block is eight 64-bit words, and a value sets one bit in each. At 16 bits per value, the false positive rate is 0.1%.
_WORDS_PER_BLOCK = 8
BITS_PER_VALUE = 16

# Caps the broadcast bit array at 64 MB, enough for 33 million values. More values only raise the false positive rate.
MAX_BLOCKS = 2**20


def _block_of(value: Column, block_count: int) -> Column:
    return pmod(xxhash64(value), lit(block_count))


def _block_bits(value: Column) -> list[Column]:
    """Return the value's bit mask for each word in its block, using successive six-bit fields of a second hash."""
    bit_offsets = (
        shiftright(xxhash64(lit("bits"), value), 6 * i).bitwiseAND(63)
        for i in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for offset in bit_offsets
    ]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter whose ``blocks`` table stores the index (``key``) and ``words`` of each non-empty block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, df: DataFrame, column: str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from the values in a column, sized by the row count."""
        block_count = min(
            max_blocks,
            max(1, math.ceil(df.count() * BITS_PER_VALUE / (64 * _WORDS_PER_BLOCK))),
        )
        words = array(*map(bit_or, _block_bits(col(column))))
        blocks = df.groupBy(_block_of(col(column), block_count).alias("key")).agg(
            words.alias("words")
        )
        return cls(materialize(blocks, "bloom-filter"), block_count)

    def probe(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add a column that is false only if the value is definitely not in the filter. Does not shuffle."""

        def might_contain(block: Column) -> dict[str, Column]:
            bit_checks = [
                block["words"][i].bitwiseAND(mask) != 0
                for i, mask in enumerate(_block_bits(value))
            ]
            return {output_col: reduce(operator.and_, bit_checks, isnotnull(block))}

        return with_lookup_columns(
            df,
            _block_of(value, self.block_count),
            broadcast(self.blocks),
            might_contain,
        )
