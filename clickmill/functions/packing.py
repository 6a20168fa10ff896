"""Bit packing that reduces shuffle size for rows with many small integers, without limiting their range.

A shuffle uses eight bytes per value and compresses short runs of zeros poorly, so the low bits of several columns
are packed into one 64-bit word. The remaining high bits are stored contiguously and mostly form one long run of zeros.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftleft, shiftright, zeroifnull

_BITS_PER_COLUMN = 10
_MASK = 2**_BITS_PER_COLUMN - 1
_COLUMNS_PER_WORD = 64 // _BITS_PER_COLUMN


def _bit_layout(columns: Sequence[str]) -> Iterator[tuple[str, str, int]]:
    """Yield (column name, packed column name, bit offset) for each column."""
    return (
        (
            name,
            f"_low_{index // _COLUMNS_PER_WORD}",
            _BITS_PER_COLUMN * (index % _COLUMNS_PER_WORD),
        )
        for index, name in enumerate(columns)
    )


def pack_low_bits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack the low bits of the given int or bigint columns into 64-bit words, and move those columns to the end."""
    words = {}
    for name, word_col, shift in _bit_layout(columns):
        bits = shiftleft(zeroifnull(name).cast("bigint").bitwiseAND(_MASK), shift)
        words[word_col] = words[word_col].bitwiseOR(bits) if word_col in words else bits
    return df.select(
        *[name for name in df.columns if name not in columns],
        *[bits.alias(word_col) for word_col, bits in words.items()],
        *[shiftright(name, _BITS_PER_COLUMN).alias(name) for name in columns],
    )


def unpack_low_bits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original values of the columns packed by ``pack_low_bits``."""
    dtypes, unpacked = dict(df.dtypes), {}
    for name, word_col, shift in _bit_layout(columns):
        unpacked[name] = shiftleft(name, _BITS_PER_COLUMN).bitwiseOR(
            shiftright(word_col, shift).bitwiseAND(_MASK).cast(dtypes[name])
        )
    return df.withColumns(unpacked).drop(
        *{word_col for _, word_col, _ in _bit_layout(columns)}
    )
