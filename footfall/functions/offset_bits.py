"""Offset bitmaps, with 64 offsets per word.

Offsets within a partition are nearly contiguous. Grouping its rows by ``word`` therefore
deduplicates offsets like ``distinct``, but shuffles up to 64 times fewer rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word() -> Column:
    """Return the base offset of the 64-bit word containing ``msg_offset``."""
    return F.col("msg_offset").bitwiseAND(-64).alias("word")


def offset_bit_mask() -> Column:
    """Return the bit mask for ``msg_offset`` within its word."""
    return F.expr("shiftleft(1L, int(msg_offset & 63))")


def bits(where: Column | None = None) -> Column:
    """Aggregate a word's rows into an offset bitmap, optionally filtered by ``where``."""
    return F.bit_or(
        offset_bit_mask()
        if where is None
        else F.when(where, offset_bit_mask()).otherwise(0)
    )


def count(where: Column | None = None) -> Column:
    """Aggregate a word's rows into a distinct offset count, optionally filtered by ``where``."""
    return F.bit_count(bits(where))


def repeated() -> Column:
    """Aggregate a word's rows into a bitmap that covers all duplicated offsets.

    The result is exact unless an offset has three or more rows, in which case it falls back to
    all offsets present in the word.
    """
    even_bits = bits().bitwiseXOR(F.bit_xor(offset_bit_mask()))
    return F.when(
        F.count("*") == count() + F.bit_count(even_bits), even_bits
    ).otherwise(bits())


def total(size: Column) -> Column:
    """Sum the message ``size`` over a word's rows, counting each offset once."""
    # Rows with the same offset are duplicates, so the set has at most 64 entries.
    packed = F.collect_set(
        size.cast("bigint") * 64 + F.col("msg_offset").bitwiseAND(63)
    )
    return F.aggregate(
        packed, F.lit(0).cast("bigint"), lambda acc, x: acc + F.shiftright(x, 6)
    )


def offset_ranges(base_offset: Column, bitmap: Column) -> Column:
    """Return (from_offset, until_offset) for each contiguous offset range in a word's bitmap."""

    def find_boundaries(neighbour_bits: Column, delta: int) -> Column:
        edges = bitmap.bitwiseAND(F.bitwise_not(neighbour_bits))
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(63)), lambda n: F.getbit(edges, n) == 1
        )
        return F.transform(positions, lambda n: base_offset + n + delta)

    return F.arrays_zip(
        find_boundaries(F.shiftleft(bitmap, 1), 0).alias("from_offset"),
        find_boundaries(F.shiftrightunsigned(bitmap, 1), 1).alias("until_offset"),
    )
