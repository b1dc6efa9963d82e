"""A blocked Bloom filter of device-days, stored as a table to scale beyond a single machine.

Each (dt, mid) pair sets a few bits in a single 64-bit word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is built by grouping on the word index and
probed with a join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.schemas import DEVICE_DAY_KEY

BLOOM_FILTER_SCHEMA = "words bigint, word bigint, bits bigint"

# These settings give a false positive rate of about 0.4% at 4 bytes per pair.
PAIRS_PER_WORD = 4
BITS_PER_PAIR = 6


def _compute_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64(*DEVICE_DAY_KEY), F.lit(num_words)).alias("word")


def _compute_bit_mask() -> Column:
    key_hash = F.xxhash64(F.lit("bits"), *DEVICE_DAY_KEY)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_PAIR)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build(device_days: DataFrame) -> DataFrame:
    """Build a Bloom filter from (dt, mid) pairs.

    Returns one row per non-zero word, with the filter's total word count in ``words``.
    """
    approx_distinct_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*DEVICE_DAY_KEY))
    )
    num_words = device_days.agg(approx_distinct_count).first()[0] // PAIRS_PER_WORD + 1
    nonzero_words = device_days.groupBy(_compute_word_index(num_words)).agg(
        F.bit_or(_compute_bit_mask()).alias("bits")
    )
    return nonzero_words.select(
        F.lit(num_words).cast("bigint").alias("words"), "word", "bits"
    )


def probe_bloom_filter(bloom_filter: DataFrame, device_days: DataFrame) -> DataFrame:
    """Return each distinct (dt, mid) with a ``maybe_seen`` flag that has no false negatives."""
    size_row = bloom_filter.select("words").first()
    all_bits_set = (
        F.col("bits").bitwiseAND(_compute_bit_mask()).eqNullSafe(_compute_bit_mask())
    )
    return (
        device_days.select(*DEVICE_DAY_KEY)
        .distinct()
        .select("*", _compute_word_index(size_row.words if size_row else 1))
        .join(bloom_filter, "word", "left")
        .select(*DEVICE_DAY_KEY, all_bits_set.alias("maybe_seen"))
    )
