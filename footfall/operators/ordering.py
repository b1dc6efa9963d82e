"""Order-dependent operations over groups too large for one task.

A regular window sorts each group in a single task. These operations range-partition each group
into chunks that are processed in parallel, exchanging only one summary row per group and chunk.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.storage.scratch import materialize
from footfall.storage.table import create_small_df

# Nearly consecutive integers such as offsets are bucketed into blocks of 2 ** BLOCK_BITS values.
BLOCK_BITS = 16

# Largest N for which Spark applies a top-N limit within each task before the shuffle.
MAX_PRUNED_TOP_N = 1000


def get_block_id(sequence_col: str) -> Column:
    """Return the block ID for an integer column. Block size is bounded if values are distinct."""
    return F.shiftright(sequence_col, BLOCK_BITS)


def _split_into_sorted_chunks(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``rows`` into sorted chunks of similar size.

    The added ``_chunk`` and ``_place`` columns increase with ``order``.
    """
    chunked = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_chunk": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Range boundaries are sampled, so materialize to give every reader the same chunks.
    return materialize(chunked, "chunks")


def _repartition_by_chunk(chunked: DataFrame) -> DataFrame:
    """Repartition by chunk ID before applying a per-chunk window.

    The window's own hash partitioning would send several chunks to the same task.
    """
    num_partitions = int(chunked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunked.repartitionById(num_partitions, "_chunk")


def with_previous_value(
    rows: DataFrame, key: Sequence[str], sequence_col: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the lag of ``value`` per key, ordered by a unique ``sequence_col``.

    Keys and values must be non-null.
    """
    chunk_key = [*key, "_chunk"]
    chunked = _split_into_sorted_chunks(rows, [*key, sequence_col])
    # Only a chunk's first key can start in an earlier chunk, so this has at most one row per chunk.
    previous_chunk_values = (
        chunked.groupBy(*chunk_key)
        .agg(F.max_by(value, sequence_col).alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*key).orderBy("_chunk"))
        )
        .filter(F.col("_last").isNotNull())
    )
    in_chunk_lag = F.lag(value).over(
        Window.partitionBy(*chunk_key).orderBy(sequence_col)
    )
    return (
        _repartition_by_chunk(chunked)
        .join(F.broadcast(previous_chunk_values), chunk_key, "left")
        .select(*rows.columns, F.coalesce(in_chunk_lag, "_last").alias(name))
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers by a total ``order``; return the result and its row count."""
    chunked = _split_into_sorted_chunks(rows, order)
    # Only one row per shuffle partition is collected and broadcast, regardless of data size.
    chunk_stats = sorted(
        chunked.groupBy("_chunk").agg(F.min("_place"), F.count("*")).collect()
    )
    cumulative_counts = list(
        itertools.accumulate((size for _, _, size in chunk_stats), initial=0)
    )
    chunk_offsets = create_small_df(
        rows.sparkSession,
        (
            {"_chunk": chunk_id, "_shift": preceding_count + 1 - first_row_id}
            for (chunk_id, first_row_id, _), preceding_count in zip(
                chunk_stats, cumulative_counts
            )
        ),
        "_chunk int, _shift bigint",
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(name)
    return (
        chunked.join(F.broadcast(chunk_offsets), "_chunk").select(
            row_number, *rows.columns
        ),
        cumulative_counts[-1],
    )


def get_top_n(
    rows: DataFrame, order: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the top ``n`` rows by a total ``order``, numbered from 1."""
    if n > MAX_PRUNED_TOP_N:
        numbered, _ = add_row_numbers(rows, order, name)
        return numbered.filter(F.col(name) <= n)
    # Each task keeps only its local top N, and only the global top N are numbered.
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.orderBy(*order).limit(n).select(row_number.alias(name), "*")


def _sum_preceding_chunks(value: Column | str, key: Sequence[str]) -> Column:
    window = Window.partitionBy(*key).orderBy("_chunk")
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def with_exclusive_prefix_sum(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over preceding rows per non-null key."""
    chunk_key = [*key, "_chunk"]
    chunked = _split_into_sorted_chunks(rows, [*key, *order])
    # Only a chunk's first key can start in an earlier chunk, so this has at most one row per chunk.
    preceding_chunk_sums = (
        chunked.groupBy(*chunk_key)
        .agg(F.sum(value).alias("_sum"))
        .select(*chunk_key, _sum_preceding_chunks("_sum", key).alias("_before"))
        .filter(F.col("_before").isNotNull())
    )
    chunk_window = Window.partitionBy(*chunk_key).orderBy("_place")
    in_chunk_sum = F.sum(value).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.coalesce("_before", F.lit(0)) + F.coalesce(in_chunk_sum, F.lit(0))
    return (
        _repartition_by_chunk(chunked)
        .join(F.broadcast(preceding_chunk_sums), chunk_key, "left")
        .select(*rows.columns, prefix_sum.alias(name))
    )


def get_top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the top ``n`` rows per non-null key by a total ``order``, numbered from 1."""
    if n <= MAX_PRUNED_TOP_N:
        row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        top_rows = rows.withColumn(name, row_number).filter(F.col(name) <= n)
        return top_rows.withColumn(name, F.col(name).cast("bigint"))
    numbered = with_exclusive_prefix_sum(rows, key, order, F.lit(1), name)
    return numbered.withColumn(name, F.col(name) + 1).filter(F.col(name) <= n)


def split_into_runs(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    is_run_start: Callable[[Column, Column], Column],
) -> DataFrame:
    """Split each non-null key's rows into consecutive runs by a total ``order`` (gaps and islands).

    A run starts at the key's first row and wherever ``is_run_start(previous, current)`` is true for
    two adjacent rows, passed as structs. Returns one row per run with the key, a 1-based
    ``run_no``, the ``first`` and ``last`` rows as structs, and the run's ``size``.
    """
    chunk_key = [*key, "_chunk"]
    other_cols = [name for name in rows.columns if name not in (*key, *order)]
    chunked = rows.repartitionByRange(*key, *order).select(
        *key,
        F.spark_partition_id().alias("_chunk"),
        *order,
        F.struct(*order, *other_cols).alias("_row")
    )

    def flag_run_start(previous: Column, current: Column) -> Column:
        return F.when(previous.isNull() | is_run_start(previous, current), 1).otherwise(
            0
        )

    chunk_window = Window.partitionBy(*chunk_key).orderBy(*order)
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_runs = materialize(
        _repartition_by_chunk(chunked)
        .withColumn("_previous", F.lag("_row").over(chunk_window))
        .withColumn(
            "run_no",
            F.sum(flag_run_start(F.col("_previous"), F.col("_row"))).over(
                cumulative_window
            ),
        )
        .groupBy(*chunk_key, "run_no")
        .agg(
            F.min("_row").alias("first"),
            F.max("_row").alias("last"),
            F.count("*").alias("size"),
        ),
        "fragments",
    )

    # A chunk's first partial run may continue the last run of the previous chunk. This only
    # applies to the chunk's first key, so at most one row per chunk is broadcast.
    first_last_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
    previous_row = F.lag("last").over(Window.partitionBy(*key).orderBy("_chunk"))
    preceding_run_count = _sum_preceding_chunks(F.col("_runs") - F.col("_joined"), key)
    run_offsets = (
        partial_runs.groupBy(*chunk_key)
        .agg(*first_last_aggs, F.max("run_no").alias("_runs"))
        .withColumn("_joined", 1 - flag_run_start(previous_row, F.col("first")))
        .select(*chunk_key, (preceding_run_count - F.col("_joined")).alias("_shift"))
        .filter(F.col("_shift").isNotNull())
    )
    return (
        partial_runs.join(F.broadcast(run_offsets), chunk_key, "left")
        .groupBy(
            *key, (F.col("run_no") + F.coalesce("_shift", F.lit(0))).alias("run_no")
        )
        .agg(*first_last_aggs, F.sum("size").alias("size"))
    )
