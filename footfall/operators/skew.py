"""Joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BITS = 10
BROADCAST_BYTES = 32 * 1024 * 1024

# An aggregate function that can be applied again to its own results (sum, min, max), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    # A salt derived from the row, not from chance, sends a retried task's rows the same way.
    return rows.withColumn(
        "_salt", F.shiftright(F.xxhash64(*spread_by), 64 - SALT_BITS)
    )


def estimate_size_bytes() -> Column:
    """An aggregate for the size of a table: the length of its rows in JSON."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, however skewed, to a table of any size with few rows per key.

    The rows of each key are split by ``spread_by``, and the table's entry is copied to the splits
    that occur. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    salted = _with_salt(rows, spread_by)
    copies = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """As ``salted_join``, for a table that is usually small enough to broadcast instead.

    The table is measured to decide that, unless ``table_bytes`` is known.
    """
    if table_bytes is None:
        table_bytes = table.agg(estimate_size_bytes()).first()[0]
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, spread_by, how)


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    **totals: AggregateSpec
) -> DataFrame:
    """Add aggregates over each row's group, without gathering a group in one task.

    Groups are split by ``spread_by``; only the splits' subtotals meet. Keys must not be null.
    """
    salted = _with_salt(rows, spread_by)
    subtotals = salted.groupBy(*key, "_salt").agg(
        *(combine(value).alias(name) for name, (combine, value) in totals.items())
    )
    group = Window.partitionBy(*key)
    whole = subtotals.withColumns(
        {name: combine(name).over(group) for name, (combine, _) in totals.items()}
    )
    return salted.join(whole, [*key, "_salt"]).select(*rows.columns, *totals)
