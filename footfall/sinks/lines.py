"""Write records as lines of text to files or the console."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def write_lines(df: DataFrame, text_col: str, partition_col: str, path: str) -> None:
    """Write ``text_col`` partitioned by ``partition_col``, overwriting only partitions in ``df``."""
    writer = df.select(partition_col, text_col).write.partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(path)


def print_lines(df: DataFrame, text_col: str) -> None:
    """Print each row's ``text_col`` to stdout on the executor that processes it."""

    def print_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sys.stdout.write(
                "".join(f"{text}\n" for text in batch[text_col].to_pylist())
            )
            sys.stdout.flush()
            yield batch[:0]

    lines = df.select(text_col)
    lines.mapInArrow(print_batches, lines.schema).write.format("noop").mode(
        "append"
    ).save()
