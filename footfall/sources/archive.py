"""JSON Lines archive that preserves the log beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import clock, json_text
from footfall.sinks.lines import write_lines


def write_archive(messages: DataFrame, path: str) -> None:
    """Write one line per message payload, overwriting the affected UTC arrival date partitions."""
    lines = messages.dropna(subset="msg_value").select(
        json_text.replace_line_breaks(F.col("msg_value")).alias("line"),
        clock.format_date(clock.arrival_day()).alias("arrival_day"),
    )
    write_lines(lines, "line", "arrival_day", path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each line under ``path`` as ``msg_value``, with its source ``file_name``."""
    lines = spark.read.schema("msg_value string").text(path, recursiveFileLookup=True)
    return lines.select("msg_value", F.col("_metadata.file_path").alias("file_name"))
