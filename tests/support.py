"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.defaults import TOPIC
from footfall.sources.catalog import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MARCH_1 = datetime(2024, 3, 1, tzinfo=UTC)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-03-01 00:00 UTC."""
    return MARCH_1 + timedelta(hours=hours)


def to_epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def view(
    mid: str, hours: float, last_page: str | None = None, page: str = "home", **common
) -> str:
    """Build a JSON page view event. An event without a ``last_page`` starts a session."""
    return json.dumps(
        {
            "common": {"mid": mid, **common},
            "page": {"page_id": page, "last_page_id": last_page},
            "ts": to_epoch_ms(at(hours)),
        }
    )


def message(
    offset: int, value: str | None, hours: float = 0, partition: int = 0, topic=TOPIC
):
    """Build a log row with an arrival time ``hours`` hours after 2024-03-01 00:00 UTC."""
    return {
        "topic": topic,
        "partition_id": partition,
        "msg_offset": offset,
        "msg_key": None,
        "msg_value": value,
        "arrived_at": at(hours),
    }


def write_parquet(path: Path, rows: Iterable[Mapping], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_tables(folder: Path, **tables: list[Mapping]) -> str:
    """Write each table as three Parquet files and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_parquet(folder / f"{name}.parquet" / f"{part}.parquet", rows, schema)
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each table in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with nulls first and UTC timestamps."""
    rows = _rows(df.select(*(columns or df.columns)).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(_rows(table), key=_sort_key) for table in (actual, expected))
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
