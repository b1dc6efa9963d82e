"""Tests that approximate queries stay within their error bounds."""

import pytest

from footfall.operators import seen_filter, sketches
from footfall.plans import with_shared_ctes
from footfall.plans.estimates import queries
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, samples, odd_data) -> str:
    return odd_data if request.param == "odd" else str(samples / "sf0.01")


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(sql)).to_pylist()
    ]


def is_close(estimate: int, count: int) -> bool:
    return estimate >= 1 and abs(estimate - count) <= max(0.05 * count, 2)


def test_approx_dau_by_channel(spark, data_dir):
    sql = """
        SELECT dt, grouping(ch) = 1, ch, count(DISTINCT mid) FROM openings GROUP BY dt, CUBE (ch)"""
    exact_counts = {row[:3]: row[3] for row in query_exact_rows(data_dir, sql)}
    estimates = collect_sorted_rows(queries.approx_dau_by_channel(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    assert all(is_close(row[3], exact_counts[row[:3]]) for row in estimates)


def test_approx_rolling_actives(spark, data_dir):
    sql = """
        SELECT days.dt, count(DISTINCT mid) FILTER (seen.day > days.day - 7) AS wau,
            count(DISTINCT mid) FILTER (seen.day > days.day - 30) AS mau, count(DISTINCT mid)
        FROM (SELECT DISTINCT dt, day FROM active_days) AS days
        JOIN active_days AS seen ON seen.day <= days.day
        GROUP BY days.dt"""
    estimates = collect_sorted_rows(queries.approx_rolling_actives(spark, data_dir))
    for approx_row, exact_row in zip(
        estimates, sorted(query_exact_rows(data_dir, sql)), strict=True
    ):
        assert approx_row[0] == exact_row[0]
        assert all(map(is_close, approx_row[1:], exact_row[1:]))


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    writes_df = spark.range(600_000).selectExpr(
        "concat('2024-03-0', 1 + id % 2) dt", "string(id) mid"
    )
    sketches_df = sketches.daily_sketches(writes_df)
    assert all(len(sketch) < 17_000 for _, sketch in collect_sorted_rows(sketches_df))
    (day1_total,), (day2_total,) = collect_sorted_rows(
        sketches.estimate_rolling_active_devices(sketches_df), "ever_active"
    )
    assert is_close(day1_total, 300_000) and is_close(day2_total, 600_000)


def test_approx_delay_quantiles(spark, data_dir):
    sql = """
        SELECT arrival_date::VARCHAR, list_sort(list(epoch_us(arrived_at) // 1000 - ts))
        FROM records GROUP BY arrival_date"""
    estimates = collect_sorted_rows(queries.approx_delay_quantiles(spark, data_dir))
    for row, (day, delays) in zip(
        estimates, sorted(query_exact_rows(data_dir, sql)), strict=True
    ):
        count = len(delays)
        assert (*row[:3], row[6]) == (day, count, delays[0], delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6]):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    sql = """
        SELECT DISTINCT dt, mid, seen IS NOT NULL
        FROM openings LEFT JOIN (
            SELECT dt, mid, true AS seen FROM seen_devices
            UNION SELECT dt, mid, true FROM index_writes
        ) USING (dt, mid)"""
    exact_rows = sorted(query_exact_rows(data_dir, sql))
    results = collect_sorted_rows(queries.approx_seen_filter(spark, data_dir))
    assert [row[:2] for row in results] == [row[:2] for row in exact_rows]
    assert all(result[2] for result, exact in zip(results, exact_rows) if exact[2])
    unseen_results = [
        result[2] for result, exact in zip(results, exact_rows) if not exact[2]
    ]
    assert sum(unseen_results) <= 0.01 * len(unseen_results) + 5


def test_bloom_filter_uses_under_four_bytes_per_key(spark, tmp_path):
    def make_device_days(start: int):
        return spark.range(start, start + 100_000).selectExpr(
            "'2024-03-01' dt", "string(id) mid"
        )

    seen_filter.build(make_device_days(0)).write.parquet(f"{tmp_path}/filter")
    assert sum(file.stat().st_size for file in tmp_path.glob("filter/part-*")) < 400_000
    result_df = seen_filter.probe_bloom_filter(
        spark.read.parquet(f"{tmp_path}/filter"), make_device_days(50_000)
    )
    assert 50_000 <= result_df.filter("maybe_seen").count() < 50_400
