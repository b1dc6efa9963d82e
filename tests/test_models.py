"""Tests for model accuracy on held-out data and for data leakage."""

from statistics import fmean

import numpy as np
import pytest

from footfall.plans import with_shared_ctes
from footfall.plans.predictions import queries
from tests.support import at, collect_sorted_rows, run_sql, write_tables


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def query_by_device(data_dir: str, sql: str) -> dict[str, dict]:
    return {
        row["mid"]: row for row in run_sql(data_dir, with_shared_ctes(sql)).to_pylist()
    }


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_return_model_beats_recency_and_base_rate_baselines(
    spark, samples, tmp_path, size
):
    data_dir = str(samples / size)
    sql = """
        SELECT mid, max(days) FILTER (days <= 0) AS recency, bool_or(days BETWEEN 1 AND 7) AS back
        FROM (SELECT mid, day - DATE '2024-02-18' AS days FROM active_days)
        GROUP BY mid HAVING recency > -28"""
    ground_truth = query_by_device(data_dir, sql)
    predictions_df = queries.device_return_model(spark, data_dir, f"{tmp_path}/model")
    mids, probabilities, labels = zip(*collect_sorted_rows(predictions_df))

    assert list(zip(mids, labels)) == sorted(
        (mid, row["back"]) for mid, row in ground_truth.items()
    )
    recency = [ground_truth[mid]["recency"] for mid in mids]
    assert area_under_roc(probabilities, labels) >= area_under_roc(recency, labels)
    base_rate = fmean(labels)
    brier_score = fmean((p - label) ** 2 for p, label in zip(probabilities, labels))
    assert brier_score <= 0.85 * base_rate * (1 - base_rate)
    assert (tmp_path / "model/metadata").exists()


def test_return_probabilities_ignore_data_after_cutoff(
    spark, odd_rows, odd_data, tmp_path
):
    historical_writes = [
        row for row in odd_rows["index_writes"] if row["dt"] <= "2024-02-18"
    ]
    with_future, without_future = (
        dict(
            collect_sorted_rows(
                queries.device_return_model(spark, data_dir), "mid", "p_return"
            )
        )
        for data_dir in (
            odd_data,
            write_tables(tmp_path, index_writes=historical_writes),
        )
    )
    assert with_future == pytest.approx(without_future, abs=1e-7)


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.65), ("sf0.1", 0.85)])
def test_bot_model_meets_min_auc_on_held_out_devices(
    spark, samples, tmp_path, size, least_area
):
    scored_df = queries.bot_device_model(spark, str(samples / size), str(tmp_path))
    auc = area_under_roc(
        *zip(*collect_sorted_rows(scored_df.filter("held_out"), "bot_score", "verdict"))
    )
    assert auc >= least_area
    assert spark.read.json(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc)
    assert (tmp_path / "model/metadata").exists()


def test_bot_scores_ignore_held_out_labels(spark, odd_rows, odd_data, tmp_path):
    sql = """
        SELECT mid, first(is_bot ORDER BY reviewed_at DESC, is_bot DESC) AS verdict,
            coalesce(min(reviewed_at) >= TIMESTAMPTZ '2024-03-07 00:00:00+00', false) AS held_out
        FROM (SELECT DISTINCT mid FROM records)
        LEFT JOIN (SELECT * FROM device_labels WHERE is_bot IS NOT NULL) USING (mid)
        GROUP BY mid"""
    scored_df = queries.bot_device_model(spark, odd_data)
    expected = [
        tuple(row.values()) for _, row in sorted(query_by_device(odd_data, sql).items())
    ]
    assert collect_sorted_rows(scored_df, "mid", "verdict", "held_out") == expected

    training_labels = [
        row for row in odd_rows["device_labels"] if row["reviewed_at"] < at(6 * 24)
    ]
    data_dir = write_tables(
        tmp_path, app_log=odd_rows["app_log"], device_labels=training_labels
    )
    expected_scores = dict(
        collect_sorted_rows(
            queries.bot_device_model(spark, data_dir), "mid", "bot_score"
        )
    )
    assert dict(collect_sorted_rows(scored_df, "mid", "bot_score")) == pytest.approx(
        expected_scores, abs=1e-7
    )


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.01"])
def test_usage_clusters_are_compact_and_converged(
    spark, samples, odd_data, tmp_path, size
):
    data_dir = odd_data if size == "odd" else str(samples / size)
    sql = """
        SELECT mid, len(parts) AS days,
            [len([p FOR p IN parts IF p = n]) / len(parts) FOR n IN range(6)] AS profile
        FROM (SELECT mid, list(ts // 14400000 % 6) AS parts FROM device_days GROUP BY mid)"""
    ground_truth = query_by_device(data_dir, sql)
    result_df = queries.device_usage_segments(spark, data_dir, f"{tmp_path}/segments")
    mids, days, segments, distances = map(list, zip(*collect_sorted_rows(result_df)))
    assert list(zip(mids, days)) == sorted(
        (mid, row["days"]) for mid, row in ground_truth.items()
    )

    profiles, segments = np.array(
        [ground_truth[mid]["profile"] for mid in mids]
    ), np.array(segments)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[range(len(mids)), segments], abs=1e-9
    )
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.98
    assert sum(distances) <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()

    _, sizes, stored_centroids = zip(
        *collect_sorted_rows(spark.read.parquet(f"{tmp_path}/segments"))
    )
    assert list(sizes) == list(np.bincount(segments))
    assert np.array(stored_centroids) == pytest.approx(centroids)
