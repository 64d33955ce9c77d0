"""Compare sketch estimates with exact results and evaluate models on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import assert_same_rows, query_duckdb, collect_rows
from tests.made_up import event, create_df, summary
from tripfold.functions.times import utc_day
from tripfold.models.final_meter import predict_final_meters
from tripfold.models.pickup_clusters import cluster_pickups
from tripfold.models.ride_resume import predict_resumption
from tripfold.plans import models, reports, streams
from tripfold.plans.sessions_sql import SPEED, IS_VALID_POSITION, seconds
from tripfold.schemas import DELIVERED_EVENT_SCHEMA, EVENT_SCHEMA, SUMMARY_SCHEMA
from tripfold.sources.dataset import read_table


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, odd_dataset) -> str:
    return str(sample_data / "sf0.1") if request.param == "sample" else odd_dataset


def assert_ranks_are_close(
    estimates: list[tuple], values: list[dict], percents: int, error: float
):
    groups = defaultdict(list)
    for row in sorted(values, key=lambda row: row["x"]):
        groups[row["g"]].append(row["x"])
    assert len(estimates) == len(groups) * percents
    for group, percentile, size, estimate in estimates:
        sorted_values = groups[group]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 1 + size * error
        assert size == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= size * percentile / 100 <= max_rank + tolerance


def test_lateness_percentiles(spark, data_dir):
    lateness_sql = seconds("event_time", "publish_time")
    values = query_duckdb(
        data_dir, f"SELECT publish_time::DATE g, {lateness_sql} x FROM ride_events"
    )
    estimates = reports.approx_lateness_quantiles(spark, data_dir).collect()
    assert_ranks_are_close(estimates, values, percents=5, error=0.001)


def test_speed_percentiles(spark, data_dir):
    speeds_sql = (
        f"SELECT DISTINCT session_id, session_reason g, {SPEED} x FROM session_history"
    )
    values = query_duckdb(data_dir, f"{speeds_sql} WHERE x IS NOT NULL")
    estimates = reports.approx_speed_quantiles(spark, data_dir).collect()
    assert_ranks_are_close(estimates, values, percents=6, error=0.001)


def test_distinct_rides(spark, data_dir):
    rides_by_day = defaultdict(list)
    for row in query_duckdb(data_dir, "FROM ride_archive WHERE ride_id IS NOT NULL"):
        rides_by_day[row["event_time"].date()].append(row["ride_id"])
    estimates = reports.approx_distinct_rides(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimates} == {
        day: len(ids) for day, ids in rides_by_day.items()
    }
    for day, _, daily_estimate, weekly_estimate in estimates:
        weekly_rides = {
            ride_id
            for offset in range(7)
            for ride_id in rides_by_day[day - timedelta(offset)]
        }
        assert daily_estimate == pytest.approx(len(set(rides_by_day[day])), rel=0.03)
        assert weekly_estimate == pytest.approx(len(weekly_rides), rel=0.03)


def test_hot_rides(spark, data_dir):
    ids = query_duckdb(
        data_dir, "SELECT ride_id FROM ride_events WHERE ride_id IS NOT NULL"
    )
    exact_counts = Counter(row["ride_id"] for row in ids)
    estimates = streams.stream_approx_hot_rides(spark, data_dir).collect()
    assert {r for r, n in exact_counts.items() if n >= len(ids) / 100} <= {
        row.ride_id for row in estimates
    }
    for ride_id, estimate, total in estimates:
        assert total == len(ids) and exact_counts[ride_id] >= total * 0.0075
        assert abs(estimate - exact_counts[ride_id]) <= total / 400


def test_meter_model_beats_linear_baseline_on_held_out_days(spark, sample_data):
    history_df = read_table(spark, str(sample_data / "sf0.1"), "session_history")
    capped_duration = F.least("journey_length_seconds", F.lit(3600.0)).alias("length")
    durations_df = history_df.select("session_id", capped_duration).distinct()
    predictions = (
        predict_final_meters(history_df).join(durations_df, "session_id").toPandas()
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline = np.polyval(
        np.polyfit(train.length, train.total_meter_reading, 1), test.length
    )
    model_mae = (test.predicted_meter - test.total_meter_reading).abs().mean()
    assert model_mae < 0.95 * (baseline - test.total_meter_reading).abs().mean()


def test_meter_model_has_finite_predictions_and_no_label_leakage(spark, odd_dataset):
    history_df = read_table(spark, odd_dataset, "session_history")
    label_shift = F.when(
        F.dayofmonth(utc_day("session_end_time")) % 5 == 0, 1000
    ).otherwise(0)
    shifted_df = history_df.withColumn(
        "total_meter_reading", F.col("total_meter_reading") + label_shift
    )
    before, after = (
        collect_rows(predict_final_meters(df).drop("total_meter_reading"))
        for df in (history_df, shifted_df)
    )
    assert {row["split"] for row in before} == {"train", "test", "unlabelled"}
    assert all(math.isfinite(row["predicted_meter"]) for row in before)
    assert_same_rows(before, after)


@pytest.mark.parametrize(
    "readings, expected", [([], 0.0), ([7.0], 7.0), ([6.0, 8.0], 7.0)]
)
def test_meter_model_with_minimal_training_data(spark, readings, expected):
    train = [summary(f"{x}", "a", 0, 60, total_meter_reading=x) for x in readings]
    history_df = create_df(
        spark, [*train, summary("held out", "a", 86_400, 86_460)], SUMMARY_SCHEMA
    )
    for row in predict_final_meters(history_df).collect():
        assert row.predicted_meter == pytest.approx(expected)


def test_resume_model_beats_base_rate_on_held_out_sessions(spark, sample_data):
    predictions = models.ride_resume_model(spark, str(sample_data / "sf0.1")).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert len(test) >= 500 and predictions.probability.between(0, 1).all()
    baseline_brier_score = ((train.resumed.mean() - test.resumed) ** 2).mean()
    assert ((test.probability - test.resumed) ** 2).mean() < 0.9 * baseline_brier_score


def test_resume_model_labels_edge_case_sessions(spark, tiny_slices, odd_dataset):
    events = query_duckdb(odd_dataset, "FROM ride_events")
    sort_keys = {
        row["arrival_seq"]: (row["publish_time"], row["arrival_seq"]) for row in events
    }
    sessions = sorted(
        by_hand.sessions(events), key=lambda row: sort_keys[row["first_arrival_seq"]]
    )
    latest_by_ride = {row["ride_id"]: row for row in sessions}
    expected = [
        {
            "first_arrival_seq": row["first_arrival_seq"],
            "ride_id": row["ride_id"],
            "split": (
                "train" if sort_keys[row["first_arrival_seq"]][0].minute % 3 else "test"
            ),
            "resumed": latest_by_ride[row["ride_id"]] is not row,
        }
        for row in sessions
        if row["session_reason"] != "DROPOFF"
    ]
    actual = collect_rows(models.ride_resume_model(spark, odd_dataset))
    assert all(0 <= row.pop("probability") <= 1 for row in actual)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("opened_at, expected", [(0, 0.5), (60, 0.0)])
def test_resume_model_with_minimal_training_data(spark, opened_at, expected):
    (row,) = predict_resumption(
        create_df(spark, [event(1, "a", opened_at)], DELIVERED_EVENT_SCHEMA)
    ).collect()
    assert row.probability == expected


def assert_clusters_converged(clusters: pd.DataFrame, points: np.ndarray) -> None:
    clusters = clusters.sort_values(["latitude", "longitude"])
    centroids = clusters[["latitude", "longitude"]].to_numpy()
    assert list(clusters.cluster_id) == list(
        range(1, min(12, len(np.unique(points, axis=0))) + 1)
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, cluster in enumerate(clusters.itertuples()):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert cluster.pickups == in_cluster.sum() > 0
        assert cluster.squared_error == pytest.approx(
            squared_distances[in_cluster, index].sum()
        )
        assert math.dist(points[in_cluster].mean(axis=0), centroids[index]) <= 0.001


def test_pickup_clusters(spark, data_dir):
    is_valid_pickup = f"ride_status = 'pickup' AND {IS_VALID_POSITION}"
    pickups = query_duckdb(
        data_dir, f"SELECT DISTINCT * FROM ride_archive WHERE {is_valid_pickup}"
    )
    points = np.array([(row["latitude"], row["longitude"]) for row in pickups])
    clusters = models.pickup_clusters(spark, data_dir).toPandas()
    assert_clusters_converged(clusters, points)
    assert (
        clusters.squared_error.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 6
    )


@pytest.mark.parametrize("places", [1, 12, 13])
def test_pickup_clusters_with_few_distinct_positions_and_skew(spark, places):
    latitudes = [10.0] * 300 + [10.0 + 3.0**-n for n in range(places - 1)]
    rows = [
        event(n, "a", 0, ride_status="pickup", latitude=x)
        for n, x in enumerate(latitudes)
    ]
    points = np.array([(row["latitude"], row["longitude"]) for row in rows])
    assert_clusters_converged(
        cluster_pickups(create_df(spark, rows * 2, EVENT_SCHEMA)).toPandas(), points
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.approx_lateness_quantiles,
        reports.approx_speed_quantiles,
        reports.approx_distinct_rides,
        streams.stream_approx_hot_rides,
        models.final_meter_model,
        models.ride_resume_model,
        models.pickup_clusters,
    ],
)
def test_empty_tables_produce_no_estimates(spark, empty_dataset, query):
    assert query(spark, empty_dataset).isEmpty()
