"""Test each model for accuracy on the holdout year and for data leakage from that year."""

import datetime
from random import Random

import numpy as np
import pytest

from boroscope import catalog
from boroscope.collisions.cleaning import COLLISION_CLEANER
from boroscope.models import queries
from boroscope.models.demand import forecast_daily_requests
from boroscope.models.injury_risk import score_injury_risk
from boroscope.models.resolution_time import predict_resolution_hours
from boroscope.models.traffic_forecast import forecast_next_hour
from boroscope.models.traffic_profiles import cluster_profiles
from boroscope.service_requests.cleaning import REQUEST_CLEANER
from tests.comparison import run_sql
from tests.rows import make_collision, create_raw_df, request, collect_sorted_tuples

READING_SCHEMA = "id string, quarter long, volume int"
NEW_YEAR = datetime.date(2024, 1, 1)


def stated(data_dir, name):
    return run_sql(data_dir, catalog.build_statement(name)).to_pandas()


def mean_absolute_error(predicted, actual):
    return np.abs(predicted - actual).mean()


def test_resolution_model_halves_median_baseline_error(spark, sample_tables):
    data_dir = sample_tables("sf0.01")
    requests = stated(data_dir, "clean_requests")
    predictions = queries.resolution_time_model(spark, data_dir).toPandas()
    assert sorted(predictions.row_id) == sorted(requests.query("year >= 2024").row_id)
    assert predictions.predicted_hours.between(0, 720).all()

    history = requests.query("year < 2024 and 0 <= resolution_hours <= 720")
    median = history.resolution_hours.median()
    labeled = np.log1p(predictions.dropna())
    baseline_mae = mean_absolute_error(np.log1p(median), labeled.actual_hours)
    assert (
        mean_absolute_error(labeled.predicted_hours, labeled.actual_hours)
        <= 0.5 * baseline_mae
    )


def test_resolution_model_avoids_target_leakage_and_handles_unseen_categories(spark):
    closures = [("Noise", "2023-05-01T02:00"), ("Roof", "2023-05-11")] * 9
    history = [
        request(
            n,
            complaint_type=complaint_type,
            created_date="2023-05-01",
            closed_date=closed_date,
        )
        for n, (complaint_type, closed_date) in enumerate(closures)
    ]

    def predict(train_rows, **outcome):
        holdout_rows = [
            request(100 + n, complaint_type=complaint_type, **outcome)
            for n, complaint_type in enumerate([" noise", "Unheard of", None, "Roof"])
        ]
        clean_df = REQUEST_CLEANER.clean(
            create_raw_df(spark, "service_requests", train_rows + holdout_rows)
        )
        return [
            hours
            for _, hours, _ in collect_sorted_tuples(
                predict_resolution_hours(clean_df, 2024)
            )
        ]

    noise, unseen, missing, roof = open_predictions = predict(history)
    assert (noise, roof) == pytest.approx((2, 240), rel=0.05)
    assert noise < unseen == missing < roof
    assert predict(history, closed_date="2024-01-20", status="Closed") == pytest.approx(
        open_predictions
    )
    assert predict(history[:1]) == pytest.approx([2] * 4)
    assert predict([]) == pytest.approx([24] * 4)


def test_frequent_category_predictions_are_robust_to_high_cardinality(spark):
    frequent = [("quick", "2023-05-01T01:00"), ("slow", "2023-05-21T20:00")] * 15_000
    rare = [(f"rare {n // 2}", "2023-05-02") for n in range(10_000)]
    rows = [
        request(
            n, descriptor=descriptor, created_date="2023-05-01", closed_date=closed_date
        )
        | {"borough": ["QUEENS", "BRONX"][n % 2 and descriptor.startswith("rare")]}
        for n, (descriptor, closed_date) in enumerate(frequent + rare)
    ]
    rows += [request(-2, descriptor="quick"), request(-1, descriptor="slow")]
    clean_df = REQUEST_CLEANER.clean(create_raw_df(spark, "service_requests", rows))
    predictions = [
        hours
        for _, hours, _ in collect_sorted_tuples(
            predict_resolution_hours(clean_df, 2024)
        )
    ]
    assert predictions == pytest.approx([1, 500], rel=0.05)


def test_injury_model_meets_auc_threshold_and_matches_observed_rate(
    spark, sample_tables
):
    data_dir = sample_tables("sf0.01")
    predictions = queries.collision_injury_model(spark, data_dir).toPandas()
    crashes = stated(data_dir, "clean_collisions")
    assert sorted(predictions.row_id) == sorted(crashes.query("year >= 2024").row_id)
    assert predictions.injury_probability.between(0, 1).all()

    labeled = predictions.dropna()
    has_injury = labeled.injury.astype(bool)
    u_statistic = (
        labeled.injury_probability.rank()[has_injury].sum()
        - has_injury.sum() * (has_injury.sum() + 1) / 2
    )
    assert u_statistic / (has_injury.sum() * (~has_injury).sum()) >= 0.70
    assert labeled.injury_probability.mean() == pytest.approx(
        has_injury.mean(), abs=0.05
    )


def test_injury_model_avoids_target_leakage_and_handles_unseen_vehicle_types(spark):
    history = [
        make_collision(
            n,
            crash_date="2023-05-01",
            vehicle_type_code1=vehicle_type,
            number_of_persons_injured=injured,
        )
        for n, (vehicle_type, injured) in enumerate(
            [("Van", "0"), ("Bicycle", "1"), ("Bus", None)] * 30
        )
    ]

    def score(train_rows, **outcome):
        holdout_rows = [
            make_collision(
                100 + n, vehicle_type_code1=vehicle_type, crash_time=None, **outcome
            )
            for n, vehicle_type in enumerate(["VAN", "Tram", "bicycle"])
        ]
        clean_df = COLLISION_CLEANER.clean(
            create_raw_df(spark, "collisions", train_rows + holdout_rows)
        )
        return [
            probability
            for _, probability, _ in collect_sorted_tuples(
                score_injury_risk(clean_df, 2024)
            )
        ]

    van, tram, bicycle = no_injury_scores = score(history)
    assert 0 < van < tram < bicycle < 1
    assert score(history, number_of_persons_injured="9") == pytest.approx(
        no_injury_scores
    )
    assert score([]) == [0.5] * 3


@pytest.mark.parametrize(("scale", "of_baseline"), [("sf0.01", 1.0), ("sf0.1", 0.85)])
def test_demand_forecast_beats_daily_mean_baseline(
    spark, sample_tables, scale, of_baseline
):
    data_dir = sample_tables(scale)
    requests = stated(data_dir, "clean_requests").dropna(subset="agency")
    history = requests.query("year < 2024")
    daily_mean = (
        history.agency.value_counts()
        / (NEW_YEAR - history.created_date.min().date()).days
    )

    forecast = queries.complaint_demand_forecast(spark, data_dir).toPandas()
    assert len(forecast) == 91 * len(daily_mean)
    assert forecast.actual_requests.sum() == len(
        requests[requests.agency.isin(daily_mean.index)].query(
            "year == 2024 and month <= 3"
        )
    )
    assert (forecast.predicted_requests >= 0).all()
    baseline_mae = mean_absolute_error(
        forecast.agency.map(daily_mean), forecast.actual_requests
    )
    assert (
        mean_absolute_error(forecast.predicted_requests, forecast.actual_requests)
        <= of_baseline * baseline_mae
    )


def test_demand_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    days = [datetime.date(2023, 1, 1) + datetime.timedelta(n) for n in range(365)]
    regular_dates = [day for day in days for _ in range(2 if day.weekday() >= 5 else 6)]
    outlier_dates = (
        [datetime.date(2023, 1, 3)] * 300
        + [datetime.date(1900, 1, 1)]
        + [NEW_YEAR] * 500
    )
    rows = [
        request(n, created_date=str(day))
        for n, day in enumerate(regular_dates + outlier_dates)
    ]
    clean_df = REQUEST_CLEANER.clean(create_raw_df(spark, "service_requests", rows))
    forecast = collect_sorted_tuples(
        forecast_daily_requests(clean_df, NEW_YEAR, datetime.date(2024, 1, 7))
    )
    assert [row[2:] for row in forecast] == [(6, 500)] + [(6, 0)] * 4 + [(2, 0)] * 2


def test_traffic_forecast_beats_median_and_persistence_baselines(spark, sample_tables):
    data_dir = sample_tables("sf0.1")
    readings = stated(data_dir, "counter_readings")
    lagged_readings = readings.assign(slot=readings.slot + datetime.timedelta(hours=1))
    targets = readings.merge(
        lagged_readings, on=["id", "slot"], suffixes=["", "_earlier"]
    )
    holdout = targets[targets.slot.dt.year >= 2024].sort_values(["id", "slot"])

    forecast = (
        queries.traffic_volume_forecast(spark, data_dir)
        .toPandas()
        .sort_values(["id", "slot"])
    )
    assert list(forecast.actual_volume) == list(holdout.volume)
    assert list(forecast.earlier_volume) == list(holdout.volume_earlier)
    assert (forecast.predicted_volume >= 0).all()
    mae = mean_absolute_error(forecast.predicted_volume, forecast.actual_volume)
    assert mae <= 0.6 * mean_absolute_error(
        targets.drop(holdout.index).volume.median(), holdout.volume
    )
    assert mae <= 0.97 * mean_absolute_error(holdout.volume_earlier, holdout.volume)


def test_traffic_forecast_avoids_leakage_from_last_hour(spark):
    midnight = (NEW_YEAR - datetime.date(1970, 1, 1)).days * 96

    def forecast_for_midnight(last_hour_volume):
        rows = [
            (counter, midnight + step, last_hour_volume if step > -4 else 50 + step % 7)
            for counter in "abc"
            for step in range(-200, 8)
        ]
        return collect_sorted_tuples(
            forecast_next_hour(spark.createDataFrame(rows, READING_SCHEMA), NEW_YEAR)
        )[0][-1]

    assert forecast_for_midnight(last_hour_volume=0) == forecast_for_midnight(
        last_hour_volume=9_000
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_profile_clusters_are_compact_and_converged(spark, sample_tables, scale):
    data_dir = sample_tables(scale)
    readings = stated(data_dir, "counter_readings")
    means = (
        readings.groupby(["id", readings.slot.dt.hour]).volume.mean().unstack().dropna()
    )
    profiles = means.div(means.sum(axis=1), axis=0).dropna()

    clustered_df = queries.traffic_profile_clusters(spark, data_dir)
    assignments = clustered_df.toPandas().set_index("id").sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert list(assignments.peak_hour) == list(profiles.idxmax(axis=1))
    assert set(assignments.cluster) == {0, 1, 2, 3}

    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert assignments.distance.values == pytest.approx(
        distances[range(len(assignments)), assignments.cluster]
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_profiles_cluster_by_shape_and_require_all_hours_and_nonzero_traffic(spark):
    rng = Random(1)
    rows = [
        (
            f"{peak}-{scale}",
            4 * hour,
            scale * (100 if hour == peak else 10) + rng.randrange(2),
        )
        for peak in (8, 17)
        for scale in (1, 10, 1_000)
        for hour in range(24)
    ]
    rows += [("silent", 4 * hour, 0) for hour in range(24)]
    rows += [("short", 4 * hour, 5) for hour in range(23)]
    clustered_df = cluster_profiles(
        spark.createDataFrame(rows, READING_SCHEMA), clusters=2
    )
    assert clustered_df.count() == 6
    assert set(collect_sorted_tuples(clustered_df, "peak_hour", "cluster")) in (
        {(8, 0), (17, 1)},
        {(8, 1), (17, 0)},
    )

    single_profile_df = cluster_profiles(
        spark.createDataFrame(rows[:24], READING_SCHEMA)
    )
    assert collect_sorted_tuples(single_profile_df) == [("8-1", 8, 0, 0.0)]

    identical_readings = [
        (counter, quarter, volume)
        for counter in "ab"
        for _, quarter, volume in rows[:24]
    ]
    identical_profiles_df = cluster_profiles(
        spark.createDataFrame(identical_readings, READING_SCHEMA)
    )
    assert collect_sorted_tuples(identical_profiles_df) == [
        ("a", 8, 0, 0.0),
        ("b", 8, 0, 0.0),
    ]
