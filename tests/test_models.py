"""Verify that models beat their baselines on holdout incidents without data leakage."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenlake.models import anomalies, call_outcomes, forecast, retyping, rhythms
from sirenlake.models.evaluation import metrics_table_name
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import AREA, CLOSED_AT, INCIDENT_ID, ON_SCENE_AT, OPENED_AT
from sirenlake.storage.scratch import materialize
from tests.awkward_data import write_awkward_tables
from tests.support import physical_plan, record, rows, staged

EARLIER = "2025-10-31T23:59:59.999"
LATER = "2025-11-01T00:00:00.000"


@pytest.fixture(scope="module")
def incidents(spark, sample_dir):
    return materialize(read_incidents(spark, sample_dir))


def quality(warehouse, model):
    return warehouse.read(metrics_table_name(model)).first()


def test_response_model_beats_median_baseline(warehouse, incidents):
    scored = rows(call_outcomes.backtest_response_seconds(warehouse, incidents))
    mae = np.mean([abs(actual - predicted) for _, actual, predicted in scored])
    metrics = quality(warehouse, call_outcomes.RESPONSE_MODEL)
    assert (metrics.incidents, metrics.mean_absolute_error) == (
        len(scored),
        pytest.approx(mae),
    )
    assert mae <= 0.9 * metrics.baseline_error


def test_response_model_scores_holdout_calls_without_label_leakage(spark, warehouse):
    def predict(holdout_seconds):
        calls = [
            *(
                record(f"a{n}", opened=EARLIER, initial="A", seconds="100")
                for n in range(200)
            ),
            *(
                record(f"b{n}", opened=EARLIER, initial="B", seconds="900")
                for n in range(200)
            ),
            *(
                record(code, opened=LATER, initial=code, seconds=holdout_seconds)
                for code in "ABC"
            ),
            record(None, opened=LATER, borough="", seconds=holdout_seconds),
            record("zero", opened=LATER, seconds="0"),
            record("doubtful", opened=LATER, seconds="5", response_valid="N"),
        ]
        scored_df = call_outcomes.backtest_response_seconds(
            warehouse, staged(spark, calls)
        )
        return dict(rows(scored_df, INCIDENT_ID, "predicted_seconds"))

    predicted = predict("1")
    assert predicted.keys() == {"A", "B", "C", None}
    assert 100 <= predicted["A"] < predicted["C"] < predicted["B"] <= 900
    assert predict("99999") == pytest.approx(predicted)


def test_transport_model_meets_auc_and_calibration_thresholds(warehouse, incidents):
    scored = call_outcomes.backtest_transport(warehouse, incidents).toPandas()
    positives, negatives = (
        scored.probability[scored.transported == label].to_numpy()
        for label in (True, False)
    )
    auc = np.mean((np.sign(positives[:, None] - negatives) + 1) / 2)
    assert auc >= 0.62 and scored.probability.between(0, 1).all()
    assert abs(scored.probability.mean() - scored.transported.mean()) <= 0.05
    assert quality(warehouse, call_outcomes.TRANSPORT_MODEL).auc == pytest.approx(
        auc, abs=1e-3
    )


def test_transport_model_trains_on_single_class(spark, warehouse):
    calls = [
        record("1", opened=EARLIER, closed=LATER),
        record(
            "2", opened=LATER, closed=LATER, initial="NEW", first_to_hosp_datetime=LATER
        ),
        record("still open", opened=LATER),
    ]
    [(incident_id, transported, probability)] = rows(
        call_outcomes.backtest_transport(warehouse, staged(spark, calls))
    )
    assert (incident_id, transported) == ("2", True) and 0 <= probability < 0.5


def test_empty_training_set_yields_constant_predictions(spark, warehouse, caplog):
    holdout_df = staged(
        spark, [record(n, opened=LATER, closed=LATER, seconds=n) for n in "59"]
    )
    seconds = rows(
        call_outcomes.backtest_response_seconds(warehouse, holdout_df),
        "predicted_seconds",
    )
    probabilities = rows(
        call_outcomes.backtest_transport(warehouse, holdout_df), "probability"
    )
    assert seconds == [(pytest.approx(math.sqrt(300 * 600)),)] * 2
    assert (
        probabilities == [(pytest.approx(0.5),)] * 2
        and "no incidents to learn from" in caplog.text
    )


@pytest.mark.parametrize("zipcodes", [2000, 5000])
def test_high_cardinality_feature_values_get_separate_coefficients(spark, zipcodes):
    calls = [
        record(str(n), zipcode=str(n), seconds=f"{1 + n % 2 * 8}00")
        for n in range(zipcodes)
    ]
    train_df = materialize(staged(spark, calls))
    model = call_outcomes.fit_response_model(train_df)
    scored_df = call_outcomes.with_predicted_seconds(model, train_df)
    results = rows(
        scored_df, "incident_response_seconds_qy", F.col("predicted_seconds") > 300
    )
    assert set(results) == {(100, False), (900, True)}


def test_retyping_model_meets_top_3_accuracy_threshold(warehouse, incidents):
    scored = rows(retyping.backtest_retyping(warehouse, incidents))
    assert all(
        len({initial, *predictions} - {None}) == 4
        for _, initial, _, *predictions in scored
    )
    accuracy = np.mean([final in predictions for _, _, final, *predictions in scored])
    assert accuracy >= 0.6
    assert quality(warehouse, retyping.RETYPING_MODEL).any_guess_right == pytest.approx(
        accuracy
    )


def test_retyping_predictions_fall_back_to_common_types_then_null(spark, warehouse):
    train_pairs = ["AB", "AC", "AC", "DB", "DB", "DB", "DA", "EE"]
    calls = [
        record(str(n), opened=EARLIER, initial=a, final=b)
        for n, (a, b) in enumerate(train_pairs)
    ]
    calls += [record(code, opened=LATER, initial=code, final="Z") for code in "ABX"]
    scored_df = retyping.backtest_retyping(warehouse, staged(spark, calls))
    assert sorted(rows(scored_df, INCIDENT_ID, *retyping.PREDICTION_COLUMNS)) == [
        ("A", "C", "B", None),
        ("B", "C", "A", None),
        ("X", "B", "C", "A"),
    ]


def test_forecast_beats_seasonal_naive_baseline(warehouse, incidents):
    result = rows(forecast.backtest_forecast(warehouse, incidents))
    counts = Counter(
        (b, t and t.date()) for b, t in rows(incidents, "borough", OPENED_AT)
    )
    last_week = {
        day.weekday(): day for day in (date(2025, 12, n) for n in range(25, 32))
    }
    assert len(result) == 140 and all(
        counts[b, day] == actual for b, day, actual, _ in result
    )
    mae = np.mean([abs(actual - predicted) for _, _, actual, predicted in result])
    naive_mae = np.mean(
        [abs(n - counts[b, last_week[day.weekday()]]) for b, day, n, _ in result]
    )
    assert mae <= 0.9 * naive_mae
    assert tuple(quality(warehouse, forecast.FORECAST_TABLE)) == pytest.approx(
        (mae, naive_mae)
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    days = [date(2025, 10, 1) + timedelta(days=n) for n in range(92)]
    demand = {day: 8 if day.weekday() == 4 else 2 for day in days}
    demand.update({date(2025, 12, 30): 300, date(2026, 1, 1): 300, date(1025, 1, 1): 1})
    calls = [
        record(f"{day}/{n}", opened=str(day))
        for day in demand
        for n in range(demand[day])
    ]
    for borough, day, _, predicted, _ in rows(forecast.forecast(staged(spark, calls))):
        expected = 0 if borough != "BRONX" else 8 if day.weekday() == 4 else 2
        assert predicted == pytest.approx(expected, abs=0.6)


def test_forecast_uses_history_older_than_three_years(spark):
    def forecast_friday(*days):
        calls_df = staged(
            spark, [record(str(n), opened=day) for n, day in enumerate(days)]
        )
        forecast_df = forecast.forecast(calls_df).where("forecast_date = '2026-01-02'")
        return forecast_df.where("borough = 'BRONX'").first().forecast_incidents

    assert forecast_friday("2025-12-25") == 0
    assert forecast_friday("2025-12-25", "2020-01-02", "2020-01-03") == pytest.approx(
        1 / 3
    )


def test_hourly_profile_clusters_are_compact_and_stable_under_reassignment(incidents):
    profiles_df = rhythms.build_hourly_profiles(incidents)
    result = (
        rhythms.cluster_profiles(profiles_df).join(profiles_df, "zipcode").toPandas()
    )
    points = np.stack(result.profile)
    labels = result.cluster_no.to_numpy()
    centroids = np.stack(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert len(points) >= 100 and np.allclose(points.sum(axis=1), 1)
    assert np.allclose(result.distance, assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.8 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize(
    "hours", [[], [3], [3, 3, 9], [1, 2, 3, 4], [1, 1, 1, 1, 1, 2, 3, 4]]
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, hours):
    calls = [
        record(
            f"{zip_index}/{n}",
            zipcode=f"0000{zip_index}",
            opened=f"2025-06-01T{hour:02}:00",
        )
        for zip_index, hour in enumerate(hours)
        for n in range(10)
    ]
    calls += [record(f"short/{n}", zipcode="101", opened=EARLIER) for n in range(10)]
    calls += [record(f"few/{n}", zipcode="99999", opened=EARLIER) for n in range(9)]
    result = rows(
        rhythms.cluster_profiles(rhythms.build_hourly_profiles(staged(spark, calls)))
    )
    assert len(result) == len(hours) and all(
        row[1] == 10 and row[3] == 0 for row in result
    )
    assert len({row[2] for row in result}) == len(set(hours))


def test_injected_anomalies_are_detected_and_explained(warehouse, incidents):
    def make_incident(incident_id, **overrides):
        template_df = incidents.dropna().orderBy(INCIDENT_ID).limit(1)
        return template_df.withColumns({INCIDENT_ID: F.lit(incident_id), **overrides})

    year = F.expr("INTERVAL 365 DAYS")
    rare_values = dict.fromkeys(
        ("borough", AREA, "final_severity_level_code"), F.lit("X")
    )
    injected_df = (
        make_incident("plain")
        .union(make_incident("misplaced", **rare_values, policeprecinct=F.lit(-1)))
        .union(
            make_incident(
                "delayed", **{c: F.col(c) + year for c in (ON_SCENE_AT, CLOSED_AT)}
            )
        )
    )
    ranked_df = anomalies.audit_list(warehouse, incidents.union(injected_df))
    audit_rows = sorted(ranked_df.collect(), key=lambda row: row.audit_rank)
    assert [row.audit_rank for row in audit_rows] == list(
        range(1, incidents.count() + 4)
    )
    assert "SinglePartition" not in physical_plan(ranked_df)
    scores = [row.surprise_bits for row in audit_rows]
    assert scores == sorted(scores, reverse=True)
    top_anomalies = {row[INCIDENT_ID]: row for row in audit_rows[:120]}
    assert (
        "plain" not in top_anomalies
        and "X is rare for" in top_anomalies["misplaced"].finding
    )
    assert top_anomalies["delayed"].main_aspect in (
        "travel_time",
        "open_time",
        "reporting_error",
    )


@pytest.mark.parametrize(
    "job, estimate",
    [
        (call_outcomes.predict_response_seconds, "predicted_seconds"),
        (call_outcomes.predict_hospital_transport, "probability"),
        (forecast.forecast_daily_demand, "forecast_incidents"),
        (rhythms.cluster_zipcode_rhythms, "distance"),
        (anomalies.score_unusual_incidents, "surprise_bits"),
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, tmp_path, job, estimate):
    values = rows(job(spark, write_awkward_tables(tmp_path)), estimate)
    assert values and all(math.isfinite(value) and value >= 0 for (value,) in values)
