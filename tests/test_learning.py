"""Tests that models beat their baselines on held-out rows and do not leak future data."""

import random
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chargelake.crosscheck import statement
from chargelake.entities import hardware
from chargelake.entities.assets import get_in_scope_assets
from chargelake.entities.cases import get_recent_incidents
from chargelake.functions.parsing import read_time
from chargelake.functions.times import start_of_day, shift_month
from chargelake.learning.forecast import (
    forecast_lot_incidents,
    forecast_incidents_by_lot,
)
from chargelake.learning.incidents import learn_dispatch_need, learn_resolution_hours
from chargelake.learning.stations import (
    learn_asset_risk,
    learn_service_zones,
    predict_station_risk,
    assign_service_zones,
)
from chargelake.learning.symptoms import (
    discover_symptom_topics,
    learn_symptom_class,
    predict_classes,
    mine_keyword_rules,
)
from chargelake.rules import REPORTING_DATE
from chargelake.sources.extracts import Extracts
from tests.rough_data import write_extracts
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    run_sql,
    get_sample_dir,
)

MARCH_START = date(2026, 3, 1)
TEXT_SCHEMA = "id int, known_class string, text string"
MODELS = [
    learn_symptom_class,
    discover_symptom_topics,
    learn_resolution_hours,
    learn_dispatch_need,
    learn_asset_risk,
    learn_service_zones,
    forecast_lot_incidents,
]

# Name of the reference SQL query for each model's ground-truth (non-predicted) output columns.
FACTS_BY_MODEL = {
    learn_symptom_class: "known_symptom_classes",
    learn_resolution_hours: "actual_closing_hours",
    learn_dispatch_need: "actual_dispatches",
    learn_asset_risk: "actual_station_incidents",
    learn_service_zones: "mappable_posts",
    forecast_lot_incidents: "actual_lot_months",
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request) -> str:
    return get_sample_dir(request.param)


@pytest.mark.parametrize("model", FACTS_BY_MODEL, ids=lambda model: model.__name__)
def test_dirty_data_yields_ground_truth_and_prediction_for_every_row(
    spark, rough, model
):
    result = model(spark, rough)
    query = statement(FACTS_BY_MODEL[model])
    ground_truth_columns = run_sql(query, rough).column_names
    assert_matches_sql(result.select(*ground_truth_columns), query, rough)
    assert result.drop(*ground_truth_columns).toPandas().notna().all(axis=None)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_extracts_give_empty_results(spark, tmp_path, model):
    assert model(spark, write_extracts(tmp_path, {})).collect() == []


def test_symptom_classifier_beats_majority_class_baseline(spark, folder):
    result = learn_symptom_class(spark, folder).toPandas()
    labelled = result.dropna()
    accuracy = (labelled.known_class == labelled.predicted_class).mean()
    assert accuracy > labelled.known_class.value_counts(normalize=True).max() + 0.3
    assert result.confidence.between(0, 1).all()
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_classifier_uses_end_of_long_text_and_falls_back_to_known_class(spark):
    train = frame(
        spark,
        TEXT_SCHEMA,
        [(1, "b", "sem rede"), (2, "b", "sem rede"), (3, "a", "cabo preso")],
    )
    cases = frame(
        spark, TEXT_SCHEMA, [(4, None, "0 " * 20_000 + "cabo preso"), (5, None, "")]
    )
    predicted = predict_classes(train, cases)
    assert_rows_equal(predicted.select("id", "predicted_class"), [(4, "a"), (5, "b")])


def test_keyword_mining_finds_topics_and_ignores_boilerplate(spark):
    texts = [
        ("offline", "perda de rede"),
        ("cabo preso", "trinco não abre"),
        ("outro", "lixo no chão"),
    ]
    texts += [(None, "perda de rede")]
    rows = [
        (n, label, f"cliente indica: {text}.")
        for n, (label, text) in enumerate(texts * 6)
    ]
    rules = mine_keyword_rules(frame(spark, TEXT_SCHEMA, rows))
    assert_rows_equal(
        rules.select("keyword", "proposed_class", "is_new_class", "n_incidents"),
        [
            ("perda de rede", "offline", False, 6),
            ("lixo no chão", "lixo no chão", True, 6),
        ],
    )


def test_keyword_mining_finds_all_topics_including_unigrams_and_unlabelled(spark):
    # Generate synthetic topics.
    words = ["".join(letters) for letters in product("bcdfg", "aeio", "lmn")]
    topics = [word if n % 2 else f"{word} {word}x" for n, word in enumerate(words)]
    texts = [("outro" if n % 3 else None, topic) for n, topic in enumerate(topics)] * 6
    texts += [(label, "sem rede") for label in ("offline", "cabo preso")] * 100
    rows = [
        (n, label, f"cliente indica: {text}.") for n, (label, text) in enumerate(texts)
    ]
    rules = mine_keyword_rules(frame(spark, TEXT_SCHEMA, rows)).select(
        "keyword", "is_new_class"
    )
    assert_rows_equal(rules, [(topic, True) for topic in topics])


def test_confidence_is_not_inflated_by_overfitting(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(400)]
    train = frame(
        spark,
        TEXT_SCHEMA,
        [(n, rng.choice("ab"), text) for n, text in enumerate(texts)],
    )
    assert predict_classes(train, train).toPandas().confidence.mean() < 0.7


def test_forecast_trend_includes_oldest_month(spark):
    def compute_forecast(n_oldest: int) -> float:
        month_offsets = [-90] * n_oldest + list(range(-89, 0))
        rows = [
            ("a", str(shift_month(MARCH_START, offset))) for offset in month_offsets
        ]
        incidents = frame(spark, "asset_id string, create_date__c string", rows)
        stations = frame(spark, "asset_id string, lote bigint", [("a", 1)])
        return (
            forecast_incidents_by_lot(incidents, stations, MARCH_START).first().forecast
        )

    assert compute_forecast(50) < compute_forecast(1) - 0.01


def test_risk_model_trains_on_years_old_incidents(spark):
    ids = [str(number) for number in range(40)]
    stations = frame(
        spark, "asset_id string, installdate string", [(i, None) for i in [*ids, "x"]]
    )
    post_rows = [
        (i, i, "frail" if i == "x" or int(i) < 20 else "sturdy") for i in [*ids, "x"]
    ]
    posts = frame(
        spark,
        "asset_id string, eq_id string, brand_and_model_name__c string",
        post_rows,
    )
    incident_rows = [(i, "2019-05-05") for i in ids[:20]]
    incidents = frame(spark, "asset_id string, createddate string", incident_rows)
    scores = predict_station_risk(stations, posts, incidents, MARCH_START)
    risk_by_asset = dict(scores.select("asset_id", "risk").collect())
    assert risk_by_asset["x"] > 2 * risk_by_asset["39"]


def test_sample_incidents_yield_both_new_classes_and_new_keywords(spark, sample):
    topics = discover_symptom_topics(spark, sample).toPandas()
    assert set(topics.is_new_class) == {True, False}
    assert topics.keyword.is_unique


def test_resolution_hours_model_beats_training_median_baseline(spark, folder):
    median = run_sql(statement("median_log_hours"), folder)[0][0].as_py()
    result = learn_resolution_hours(spark, folder).toPandas().dropna()
    actual = np.log1p(result.actual_hours)
    predicted = np.log1p(result.predicted_hours)
    assert (actual - predicted).abs().mean() < 0.85 * (actual - median).abs().mean()


def test_dispatch_model_meets_auc_threshold_and_is_calibrated(spark, folder):
    result = learn_dispatch_need(spark, folder).toPandas()
    assert compute_roc_auc(result.dispatched, result.probability) > 0.68
    assert result.probability.mean() == pytest.approx(
        result.dispatched.mean(), abs=0.08
    )


def test_risk_model_meets_auc_threshold(spark, folder):
    result = learn_asset_risk(spark, folder).toPandas()
    assert compute_roc_auc(result.had_incident, result.risk) > 0.62


def test_risk_model_does_not_leak_future_incidents(spark, sample):
    source = Extracts(spark, sample)
    incidents = get_recent_incidents(source, REPORTING_DATE)
    with_future, without_future = (
        predict_station_risk(
            get_in_scope_assets(source), hardware.posts(source), history, MARCH_START
        ).select("asset_id", "risk")
        for history in (
            incidents,
            incidents.where(read_time("createddate") < start_of_day(MARCH_START)),
        )
    )
    assert_rows_equal(with_future, without_future)


def test_forecast_beats_prior_year_baseline(spark):
    result = forecast_lot_incidents(spark, get_sample_dir("sf0.1")).toPandas()
    error = (result.forecast - result.n_actual).abs().sum()
    assert error < 0.9 * (result.n_year_before - result.n_actual).abs().sum()


def test_forecast_extrapolates_linear_trend_and_ignores_future_incidents(spark):
    rows = [
        ("a", str(shift_month(MARCH_START, offset)))
        for offset in range(-6, 0)
        for _ in range(10 + offset)
    ]
    incidents = frame(
        spark, "asset_id string, create_date__c string", [*rows, ("a", "2026-04-09")]
    )
    stations = frame(spark, "asset_id string, lote bigint", [("a", None)])
    forecasts = forecast_incidents_by_lot(incidents, stations, MARCH_START).select(
        F.month("month_start"), "n_actual", "forecast"
    )
    assert_rows_equal(forecasts, [(3, 0, 10.0), (4, 1, 11.0), (5, 0, 12.0)])


def test_zones_are_compact_and_posts_are_assigned_to_nearest_centroid(spark, folder):
    result = learn_service_zones(spark, folder).toPandas()
    positions = result[["latitude", "longitude"]].to_numpy()
    assigned_centroids = result[["centre_latitude", "centre_longitude"]].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    squared_distances = ((positions - assigned_centroids) ** 2).sum(axis=1)
    assert len(centroids) == result.zone_no.nunique() <= 29
    assert (
        squared_distances
        <= ((positions[:, None] - centroids) ** 2).sum(axis=2).min(axis=1) + 1e-12
    ).all()
    assert (
        squared_distances.sum()
        < 0.05 * ((positions - positions.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "positions", [[(1.0, 2.0)] * 3, [(1.0, 2.0), (1.0, 2.0), (5.0, 6.0)]]
)
def test_each_position_is_a_centroid_when_zones_outnumber_positions(spark, positions):
    posts = frame(
        spark,
        "eq_id int, latitude double, longitude double",
        [(0, *p) for p in positions],
    )
    assert_rows_equal(
        assign_service_zones(posts, 29).select("centre_latitude", "centre_longitude"),
        positions,
    )
