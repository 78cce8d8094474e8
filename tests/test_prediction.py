"""Test models against brute-force results and naive holdout baselines, and check for leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.sample_data import APRIL, JANUARY, Sources
from tests.support import assert_same_rows, connect_duckdb, run_reference_sql
from tiffin.equivalent_sql import load_equivalent_sql
from tiffin.prediction.delivery_time import delivery_time_model
from tiffin.prediction.demand import forecast_total_orders, restaurant_demand_forecast
from tiffin.prediction.features import TRAINING_END
from tiffin.prediction.ratings import courier_rating_adjusted, low_rating_model


def load_delivery_examples(input_dir: str):
    return connect_duckdb(input_dir).sql(load_equivalent_sql("delivery_examples")).df()


def test_adjusted_ratings_match_ten_backfitting_iterations(spark, messy_tables):
    pdf = load_delivery_examples(messy_tables)
    global_mean = pdf.rate.mean()
    effects = {"courier_id": 0.0, "restaurant_id": 0.0}
    for key, other_key in [
        ("courier_id", "restaurant_id"),
        ("restaurant_id", "courier_id"),
    ] * 10:
        residuals = (pdf.rate - global_mean - effects[other_key]).groupby(pdf[key])
        effects[key] = residuals.transform("sum") / (residuals.transform("size") + 5)
    by_courier = pdf.assign(adjusted=global_mean + effects["courier_id"]).groupby(
        "courier_id"
    )
    expected = [
        (courier_id, len(group), group.rate.mean(), group.adjusted.iloc[0])
        for courier_id, group in by_courier
    ]
    assert_same_rows(courier_rating_adjusted(spark, messy_tables), expected)


def test_delivery_time_mae_beats_median_baseline_by_20_percent(spark, large_tables):
    pdf = load_delivery_examples(large_tables).query("minutes >= 0")
    holdout_minutes = pdf[pdf.order_ts >= "2024-03-01"].set_index("delivery_id").minutes
    train_median = pdf[pdf.order_ts < "2024-03-01"].minutes.median()
    scored_pdf = (
        delivery_time_model(spark, large_tables).toPandas().set_index("delivery_id")
    )
    assert scored_pdf.actual_minutes.to_dict() == pytest.approx(
        holdout_minutes.to_dict()
    )
    mae = (scored_pdf.predicted_minutes - holdout_minutes).abs().mean()
    assert mae <= 0.8 * (holdout_minutes - train_median).abs().mean()


def test_low_rating_model_meets_auc_and_calibration_thresholds(spark, large_tables):
    holdout_pdf = load_delivery_examples(large_tables).query(
        "delivery_ts >= '2024-03-01'"
    )
    scored_pdf = low_rating_model(spark, large_tables).toPandas()
    assert dict(zip(scored_pdf.delivery_id, scored_pdf.is_low)) == dict(
        zip(holdout_pdf.delivery_id, holdout_pdf.rate <= 3)
    )
    n_positive = scored_pdf.is_low.sum()
    n_negative = (~scored_pdf.is_low).sum()
    rank_sum = scored_pdf.low_probability.rank()[scored_pdf.is_low].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.8
    assert scored_pdf.low_probability.mean() == pytest.approx(
        scored_pdf.is_low.mean(), abs=0.02
    )


def test_forecast_squared_error_beats_seasonal_naive_by_20_percent(spark, large_tables):
    counts = {
        row[:2]: row[2]
        for row in run_reference_sql("daily_closed_orders", large_tables)
    }
    rows = restaurant_demand_forecast(spark, large_tables).collect()
    assert len(rows) == 31 * len(
        {restaurant for restaurant, day in counts if str(day) < "2024-03-01"}
    )
    model_sse = naive_sse = 0
    for restaurant, day, actual, predicted in rows:
        assert actual == counts.get((restaurant, day), 0)
        naive_forecast = counts.get(
            (restaurant, day - timedelta(weeks=math.ceil(day.day / 7))), 0
        )
        model_sse += (predicted - actual) ** 2
        naive_sse += (naive_forecast - actual) ** 2
    assert model_sse <= 0.8 * naive_sse


def test_total_forecast_extrapolates_trend_and_weekly_seasonality():
    def order_count(day: int) -> int:
        return (100 + 5 * (day // 7)) * (3 if day % 7 == 2 else 1)

    forecast = forecast_total_orders(
        {day: order_count(day) for day in range(-45, 0)}, 14
    )
    assert forecast == pytest.approx([order_count(day) for day in range(14)])
    assert forecast_total_orders({}, 2) == [0, 0]


def test_total_forecast_is_robust_to_isolated_old_order(large_tables):
    daily_totals = Counter()
    for _, day, orders in run_reference_sql("daily_closed_orders", large_tables):
        daily_totals[(day - TRAINING_END.date()).days] += orders
    history = {day: orders for day, orders in daily_totals.items() if day < 0}
    for outlier_day in (-182, -700):
        ratio = sum(forecast_total_orders({**history, outlier_day: 1}, 31)) / sum(
            forecast_total_orders(history, 31)
        )
        assert ratio == pytest.approx(1, abs=0.005)


def test_short_noisy_history_produces_weak_trend():
    forecast = forecast_total_orders(
        dict(enumerate([3, 9, 2, 6, 1, 8, 4, 9, 3, 9, 4, 8, 5, 9], -14)), 28
    )
    assert 1 < sum(forecast[21:]) / sum(forecast[:7]) < 1.25


def test_forecast_uses_orders_from_previous_year(spark, tmp_path):
    sources = (
        Sources()
        .order("old", restaurant="old", order_date=datetime(2023, 1, 5))
        .order()
    )
    forecast_df = restaurant_demand_forecast(spark, sources.write(tmp_path))
    assert not forecast_df.where(
        "restaurant_id = 'old' AND predicted_orders > 0"
    ).isEmpty()


@pytest.mark.parametrize("model", [delivery_time_model, low_rating_model])
@pytest.mark.parametrize(
    "rates", [[], [5], [1, 5]], ids=["nothing", "one row", "two rows"]
)
def test_models_handle_empty_or_tiny_training_sets(spark, tmp_path, model, rates):
    sources = Sources().order("new").delivery("new", order_ts=APRIL, delivery_ts=APRIL)
    for rating in rates:
        sources.order(f"o{rating}").delivery(f"o{rating}", rate=rating)
    ((_, _, prediction),) = model(spark, sources.write(tmp_path)).collect()
    assert 0 <= prediction < math.inf


def write_scoring_tables(output_dir, **overrides: object) -> str:
    sources = Sources()
    for index in range(40):
        duration = timedelta(minutes=30 + index % 2 * 20 + index % 7)
        sources.order(f"o{index}", restaurant=f"r{index % 2}")
        sources.delivery(
            f"o{index}", delivery_ts=JANUARY + duration, rate=5 - index % 3
        )
    for key in ("r0", "r1", "unseen"):
        holdout_fields = {
            "order_ts": APRIL,
            "delivery_ts": APRIL + timedelta(hours=1),
            **overrides,
        }
        sources.order(key, restaurant=key).delivery(
            key, courier_id=key, **holdout_fields
        )
    return sources.write(output_dir)


@pytest.mark.parametrize(
    ("model", "outcome", "highest"),
    [
        (
            delivery_time_model,
            {"delivery_ts": APRIL + timedelta(hours=9), "rate": 1},
            60,
        ),
        (low_rating_model, {"rate": 1, "tip_sum": 500}, 1),
    ],
)
def test_predictions_cover_unseen_keys_without_target_leakage(
    spark, tmp_path, model, outcome, highest
):
    def collect_predictions(input_dir: str) -> dict:
        return {row[0]: row[2] for row in model(spark, input_dir).collect()}

    baseline = collect_predictions(write_scoring_tables(tmp_path / "usual"))
    perturbed = collect_predictions(write_scoring_tables(tmp_path / "other", **outcome))
    assert len(baseline) == 3 and all(
        0 < prediction < highest for prediction in baseline.values()
    )
    assert perturbed == pytest.approx(baseline)
