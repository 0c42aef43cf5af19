"""Tests against hand-computed results, to catch mistakes shared by a job and its reference SQL query."""

import math

import pytest
from tests.support import day, millis, write_inputs
from tillwise.operators import (
    catalog,
    demand,
    features,
    forecast_quality,
    related_items,
    sales,
)


def test_cooccurrence_doubles_forward_weights_and_decays_with_distance(spark, tmp_path):
    visits = {1: [10, 20, 30, 20], 2: [20, 10]}
    events = [
        (millis(ms=i), visitor, "view", item, None)
        for visitor in visits
        for i, item in enumerate(visits[visitor])
    ]

    matrix = related_items.cooccurrence_matrix(
        spark, write_inputs(tmp_path, raw_events=events)
    ).collect()

    assert {
        (row.itemid, row.other_item): row.weight for row in matrix
    } == pytest.approx(
        {
            (10, 20): 2 / 2 + 2 / 4 + 1 / 2,
            (10, 30): 2 / 3,
            (20, 10): 1 / 2 + 2 / 2,
            (20, 30): 2 / 2,
            (30, 10): 1 / 3,
            (30, 20): 1 / 2 + 2 / 2,
        }
    )


def test_forecast_applies_seasonality_to_damped_trend(spark, tmp_path):
    # The level is 20 and the trend is 10 per day with a ledger entry.
    ledger = [
        (1, day(offset), 3, amount, 0.0)
        for offset, amount in ((0, 10.0), (1, 20.0), (5, 30.0))
    ]

    rows = sales.item_forecast_14d(
        spark, write_inputs(tmp_path, daily_ledger=ledger), days=8
    ).collect()

    forecasts = {row.date: row.forecast for row in rows}
    assert sorted(forecasts) == [day(offset) for offset in range(6, 14)]
    assert [forecasts[day(offset)] for offset in (6, 7, 13)] == pytest.approx(
        [21, 22 * 1.11727472, 28]
    )


def test_smoothing_does_not_leak_future_data(spark, tmp_path):
    purchases = [(0, 1), (0, 1), (0, 1), (0, 2), (1, 2)]
    events = [
        (millis(offset, ms=i), 1, "transaction", item, None)
        for i, (offset, item) in enumerate(purchases)
    ]
    properties = [(millis(0), item, "categoryid", "5") for item in (1, 2)]

    smoothed_df = features.past_only_smoothing(
        spark, write_inputs(tmp_path, raw_events=events, raw_properties=properties)
    )

    # The 7-day sums are 3 and 1 on day 0, then 2 on day 1, so the category mean is 2 on both days.
    assert {
        (row.itemid, row.date): row.sales_sm_7d for row in smoothed_df.collect()
    } == pytest.approx({(1, day(0)): 13 / 6, (2, day(0)): 11 / 6, (2, day(1)): 12 / 6})


def test_time_folds_use_expanding_training_window(spark, tmp_path):
    # 14 days of sales yield samples for the first seven, so each block covers a single date.
    events = [(millis(offset), 1, "transaction", 1, None) for offset in range(14)]

    rows = demand.demand_time_folds(
        spark, write_inputs(tmp_path, raw_events=events)
    ).collect()

    for fold in range(1, 6):
        dates = {"train": [], "validation": []}
        for row in sorted(row for row in rows if row.fold == fold):
            dates[row.role].append(row.date)
        assert dates == {
            "train": [day(n) for n in range(fold + 1) for _ in range(3)],
            "validation": [day(fold + 1)],
        }


def test_sales_drift_computes_psi_over_baseline_deciles(spark, tmp_path):
    # Each baseline decile holds 10% of the rows. The lowest now holds 11 of 20, and the forecasts have not drifted.
    baseline = [(1, day(0), 1, float(value), float(value)) for value in range(1, 11)]
    recent = [
        (1, day(60), 1, float(value if copy else 1), float(value))
        for value in range(1, 11)
        for copy in (0, 1)
    ]

    rows = forecast_quality.sales_drift(
        spark, write_inputs(tmp_path, daily_ledger=baseline + recent)
    ).collect()

    assert sorted({round(row.psi, 9) for row in rows}) == pytest.approx(
        [0, 0.45 * math.log(5.5) + 0.45 * math.log(2)]
    )


def test_item_attributes_use_first_or_latest_snapshot(spark, tmp_path):
    history = [
        (millis(0), 1, "price", "n5"),
        (millis(7), 1, "price", "n6"),
        (millis(7), 1, "categoryid", "9"),
    ]
    data_dir = write_inputs(tmp_path, raw_properties=history)

    assert catalog.item_attributes(spark, data_dir).collect() == [(1, 6.0, 9)]
    assert catalog.item_attributes(spark, data_dir, which="first").collect() == [
        (1, 5.0, 9)
    ]
