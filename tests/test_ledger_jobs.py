"""Tests for ledger report filters and lookups, and for diagnostics that have no reference SQL."""

import datetime as dt
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest

from tests.support import assert_same_rows, day, run_sql, write_inputs
from tillwise.operators import duckdb_sql, forecast_quality, sales

FILTERED_JOBS = {
    sales.business_insights: duckdb_sql.BUSINESS_INSIGHTS,
    sales.daily_sales_trend: duckdb_sql.DAILY_SALES_TREND,
    sales.item_deep_dive: duckdb_sql.ITEM_DEEP_DIVE,
    sales.category_deep_dive: duckdb_sql.CATEGORY_DEEP_DIVE,
    forecast_quality.forecast_accuracy: duckdb_sql.FORECAST_ACCURACY,
}
DEGENERATE_CASES = FILTERED_JOBS | {
    forecast_quality.forecast_quantile_confusion: duckdb_sql.FORECAST_QUANTILE_CONFUSION,
    forecast_quality.forecast_error_histograms: duckdb_sql.FORECAST_ERROR_HISTOGRAMS,
    forecast_quality.mape_by_forecast_quintile: duckdb_sql.MAPE_BY_FORECAST_QUINTILE,
    forecast_quality.sales_drift: duckdb_sql.SALES_DRIFT,
    sales.winter_category_ranking: duckdb_sql.FILTERED_CATEGORY_RANKING,
}


@pytest.mark.parametrize("job", FILTERED_JOBS, ids=lambda job: job.__name__)
def test_filters_are_applied_before_aggregation(spark, odd_dir, job):
    subquery = f"(FROM daily_ledger WHERE date BETWEEN '{day(2)}' AND '{day(44)}' AND categoryid IN (3, 4))"

    result = job(spark, odd_dir, start=day(2), end=day(44), categories=[3, 4])

    assert_same_rows(
        result.toArrow(),
        run_sql(FILTERED_JOBS[job].replace("daily_ledger", subquery), odd_dir),
    )


@pytest.mark.parametrize("job", DEGENERATE_CASES, ids=lambda job: job.__name__)
def test_handles_single_day_of_zero_sales_without_category_tree(spark, tmp_path, job):
    data_dir = write_inputs(
        tmp_path, daily_ledger=[(item, day(0), 1, 0.0, 0.0) for item in (1, 2)]
    )

    assert_same_rows(
        job(spark, data_dir).toArrow(), run_sql(DEGENERATE_CASES[job], data_dir)
    )


def test_rejects_start_date_after_end_date(spark, odd_dir):
    with pytest.raises(ValueError, match="lies after the end date"):
        sales.filtered_category_ranking(
            spark, odd_dir, start=dt.date(2025, 2, 2), end=dt.date(2025, 2, 1)
        )


def test_ranking_filters_by_category_unless_list_is_empty(spark, odd_dir):
    def get_ranked_category_ids(categories):
        ranking_df = sales.filtered_category_ranking(
            spark, odd_dir, None, None, categories
        ).orderBy("sales_rank")
        return [row.categoryid for row in ranking_df.collect()]

    assert get_ranked_category_ids([77, 4, 4]) == [4, 77]
    assert get_ranked_category_ids([]) == [3, 4, 1, 2, 5, 77]


def test_deep_dives_filter_by_item_or_category(spark, odd_dir):
    item_df = sales.item_deep_dive(spark, odd_dir, item=11)
    category_df = sales.category_deep_dive(spark, odd_dir, category=4)

    expected_item = run_sql(
        f"FROM ({duckdb_sql.ITEM_DEEP_DIVE}) WHERE itemid = 11", odd_dir
    )
    expected_category = run_sql(
        f"FROM ({duckdb_sql.CATEGORY_DEEP_DIVE}) WHERE categoryid = 4", odd_dir
    )
    assert_same_rows(item_df.toArrow(), expected_item)
    assert_same_rows(category_df.toArrow(), expected_category)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_qq_points_pair_residuals_with_normal_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = run_sql(duckdb_sql.FORECAST_PAIRS, data_dir).to_pylist()
    total = len(pairs)
    medians = [(rank - 0.3175) / (total + 0.365) for rank in range(1, total + 1)]
    if total:
        medians[0], medians[-1] = 1 - 0.5 ** (1 / total), 0.5 ** (1 / total)

    points = sorted(forecast_quality.residual_qq_points(spark, data_dir).collect())

    quantiles = [row.normal_quantile for row in points]
    assert [row.residual_rank for row in points] == list(range(1, total + 1))
    assert [row.residual for row in points] == sorted(
        pair["sales"] - pair["forecast"] for pair in pairs
    )
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(median) for median in medians], abs=1e-11
    )
    assert quantiles == [-quantile for quantile in reversed(quantiles)]


def test_normal_quantiles_are_accurate_for_extreme_tail_probabilities(spark):
    tails_df = spark.createDataFrame(
        [(tail,) for tail in np.geomspace(1e-16, 0.5, 200).tolist()], "tail double"
    )

    for row in forecast_quality.with_z_score(tails_df).collect():
        assert row.distance == pytest.approx(-NormalDist().inv_cdf(row.tail), abs=1e-13)


@pytest.mark.parametrize("total", [1, 3, 7])
def test_median_residual_has_zero_normal_quantile(spark, tmp_path, total):
    data_dir = write_inputs(tmp_path, daily_ledger=[(1, day(0), 1, 2.0, 1.0)] * total)

    points = sorted(forecast_quality.residual_qq_points(spark, data_dir).collect())

    assert str(points[total // 2].normal_quantile) == "0.0"


def test_sample_returns_all_rows_for_small_ledger(spark, odd_dir):
    expected = run_sql(
        f"SELECT itemid, date, sales, forecast FROM ({duckdb_sql.FORECAST_PAIRS})",
        odd_dir,
    )

    assert_same_rows(
        forecast_quality.forecast_scatter_sample(spark, odd_dir).toArrow(), expected
    )


def test_sample_is_unbiased_with_duplicates_and_independent_of_row_order(
    spark, tmp_path
):
    rows = [(item, day(item % 90), 1, float(item % 700), 1.0) for item in range(6000)]
    rows += [(-1, day(0), 1, 5.0, 5.0)] * 3000

    sample = forecast_quality.forecast_scatter_sample(
        spark, write_inputs(tmp_path / "a", daily_ledger=rows)
    ).collect()
    reversed_df = forecast_quality.forecast_scatter_sample(
        spark, write_inputs(tmp_path / "b", daily_ledger=rows[::-1])
    )

    population = [
        (item, date, amount, forecast) for item, date, _, amount, forecast in rows
    ]
    assert len(sample) == 500
    assert sorted(reversed_df.collect()) == sorted(sample)
    assert Counter(map(tuple, sample)) <= Counter(population)
    for column in range(3):
        sample_values, all_values = (
            np.sort([row[column] for row in data]) for data in (sample, population)
        )
        ecdfs = [
            np.searchsorted(data, all_values, side="right") / len(data)
            for data in (sample_values, all_values)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.08


def test_ranking_covers_all_dates_by_default(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, daily_ledger=[(1, day(0), 3, 10.0, 0.0), (1, day(180), 3, 5.0, 0.0)]
    )

    assert sales.filtered_category_ranking(spark, data_dir).first().total_sales == 15
    assert sales.winter_category_ranking(spark, data_dir).first().total_sales == 10


def test_longer_horizon_only_appends_rows_to_category_chart(spark, odd_dir):
    default_rows = set(sales.category_sales_chart(spark, odd_dir).collect())

    extended_rows = set(
        sales.category_sales_chart(spark, odd_dir, days=16, category=4).collect()
    )

    assert {row for row in default_rows if row.categoryid == 4} < extended_rows
    assert sorted(row.horizon for row in extended_rows - default_rows) == [15, 16]
