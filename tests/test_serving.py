"""Tests for serving forecasts and recommendations from saved models, table lookups and the daily refresh."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import assert_same_rows, day, millis, run_sql, write_inputs
from tillwise.operators import duckdb_sql, orders, related_items
from tillwise.plans import refresh
from tillwise.plans.duckdb_sql import METRICS_BEFORE_AND_AFTER
from tillwise.sources import cleaning
from tillwise.streaming.duckdb_sql import VISITOR_HISTORIES

VISITS = {1: [10, 20], 2: [10, 20], 3: [10], 4: [30]}
EVENTS = [
    (millis(ms=i), visitor, "view", item, None)
    for visitor in VISITS
    for i, item in enumerate(VISITS[visitor])
]


def test_cold_start_recs_rank_same_category_items_first(spark, tmp_path):
    properties = [(millis(0), item, "categoryid", "7") for item in (30, 40)]

    recs = related_items.cold_start_item_recs(
        spark, write_inputs(tmp_path, raw_events=EVENTS, raw_properties=properties)
    )

    expected = [(40, 1, 30, "category"), (40, 2, 10, "popular"), (40, 3, 20, "popular")]
    assert sorted(recs.filter(F.col("itemid") == 40).collect()) == expected


def test_daily_refresh_resumes_after_interruption_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh.SequenceStore, "update", raise_interrupt)
        refresh.daily_refresh(spark, odd_dir, str(tmp_path))
    model_mtimes = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "models").rglob("*")
    }

    resumed_metrics = refresh.daily_refresh(spark, odd_dir, str(tmp_path)).toArrow()
    rerun_metrics = refresh.daily_refresh(spark, odd_dir, str(tmp_path)).toArrow()

    assert_same_rows(resumed_metrics, run_sql(METRICS_BEFORE_AND_AFTER, odd_dir))
    assert_same_rows(
        rerun_metrics.drop(["value_before"]), resumed_metrics.drop(["value_before"])
    )
    assert model_mtimes == {
        file: file.stat().st_mtime_ns for file in (tmp_path / "models").rglob("*")
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines")
    assert rejected_df.count() == rejected_df.distinct().count() > 0
    assert not spark.read.parquet(f"{tmp_path}/demand_forecasts").isEmpty()
    visitors = run_sql(
        f"SELECT DISTINCT visitorid FROM ({duckdb_sql.MERGED_EVENTS})", odd_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/served_recs").select("visitorid").toArrow(),
        visitors,
    )


def test_order_kpis_filter_by_date_range_and_point_in_time_category(
    spark, odd_dir, tmp_path
):
    out_dir = str(tmp_path)
    cleaning.clean_events(spark, odd_dir, out_dir, by_date=True)
    cleaning.clean_properties(spark, odd_dir, out_dir, by_date=True)

    kpis_df = orders.build_order_kpis(
        spark, out_dir, out_dir, day(2), day(20), categories=[4]
    )

    filtered_sql = f"FROM ({duckdb_sql.EVENTS_ASOF_ATTRIBUTES}) WHERE categoryid = 4"
    query = duckdb_sql.DAILY_ORDER_KPIS.replace(
        duckdb_sql.EVENTS_ASOF_ATTRIBUTES, filtered_sql
    )
    expected = run_sql(
        f"FROM ({query}) WHERE date BETWEEN '{day(2)}' AND '{day(20)}'", odd_dir
    )
    assert_same_rows(kpis_df.toArrow(), expected)
    assert max(expected["date"].to_pylist()) == day(9)
