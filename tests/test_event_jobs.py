"""Tests for event job options, output files and approximations not covered by the SQL parity tests."""

import json
import math

import pytest

from tests.support import (
    assert_same_rows,
    millis,
    run_sql,
    write_csv_exports,
    write_inputs,
)
from tillwise.operators import (
    catalog,
    duckdb_sql,
    exploration,
    features,
    related_items,
    sequences,
    sessions,
)

# Each case is (job, options, reference SQL, string replacements that apply those options to the SQL).
VARIANTS = {
    "session gap": (
        sessions.sessionize_events,
        {"gap_minutes": 2},
        duckdb_sql.SESSIONIZED_EVENTS,
        {"30 MIN": "2 MIN"},
    ),
    "daily limit": (
        sessions.bot_filter,
        {"daily_limit": 5},
        duckdb_sql.EVENTS_WITHOUT_BOTS,
        {"10000": "5"},
    ),
    "eligibility rules": (
        sessions.eligible_events_filter,
        {"min_events": 3, "require_category": False, "drop_duplicates": False},
        duckdb_sql.ELIGIBLE_EVENTS,
        {
            ">= 5": ">= 3",
            "events JOIN": "events LEFT JOIN",
            "WHERE categoryid IS NOT NULL": "",
            "DISTINCT": "",
        },
    ),
    "salted days": (
        catalog.events_asof_attributes,
        {"events_per_shard": 2},
        duckdb_sql.EVENTS_ASOF_ATTRIBUTES,
        {},
    ),
    "one per category": (
        related_items.diversified_recs,
        {"per_category": 1},
        duckdb_sql.DIVERSIFIED_RECS,
        {"<= 2": "<= 1"},
    ),
}


@pytest.mark.parametrize("variant", VARIANTS)
def test_non_default_options_match_reference_sql(spark, small_dir, odd_dir, variant):
    job, options, query, replacements = VARIANTS[variant]
    for old, new in replacements.items():
        assert query.count(old) == 1
        query = query.replace(old, new)

    for data_dir in (small_dir, odd_dir):
        assert_same_rows(
            job(spark, data_dir, **options).toArrow(), run_sql(query, data_dir)
        )


@pytest.mark.parametrize(
    "sizes",
    [[1, 1], [2, 2, 2], [3], [2, 9, 16], [1] * 19 + [4, 31], list(range(2, 103))],
)
def test_histogram_bin_edges_are_exact(spark, tmp_path, sizes):
    rows = [
        (millis(ms=step), visitor, "view", 1, None)
        for visitor, size in enumerate(sizes)
        for step in range(size)
    ]
    data_dir = write_inputs(tmp_path, raw_events=rows)

    visitor_histogram = exploration.visitor_activity_histogram(spark, data_dir)
    session_histogram = sessions.session_length_histogram(spark, data_dir)

    assert_same_rows(
        visitor_histogram.toArrow(),
        run_sql(duckdb_sql.VISITOR_ACTIVITY_HISTOGRAM, data_dir),
    )
    assert_same_rows(
        session_histogram.toArrow(),
        run_sql(duckdb_sql.SESSION_LENGTH_HISTOGRAM, data_dir),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_audience_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT period, count(DISTINCT visitorid) AS unique_visitors, count(DISTINCT itemid) AS unique_items
        FROM (SELECT *, unnest([strftime(timestamp, '%Y-%m-%d'), strftime(timestamp, '%Y-%m'), 'all']) AS period
              FROM ({duckdb_sql.CLEAN_EVENTS}))
        GROUP BY period ORDER BY period
    """

    estimates = sorted(exploration.approx_audience_counts(spark, data_dir).collect())

    for estimate, exact in zip(
        estimates, run_sql(query, data_dir).to_pylist(), strict=True
    ):
        assert estimate.period == exact["period"]
        assert estimate[1:] == pytest.approx(
            (exact["unique_visitors"], exact["unique_items"]), rel=0.03
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_gap_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    gaps = sorted(run_sql(duckdb_sql.EVENT_GAPS, data_dir)["seconds"].to_pylist())

    estimates = exploration.approx_gap_quantiles(spark, data_dir).collect()

    assert [(row.percentile, row.gaps) for row in estimates] == [
        (pct, len(gaps)) for pct in (50, 95, 99) if gaps
    ]
    for row in estimates:
        min_rank = max(math.floor(len(gaps) * (row.percentile / 100 - 0.0011)), 1)
        max_rank = min(
            math.ceil(len(gaps) * (row.percentile / 100 + 0.0011)), len(gaps)
        )
        assert gaps[min_rank - 1] <= row.seconds <= gaps[max_rank - 1]


def test_overview_reads_csv_and_writes_chart_tables(spark, small_dir, tmp_path):
    write_csv_exports(small_dir, tmp_path)

    overview_df = exploration.raw_event_overview(
        spark, str(tmp_path), f"{tmp_path}/out", csv_files="raw_events_*.csv"
    )

    assert_same_rows(
        overview_df.toArrow(), run_sql(duckdb_sql.RAW_EVENT_OVERVIEW, small_dir)
    )
    summary = (tmp_path / "out" / "reports" / "raw_event_overview.md").read_text()
    for chart in (
        "daily_event_volume",
        "hour_weekday_matrix",
        "visitor_activity_histogram",
        "event_gap_histogram",
    ):
        chart_df = spark.read.parquet(f"{tmp_path}/out/{chart}")
        assert_same_rows(
            chart_df.toArrow(), run_sql(getattr(duckdb_sql, chart.upper()), small_dir)
        )
        assert chart in summary


def test_profile_report_covers_events_sessions_and_popularity(spark, odd_dir, tmp_path):
    exploration.clean_layer_profile(spark, odd_dir, str(tmp_path))

    report = (tmp_path / "reports" / "clean_layer_profile.md").read_text()
    (funnel,) = run_sql(duckdb_sql.SESSION_FUNNEL, odd_dir).to_pylist()
    assert f"| sessions | {funnel['sessions']} |" in report
    assert "| event | removefromcart | 1 |" in report
    assert all(
        f"## {title}" in report
        for title in ("Session length histogram", "Top items", "Long tail summary")
    )


def test_features_use_configured_windows_lags_and_smoothing(spark, odd_dir, tmp_path):
    config_file = tmp_path / "config.toml"
    config_file.write_text(
        "[features]\nrolling_windows = [2]\nsales_lags = [1]\nsales_smoothing = 0.0\n"
    )

    df = features.forecast_features(spark, odd_dir, str(tmp_path), str(config_file))

    assert [
        name for name in df.columns if name.startswith(("sales_sum", "sales_lag"))
    ] == [
        "sales_sum_2d",
        "sales_sum_7d",
        "sales_lag_1d",
        "sales_lag_dow",
    ]
    for row in df.collect():
        assert row.sales_sum_2d == row.sales + row.sales_lag_1d
        assert row.sales_sm_7d == (None if row.categoryid is None else row.sales_sum_7d)


def test_sequences_use_configured_max_length_and_saved_item_index(
    spark, odd_dir, tmp_path
):
    config_file = tmp_path / "config.toml"
    config_file.write_text("[features]\nmax_sequence_length = 3\n")

    df = sequences.reco_sequences(spark, odd_dir, str(tmp_path), str(config_file))

    assert_same_rows(
        df.toArrow(),
        run_sql(duckdb_sql.RECO_SEQUENCES.replace("<= 50", "<= 3"), odd_dir),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/item_index").toArrow(),
        run_sql(duckdb_sql.ITEM_INDEX, odd_dir),
    )


def test_item_index_is_exported_as_json(spark, odd_dir, tmp_path):
    index_df = sequences.item_index(spark, odd_dir, str(tmp_path))

    lines = [
        line
        for file in (tmp_path / "item_index_json").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert {
        entry["itemid"]: entry["item_idx"] for entry in map(json.loads, lines)
    } == dict(index_df.collect())


def test_last_item_recs_filter_by_visitor(spark, odd_dir):
    recs_df = related_items.visitor_last_item_recs(spark, odd_dir, visitor=5)

    expected = run_sql(
        f"FROM ({duckdb_sql.VISITOR_LAST_ITEM_RECS}) WHERE visitorid = 5", odd_dir
    )
    assert_same_rows(recs_df.drop("first_items").toArrow(), expected)
    steps = run_sql(
        f"FROM ({duckdb_sql.SEQUENCE_STEPS}) WHERE visitorid = 5 AND step <= 10 ORDER BY step",
        odd_dir,
    )
    assert recs_df.first().first_items == steps["itemid"].to_pylist()


def test_category_paths_have_no_depth_limit(spark, tmp_path):
    hierarchy = [
        (category, category - 1 if category else None) for category in range(600)
    ]

    paths = catalog.category_paths(
        spark, write_inputs(tmp_path, raw_categories=hierarchy)
    ).collect()

    assert all(row.path == list(range(row.categoryid + 1)) for row in paths)
    assert len(paths) == 600
