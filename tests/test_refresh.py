"""Tests for the refresh pipelines, the configuration file and the CLI."""

import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    day,
    run_sql,
    write_csv_exports,
    write_inputs,
)
from tillwise.__main__ import main
from tillwise.operators import duckdb_sql as operators_sql
from tillwise.operators import sequences
from tillwise.plans import duckdb_sql, refresh
from tillwise.settings import Settings, load_settings
from tillwise.sources import cleaning


def test_interrupted_full_refresh_resumes_incomplete_stages(
    spark, small_dir, tmp_path, monkeypatch, caplog
):
    exports_dir = tmp_path / "exports"
    out_dir = tmp_path / "out"
    config_file = write_csv_exports(small_dir, exports_dir)
    caplog.set_level(logging.INFO, logger="tillwise")

    def run_and_list_stages():
        caplog.clear()
        table_sizes = refresh.full_refresh(
            spark, str(exports_dir), str(out_dir), config_file
        )
        assert_same_rows(
            table_sizes.toArrow(), run_sql(duckdb_sql.REFRESHED_TABLE_SIZES, small_dir)
        )
        return [
            record.args[0]
            for record in caplog.records
            if record.msg.startswith("Running")
        ]

    def raise_interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sequences, "recent_events", raise_interrupt)
        run_and_list_stages()
    model_stages = ["demand_model", "next_item_model"]
    store_stages = ["feature_store", "sequence_store"]
    assert run_and_list_stages() == [
        "numbered_sequences",
        "sequences",
        *model_stages,
        *store_stages,
    ]
    assert run_and_list_stages() == []
    assert (out_dir / "reports" / "demand_baseline.md").exists() and (
        out_dir / "reports" / "next_item.md"
    ).exists()

    (out_dir / "visitor_sequences" / "_SUCCESS").unlink()
    assert run_and_list_stages() == ["sequences", "next_item_model"]

    # A modified export reruns the pipeline from the first stage.
    (exports_dir / "raw_categories_0.csv").touch()
    monkeypatch.setattr(cleaning, "clean_events", raise_interrupt)
    with pytest.raises(InterruptedError):
        run_and_list_stages()


def test_missing_input_or_column_fails_before_writing(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in")
    pq.write_table(pa.table({"categoryid": [1]}), f"{data_dir}/raw_categories.parquet")

    with pytest.raises(FileNotFoundError, match="raw_events"):
        refresh.full_refresh(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")
    with pytest.raises(
        ValueError, match="raw_categories .* lacks the columns parentid"
    ):
        refresh.full_refresh(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_dashboard_refresh_filters_ledger_with_string_dates(spark, odd_dir, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", daily_ledger=EDGE_CASE_TABLES["daily_ledger"]
    )
    ledger = pq.read_table(f"{data_dir}/daily_ledger.parquet")
    pq.write_table(
        ledger.set_column(1, "date", ledger["date"].cast(pa.string())),
        f"{data_dir}/daily_ledger.parquet",
    )
    config_file = tmp_path / "config.toml"
    config_file.write_text(
        f"[dashboard]\nstart = {day(2)}\nend = {day(44)}\ncategories = [3, 4]\n"
    )
    out_dir = f"{tmp_path}/out"

    refresh.dashboard_refresh(spark, odd_dir, out_dir)
    tables = refresh.dashboard_refresh(
        spark, data_dir, out_dir, str(config_file), sequences_dir=out_dir
    ).collect()

    filtered_sql = f"(FROM daily_ledger WHERE date BETWEEN '{day(2)}' AND '{day(44)}' AND categoryid IN (3, 4))"
    all_pairs_sql = (
        f"SELECT itemid, date, sales, forecast FROM ({operators_sql.FORECAST_PAIRS})"
    )
    assert len(tables) == 14
    for name, tab, row_count in tables:
        query = (
            all_pairs_sql
            if name == "forecast_scatter_sample"
            else getattr(operators_sql, name.upper())
        )
        actual = spark.read.parquet(f"{out_dir}/dashboard/{tab}/{name}").toArrow()
        assert_same_rows(
            actual, run_sql(query.replace("daily_ledger", filtered_sql), odd_dir)
        )
        assert actual.num_rows == row_count


def test_example_config_matches_defaults():
    example = load_settings(str(Path(__file__).parents[1] / "config.example.toml"))

    assert repr(example).replace("[", "(").replace("]", ")") == repr(Settings())


@pytest.mark.parametrize("text", ["[feature]\n", "[features]\nrolling_window = [3]\n"])
def test_unknown_setting_raises(tmp_path, text):
    (tmp_path / "config.toml").write_text(text)

    with pytest.raises(ValueError, match="unknown"):
        load_settings(f"{tmp_path}/config.toml")


def test_cli_passes_options_and_writes_result(spark, odd_dir, tmp_path):
    main(
        [
            "daily_sales_trend",
            odd_dir,
            "--out-dir",
            str(tmp_path),
            "--start",
            str(day(44)),
            "--categories",
            "[4]",
        ]
    )
    main(["clean_categories", odd_dir, "--out-dir", str(tmp_path)])

    trend_df = spark.read.parquet(f"{tmp_path}/daily_sales_trend")
    assert sorted(row.date for row in trend_df.collect()) == [day(44), day(45)]
    assert (tmp_path / "clean_categories" / "_SUCCESS").exists()
