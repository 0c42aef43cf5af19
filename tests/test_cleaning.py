import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_rows import MAX_VALID_MS, RAW_EVENTS
from tests.support import (
    assert_same_rows,
    millis,
    run_sql,
    write_csv_exports,
    write_inputs,
)
from tillwise.sources import cleaning, duckdb_sql


def test_extracts_first_number_from_property_values(spark, tmp_path):
    expected_values = {
        "n12.500": 12.5,
        "-8 x 2": -8,
        "6.": 6,
        "4,90": 4,
        "7e2": 7,
        "48-99": 48,
        "a-.5": 5,
    }
    rows = [
        (millis(), item, "price", text)
        for item, text in enumerate([*expected_values, "n/a", ""])
    ]

    cleaned = cleaning.clean_properties(
        spark, write_inputs(tmp_path, raw_properties=rows)
    )

    assert {row.itemid: row.value for row in cleaned.collect()} == dict(
        enumerate(expected_values.values())
    )


def test_valid_timestamp_range_is_inclusive(spark, tmp_path):
    rows = [
        (timestamp, 1, "view", 1, None)
        for timestamp in (-1, 0, MAX_VALID_MS, MAX_VALID_MS + 1)
    ]

    events = cleaning.clean_events(spark, write_inputs(tmp_path, raw_events=rows))

    dates = sorted(
        row[0] for row in events.select(cleaning.to_utc_date("timestamp")).collect()
    )
    assert dates == [dt.date(1970, 1, 1), dt.date(2262, 4, 11)]


def test_events_are_written_in_timestamp_order(spark, spark_conf, small_dir, tmp_path):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    cleaning.clean_events(spark, small_dir, str(tmp_path))

    files = sorted((tmp_path / "clean_events").glob("part-*"))
    timestamps = [
        timestamp
        for file in files
        for timestamp in pq.read_table(file)["timestamp"].to_pylist()
    ]
    assert len(files) > 1
    assert timestamps == sorted(timestamps)


def by_date(statement: str) -> str:
    return f"SELECT *, timestamp::DATE AS date FROM ({statement})"


def test_rerun_overwrites_tables_and_summaries(spark, small_dir, odd_dir, tmp_path):
    cleaning.clean_all_sources(spark, small_dir, str(tmp_path))
    cleaning.clean_all_sources(spark, odd_dir, str(tmp_path))

    for table, statement in {
        "clean_events": by_date(duckdb_sql.CLEAN_EVENTS),
        "clean_properties": by_date(duckdb_sql.CLEAN_PROPERTIES),
        "clean_categories": duckdb_sql.CLEAN_CATEGORIES,
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}").toArrow(),
            run_sql(statement, odd_dir),
        )
    summaries = {
        file.name: file.read_text() for file in (tmp_path / "reports").glob("*.md")
    }
    assert sorted(summaries) == [
        "cleaning_categories.md",
        "cleaning_events.md",
        "cleaning_properties.md",
    ]
    assert f"| rows_before | {len(RAW_EVENTS)} |" in summaries["cleaning_events.md"]


def test_csv_and_parquet_inputs_produce_same_result(spark, small_dir, tmp_path):
    config_file = write_csv_exports(small_dir, tmp_path / "exports")

    report = cleaning.clean_all_sources(
        spark, f"{tmp_path}/exports", f"{tmp_path}/out", config_file
    )

    assert_same_rows(report.toArrow(), run_sql(duckdb_sql.CLEANING_REPORT, small_dir))
    properties = spark.read.parquet(f"{tmp_path}/out/clean_properties")
    assert_same_rows(
        properties.toArrow(), run_sql(by_date(duckdb_sql.CLEAN_PROPERTIES), small_dir)
    )


def test_treats_non_numeric_category_ids_as_null(spark, tmp_path):
    # The malformed IDs are synthetic.
    Path(tmp_path, "tree.csv").write_text(
        "categoryid,parentid\n1,none\n2,1\nunknown,1\n3,\n"
    )

    tree = cleaning.clean_categories(spark, str(tmp_path), csv_files="tree.csv")

    assert sorted(map(tuple, tree.collect())) == [(1, -1), (2, 1), (3, -1)]


def test_rejects_csv_with_swapped_columns(spark, tmp_path):
    Path(tmp_path, "tree.csv").write_text("parentid,categoryid\n1,2\n")

    with pytest.raises(Exception, match="CSV header does not conform to the schema"):
        cleaning.clean_categories(spark, str(tmp_path), csv_files="tree.csv")


def test_quarantined_and_clean_counts_sum_to_input_count(spark, odd_dir):
    dropped_count = sum(
        row.dropped_rows for row in cleaning.quarantine_events(spark, odd_dir).collect()
    )

    assert dropped_count + cleaning.clean_events(spark, odd_dir).count() == len(
        RAW_EVENTS
    )
