from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import assert_same_rows, day, run_sql, write_inputs
from tillwise.operators.sequences import item_index
from tillwise.sources import deliveries, duckdb_sql


def write_inputs_with_deliveries(folder: Path, days: list[int]) -> str:
    lines = [
        line for line in EDGE_CASE_TABLES["event_lines"] if line[2] in map(day, days)
    ]
    return write_inputs(
        folder, raw_events=EDGE_CASE_TABLES["raw_events"], event_lines=lines
    )


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("part-*")}


def test_preserves_csv_line_numbers_across_input_splits(
    spark, spark_conf, small_dir, tmp_path
):
    lines_by_file = defaultdict(list)
    for row in (
        pq.read_table(f"{small_dir}/event_lines.parquet").sort_by("line_no").to_pylist()
    ):
        lines_by_file[row["file_name"]].append(row["line"])
    (tmp_path / "inbox").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "inbox" / name).write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    spark_conf(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    result_df = deliveries.ingest_event_files(spark, f"{tmp_path}/inbox", csv_files="*")

    assert_same_rows(result_df.toArrow(), run_sql(duckdb_sql.INGESTED_LINES, small_dir))


def test_distinguishes_files_with_same_name_in_different_folders(spark, tmp_path):
    for folder, visitor in (("d 1+", 1), ("d2", 2)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "events.csv").write_text(
            f"5,{visitor},view,7,\n6,{visitor},view,7,\n"
        )

    deliveries.ingest_event_files(
        spark, str(tmp_path), f"{tmp_path}/out", csv_files="d2"
    )
    result_df = deliveries.ingest_event_files(
        spark, str(tmp_path), f"{tmp_path}/out", csv_files="d*/events.csv"
    )

    expected = [
        (f"{name}/events.csv", line_no, visitor)
        for name, visitor in (("d 1+", 1), ("d2", 2))
        for line_no in (1, 2)
    ]
    for df in (result_df, spark.read.parquet(f"{tmp_path}/out/ingested_events")):
        assert (
            sorted(df.select("file_name", "line_no", "visitorid").collect()) == expected
        )


def test_file_ingestion_is_idempotent(spark, odd_dir, tmp_path):
    out_dir = f"{tmp_path}/out"
    deliveries.ingest_event_files(
        spark, write_inputs_with_deliveries(tmp_path / "first", [31]), out_dir
    )
    result_rows = deliveries.ingest_event_files(spark, odd_dir, out_dir).collect()

    loaded = (
        spark.read.parquet(f"{out_dir}/ingested_events")
        .select("file_name", "line_no")
        .collect()
    )
    rejected = spark.read.parquet(f"{out_dir}/rejected_lines").collect()
    assert sorted(loaded) == sorted(
        row[:2] for row in result_rows if row.status == "ok"
    )
    assert sorted(rejected) == sorted(
        (*row[:3], row.raw_line) for row in result_rows if row.status != "ok"
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (deliveries.merge_event_deliveries, duckdb_sql.MERGED_EVENTS),
        (deliveries.refresh_item_day_features, duckdb_sql.REFRESHED_ITEM_DAYS),
    ],
    ids=["events", "features"],
)
def test_handles_incremental_and_duplicate_deliveries(
    spark, odd_dir, tmp_path, job, statement
):
    for run, days in enumerate([[31], [31, 32], [33], [35]]):
        result_df = job(
            spark,
            write_inputs_with_deliveries(tmp_path / f"run{run}", days),
            f"{tmp_path}/out",
        )

    assert_same_rows(result_df.toArrow(), run_sql(statement, odd_dir))


def test_merge_only_appends_to_partitions_with_new_events(spark, odd_dir, tmp_path):
    deliveries.merge_event_deliveries(
        spark, write_inputs_with_deliveries(tmp_path / "none", []), f"{tmp_path}/out"
    )
    before = get_data_file_mtimes(tmp_path / "out")

    deliveries.merge_event_deliveries(spark, odd_dir, f"{tmp_path}/out")

    after = get_data_file_mtimes(tmp_path / "out")
    assert before.items() <= after.items()
    assert {file.parent.name for file in after.keys() - before.keys()} == {
        f"date={day(n)}" for n in (9, 29, 30, 34)
    }


def test_merge_recovers_from_partial_write(spark, odd_dir, tmp_path):
    deliveries.merge_event_deliveries(spark, odd_dir, str(tmp_path))
    (tmp_path / "merged_events" / "_SUCCESS").unlink()
    for file in sorted(get_data_file_mtimes(tmp_path))[::2]:
        file.unlink()

    merged = deliveries.merge_event_deliveries(spark, odd_dir, str(tmp_path))

    assert_same_rows(merged.toArrow(), run_sql(duckdb_sql.MERGED_EVENTS, odd_dir))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            deliveries.refresh_item_day_features,
            "item_day_features",
            duckdb_sql.REFRESHED_ITEM_DAYS,
        ),
        (
            deliveries.upsert_item_properties,
            "property_history",
            duckdb_sql.UPSERTED_PROPERTIES,
        ),
    ],
    ids=["features", "properties"],
)
def test_upsert_is_restartable_and_idempotent(
    spark, odd_dir, tmp_path, job, table, statement
):
    job(spark, odd_dir, str(tmp_path))
    (tmp_path / table / "version=1" / "_SUCCESS").unlink()

    for _ in range(2):
        assert_same_rows(
            job(spark, odd_dir, str(tmp_path)).toArrow(), run_sql(statement, odd_dir)
        )


def test_extending_item_index_preserves_existing_indices(spark, odd_dir, tmp_path):
    expected_index = dict(item_index(spark, odd_dir, str(tmp_path)).collect())

    for run, (days, new_items) in enumerate(
        [([32], [600, 602]), ([32], []), ([31, 32], [601])]
    ):
        data_dir = write_inputs_with_deliveries(tmp_path / f"run{run}", days)
        extended = deliveries.extend_item_index(
            spark, data_dir, str(tmp_path), saved_index=f"{tmp_path}/item_index"
        )

        expected_index |= {
            item: item_idx
            for item_idx, item in enumerate(new_items, len(expected_index) + 1)
        }
        assert {
            row.itemid: row.item_idx for row in extended.collect()
        } == expected_index
