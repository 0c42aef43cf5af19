"""However the rows are spread over files, batches and restarts, a live table must end up the same."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import EDGE_CASE_TABLES, RAW_EVENTS
from tests.support import assert_same_rows, millis, run_sql, write_rows
from tillwise.operators import duckdb_sql as operators_sql
from tillwise.operators.related_items import cooccurrence_recs
from tillwise.sources import duckdb_sql as sources_sql
from tillwise.streaming import duckdb_sql, live_tables

REFERENCE_QUERIES = {
    live_tables.stream_clean_events: sources_sql.CLEAN_EVENTS,
    live_tables.stream_event_volume: duckdb_sql.EVENT_VOLUME,
    live_tables.stream_item_counts: operators_sql.ITEM_DAY_COUNTS,
    live_tables.stream_sessions: duckdb_sql.BUCKETED_SESSIONS,
    live_tables.stream_visitor_histories: duckdb_sql.VISITOR_HISTORIES,
    live_tables.stream_live_recs: duckdb_sql.LIVE_RECS,
}


def write_inbox_file(
    inbox: Path, table: str, rows: list[tuple], modified_ms: int = millis(100)
) -> None:
    """Add one file to the inbox, by default with a later modification time than those before it."""
    inbox.mkdir(exist_ok=True)
    number = len(list(inbox.iterdir()))
    file = inbox / f"{table}_{number}.parquet"
    write_rows(file, table, rows)
    os.utime(file, (0, modified_ms // 1000 + number))


def delete_last_commit(out_dir: Path) -> None:
    """Leave things as a crash would: the last batch's output is written, but Spark has not recorded that."""
    for commits in out_dir.glob("progress/*/commits"):
        last = max(commits.glob("[0-9]*"), key=lambda file: int(file.name))
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
        last.unlink()


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_shuffled_resent_and_backdated_files_survive_a_crash(
    spark, odd_dir, tmp_path, job
):
    inbox = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    if job is live_tables.stream_live_recs:
        cooccurrence_recs(spark, odd_dir).write.parquet(f"{out_dir}/cooccurrence_recs")
    rows = random.Random(1).sample(RAW_EVENTS, len(RAW_EVENTS))

    write_inbox_file(inbox, "raw_events", rows[0::3])
    write_inbox_file(inbox, "raw_events", rows[1::3] + rows[0::6])
    job(spark, str(inbox), str(out_dir), files_per_batch=1)
    delete_last_commit(out_dir)
    # This file looks a month older than the others, as one that was moved in from an archive does.
    write_inbox_file(
        inbox, "raw_events", rows[2::3] + rows[::4], modified_ms=millis(70)
    )
    table = job(spark, str(inbox), str(out_dir), files_per_batch=1)

    assert_same_rows(table.toArrow(), run_sql(REFERENCE_QUERIES[job], odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        *REFERENCE_QUERIES,
        live_tables.stream_late_cutoff,
        live_tables.stream_settled_hours,
    ],
    ids=lambda job: job.__name__,
)
def test_a_run_before_the_first_file_gives_an_empty_table(
    spark, empty_dir, tmp_path, job
):
    (tmp_path / "inbox").mkdir()
    if job is live_tables.stream_live_recs:
        cooccurrence_recs(spark, empty_dir).write.parquet(
            f"{tmp_path}/out/cooccurrence_recs"
        )

    assert job(spark, f"{tmp_path}/inbox", f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize(
    "job",
    [live_tables.stream_item_counts, live_tables.stream_visitor_histories],
    ids=lambda job: job.__name__,
)
def test_a_small_batch_shuffles_no_more_when_history_grows_tenfold(
    spark, spark_conf, tmp_path, job
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    context = spark._jsc.sc()

    def shuffled_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    costs = []
    for history in (5_000, 50_000):
        inbox = tmp_path / f"inbox{history}"
        out_dir = f"{tmp_path}/out{history}"
        write_inbox_file(
            inbox,
            "raw_events",
            [
                (millis(row % 5, ms=row), row, "view", row, None)
                for row in range(history)
            ],
        )
        job(spark, str(inbox), out_dir)
        write_inbox_file(
            inbox,
            "raw_events",
            [(millis(row % 5, 1), row, "view", row, None) for row in range(100)],
        )
        before = shuffled_bytes()
        job(spark, str(inbox), out_dir)
        costs.append(shuffled_bytes() - before)

    assert 0 < costs[1] < 1.2 * costs[0]


def test_a_late_event_joins_two_sessions(spark, tmp_path):
    inbox = tmp_path / "inbox"
    out_dir = f"{tmp_path}/out"
    write_inbox_file(
        inbox,
        "raw_events",
        [(millis(0, hour), 1, "view", 10, None) for hour in (7, 10, 11)],
    )
    assert live_tables.stream_sessions(spark, str(inbox), out_dir).count() == 3

    write_inbox_file(
        inbox, "raw_events", [(millis(0, 10, 30), 1, "addtocart", 10, None)]
    )
    sessions = (
        live_tables.stream_sessions(spark, str(inbox), out_dir)
        .orderBy("session_start")
        .collect()
    )

    assert [(row.event_count, row.views, row.adds) for row in sessions] == [
        (1, 1, 0),
        (3, 2, 1),
    ]


def test_late_rows_are_the_same_when_batches_cut_through_deliveries(
    spark, odd_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    lines = EDGE_CASE_TABLES["event_lines"]
    write_inbox_file(inbox, "event_lines", lines[:3])
    write_inbox_file(inbox, "event_lines", lines[3:20])
    live_tables.stream_late_cutoff(spark, str(inbox), str(out_dir), files_per_batch=1)
    delete_last_commit(out_dir)
    write_inbox_file(inbox, "event_lines", lines[20:], modified_ms=millis(70))

    counts = live_tables.stream_late_cutoff(
        spark, str(inbox), str(out_dir), files_per_batch=1
    )

    assert_same_rows(counts.toArrow(), run_sql(duckdb_sql.LATE_ROWS_BY_DATE, odd_dir))
    late = (
        spark.read.parquet(f"{out_dir}/late_events")
        .select("file_name", "line_no")
        .collect()
    )
    assert sorted(late) == [("fourth.csv", 2), ("second.csv", 4)]


def test_a_longer_lateness_limit_lets_more_rows_in(spark, odd_dir):
    counts = live_tables.stream_late_cutoff(spark, odd_dir, lateness_hours=48).collect()

    assert sum(row.late_rows for row in counts) == 1


def test_a_delivery_out_of_order_stops_the_count(spark, tmp_path):
    lines = EDGE_CASE_TABLES["event_lines"]
    write_inbox_file(tmp_path / "inbox", "event_lines", lines[20:])
    write_inbox_file(tmp_path / "inbox", "event_lines", lines[:20])

    with pytest.raises(StreamingQueryException, match="came after that of"):
        live_tables.stream_late_cutoff(spark, f"{tmp_path}/inbox", files_per_batch=1)


def test_a_settled_hour_never_changes_and_every_event_is_accounted_for(spark, tmp_path):
    inbox = tmp_path / "inbox"
    out_dir = f"{tmp_path}/out"

    def statuses():
        hours = live_tables.stream_settled_hours(spark, str(inbox), out_dir).orderBy(
            "hour_start", "status"
        )
        return [(row.status, row.event_count) for row in hours.collect()]

    # The last event is made up to come from a clock that is a year ahead of its file, though not of today.
    write_inbox_file(
        inbox,
        "raw_events",
        [(millis(number, 10), 1, "view", 10, None) for number in (0, 0, 2, 465)],
    )
    assert statuses() == [("settled", 1), ("pending", 1), ("future", 1)]

    too_late = (millis(0, 10), 2, "view", 10, None)
    resent = (millis(2, 10), 1, "view", 10, None)
    write_inbox_file(
        inbox,
        "raw_events",
        [
            too_late,
            resent,
            *[(millis(number, 10), 2, "view", 10, None) for number in (2, 4)],
        ],
    )
    assert statuses() == [
        ("late", 1),
        ("settled", 1),
        ("settled", 2),
        ("pending", 1),
        ("future", 1),
    ]
    set_aside = spark.read.parquet(f"{out_dir}/unsettled_events").select(
        "outcome", "visitorid"
    )
    assert sorted(set_aside.collect()) == [("future", 1), ("late", 2)]
