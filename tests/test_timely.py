"""Tests that watermarked streams match their batch equivalents across restarts and keep their state bounded."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, millis, run_sql, write_inputs
from tests.test_streaming import write_inbox_file, delete_last_commit
from tillwise.streaming import duckdb_sql, timely

REFERENCE_QUERIES = {
    timely.stream_closed_sessions: duckdb_sql.CLOSED_SESSIONS,
    timely.stream_active_items: duckdb_sql.ACTIVE_ITEM_CHANGES,
    timely.stream_timely_events: duckdb_sql.ON_TIME_EVENTS,
}


def build_delivery_lines(
    day_offset: int, events: list[tuple], suffix: str = ""
) -> list[tuple]:
    """Build the ``event_lines`` rows of one day's delivery from (timestamp, visitor, item) tuples."""
    csv_lines = [
        f"{ts},{visitor},{['view', 'addtocart', 'transaction'][ts % 7 % 3]},{item},"
        for ts, visitor, item in events
    ]
    return [
        (f"{day_offset}{suffix}.csv", line_no, day(day_offset), line)
        for line_no, line in enumerate(csv_lines)
    ]


def generate_deliveries(num_days: int) -> list[list[tuple]]:
    """Generate daily deliveries of the previous day's events, plus late, duplicate, future-dated and invalid rows."""
    rng = random.Random(1)
    deliveries = []
    previous_events = []
    for day_offset in range(1, num_days + 1):
        timestamps = [
            millis(day_offset - 1, ms=rng.randrange(86_400_000)) for _ in range(60)
        ]
        timestamps += [
            millis(day_offset - rng.randint(2, 4), ms=rng.randrange(86_400_000))
            for _ in range(20)
        ]
        # The item ID range shifts each day, so older items become inactive.
        events = [
            (ts, rng.randrange(3), day_offset + rng.randrange(3))
            for ts in [*timestamps, millis(day_offset + 50), -1]
        ]
        deliveries.append(
            build_delivery_lines(
                day_offset, rng.sample(events + events[:5] + previous_events[:10], 87)
            )
        )
        previous_events = events
    return deliveries


def test_restarts_preserve_results_and_state_stays_bounded(spark, tmp_path):
    inbox = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    deliveries = generate_deliveries(40)

    state_row_counts = []
    for start, end in [(0, 10), (10, 11), (11, 40)]:
        write_inbox_file(inbox, "event_lines", sum(deliveries[start:end], []))
        results = {
            job: job(spark, str(inbox), str(out_dir)) for job in REFERENCE_QUERIES
        }
        checkpoint_dirs = [
            f"{out_dir}/progress/{job.__name__.removeprefix('stream_')}"
            for job in REFERENCE_QUERIES
        ]
        state_row_counts.append(
            [
                spark.read.format("statestore").load(path).count()
                for path in checkpoint_dirs
            ]
        )
        if start == 0:
            delete_last_commit(out_dir)

    data_dir = write_inputs(tmp_path / "all", event_lines=sum(deliveries, []))
    for job, result_df in results.items():
        assert_same_rows(result_df.toArrow(), run_sql(REFERENCE_QUERIES[job], data_dir))
    assert all(
        0 < final < 1.5 * initial
        for initial, final in zip(state_row_counts[0], state_row_counts[-1])
    )

    report = (
        spark.read.parquet(f"{out_dir}/delivery_report")
        .toPandas()
        .set_index("delivered_on")
    )
    assert (report.sum(axis=1) == 87).all() and len(report) == 40
    dropped_counts = dict(
        spark.read.parquet(f"{out_dir}/dropped_lines")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert dropped_counts == {
        reason: report[f"{reason}_rows"].sum()
        for reason in ("late", "future", "invalid")
    }
    assert report.accepted_rows.sum() == results[timely.stream_timely_events].count()
    assert report.repeated_rows.min() > 0


def test_split_delivery_and_crash_between_stages_lose_no_data(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    # The first part of the last delivery jumps ahead in event time. The rest still uses the cutoff from earlier
    # deliveries, so it may duplicate or add an old event, even for an item that the first part has just expired.
    files = [
        build_delivery_lines(1, [(0, 1, 9), (millis(0, 10), 1, 1)]),
        build_delivery_lines(2, [(millis(0, 10), 1, 1), (millis(1, 9), 1, 2)])
        + build_delivery_lines(20, [(millis(19), 1, 3)]),
        build_delivery_lines(
            20,
            [
                (millis(1, 9), 1, 2),
                (millis(1, 8), 1, 2),
                (millis(19), 1, 3),
                (millis(15, 9), 1, 2),
            ],
            "b",
        ),
    ]

    def raise_interrupt(*_):
        raise InterruptedError

    write_inbox_file(inbox, "event_lines", files[0])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            type(spark.range(1)), "dropDuplicatesWithinWatermark", raise_interrupt
        )
        timely.stream_timely_events(spark, str(inbox), out_dir)
    for lines in files[1:]:
        write_inbox_file(inbox, "event_lines", lines)
        changes_df = timely.stream_active_items(spark, str(inbox), out_dir)

    data_dir = write_inputs(tmp_path / "all", event_lines=sum(files, []))
    assert_same_rows(
        changes_df.toArrow(), run_sql(duckdb_sql.ACTIVE_ITEM_CHANGES, data_dir)
    )
    events_df = timely.stream_timely_events(spark, str(inbox), out_dir)
    assert_same_rows(events_df.toArrow(), run_sql(duckdb_sql.ON_TIME_EVENTS, data_dir))
    assert max(spark.read.parquet(f"{out_dir}/delivery_report").collect()) == (
        day(20),
        3,
        2,
        0,
        0,
        0,
        2,
    )


def test_item_state_is_bucketed_and_evicts_inactive_items(spark, tmp_path):
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    deliveries = generate_deliveries(14)
    deliveries[2] += build_delivery_lines(
        3, [(millis(2, 12, ms=item), 1, 2**60 + item) for item in range(300)], "b"
    )

    state_bytes = []
    for batch in (deliveries[:5], deliveries[5:]):
        write_inbox_file(inbox, "event_lines", sum(batch, []))
        changes_df = timely.stream_active_items(
            spark, str(inbox), out_dir, item_buckets=2
        )
        states = (
            spark.read.format("statestore")
            .load(f"{out_dir}/progress/active_items")
            .collect()
        )
        assert len(states) <= 2
        state_bytes.append(
            sum(len(state.value.groupState.item_days) for state in states)
        )

    data_dir = write_inputs(tmp_path / "all", event_lines=sum(deliveries, []))
    assert_same_rows(
        changes_df.toArrow(), run_sql(duckdb_sql.ACTIVE_ITEM_CHANGES, data_dir)
    )
    assert 0 < state_bytes[1] < state_bytes[0] / 5


def test_session_gap_and_lateness_boundaries_are_millisecond_exact(spark, tmp_path):
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")

    def run_and_collect_sessions():
        sessions_df = timely.stream_closed_sessions(
            spark, str(inbox), out_dir, gap_minutes=10, lateness_hours=2
        )
        return sorted(
            sessions_df.select(
                "visitorid", F.unix_millis("session_start"), "event_count"
            ).collect()
        )

    # With a max event time of 12:10, an event at 10:10 is still on time and could extend a session from 10:00.
    initial_events = [
        (millis(0, 10), 1, 1),
        (millis(0, 10, 0, -1), 2, 1),
        (millis(0, 12, 10), 3, 1),
    ]
    write_inbox_file(inbox, "event_lines", build_delivery_lines(0, initial_events))
    assert run_and_collect_sessions() == [(2, millis(0, 10, 0, -1), 1)]

    delayed_events = [
        (millis(0, 10, 10), 1, 1),
        (millis(0, 10, 10, -1), 2, 1),
        (millis(0, 10, 20, 1), 1, 1),
    ]
    write_inbox_file(
        inbox,
        "event_lines",
        build_delivery_lines(1, [*delayed_events, (millis(0, 14), 4, 1)]),
    )
    assert run_and_collect_sessions() == [
        (1, millis(0, 10), 2),
        (1, millis(0, 10, 20, 1), 1),
        (2, millis(0, 10, 0, -1), 1),
    ]

    with pytest.raises(ValueError, match="new output folder"):
        timely.stream_closed_sessions(spark, str(inbox), out_dir, gap_minutes=10)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_empty_inbox_returns_empty_table(spark, tmp_path, job):
    assert job(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
