"""Streaming jobs that use a lateness threshold to keep state bounded, so they can run indefinitely.

Each job reads ``event_lines*.parquet`` from the input directory and processes the files added since its last run with
the same output directory. Jobs that share that directory also share the first two stages and must run sequentially.

1. Each line is checked against the maximum event time of earlier deliveries. Rejected lines are stored with a reason.
2. On-time events are deduplicated using expiring state and appended to ``timely_events``.
3. The session and item counter jobs stream from that table, each with its own watermark and state.

Spark's watermark advances with every micro-batch and silently drops rows. Here it is used only to evict state, and is
held back so that it never drops a row accepted by the first stage. Results do not depend on how deliveries are batched.
"""

from __future__ import annotations

import datetime as dt
import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwise.functions.item_groups import rows_before, mark_group_starts
from tillwise.operators.sessions import SESSION_GAP_MINUTES
from tillwise.sources.cleaning import event_rejection_reason, to_utc_date, valid_events
from tillwise.sources.deliveries import LINE_KEY, parse_event_lines
from tillwise.sources.schemas import (
    CLEAN_EVENTS_SCHEMA,
    DAY_MS,
    EVENT_COLUMNS,
    EVENT_LINES_SCHEMA,
    HOUR_MS,
    MINUTE_MS,
)
from tillwise.sources.storage import (
    glob_paths,
    new_run_dir,
    read_json_record,
    clone_session,
    write_json_record,
)
from tillwise.streaming.live_tables import NO_FILE_AGE_LIMIT_OPTIONS

# Pickle the state function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep state on disk in RocksDB, and merge session windows before the shuffle to limit skew from crawlers.
# Values already set on the Spark session take precedence.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# ``arrival`` is the ID of the micro-batch that ingested a line. If a delivery spans several micro-batches, an on-time
# event is ``overtaken`` when it is more than the lateness threshold behind the maximum event time of the earlier ones.
ON_TIME_EVENTS_SCHEMA = (
    f"{CLEAN_EVENTS_SCHEMA}, delivered_on date, arrival int, overtaken boolean"
)
EVENT_TYPE_BY_COUNTER = {"views": "view", "adds": "addtocart", "sales": "transaction"}
COUNTER_NAMES = ["event_count", *EVENT_TYPE_BY_COUNTER]
COUNTERS_SCHEMA = "event_count bigint, views bigint, adds bigint, sales bigint"
CLOSED_SESSIONS_SCHEMA = f"visitorid bigint, session_start timestamp, session_end timestamp, {COUNTERS_SCHEMA}"
ITEM_CHANGES_SCHEMA = f"delivered_on date, itemid bigint, {COUNTERS_SCHEMA}, arrival int, previous array<bigint>"


def stream_timely_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness_hours: float = 24,
) -> DataFrame:
    """Deduplicate on-time events and append them to ``timely_events``, each with its first delivery date.

    A row is 'future' if it is timestamped after its delivery date, and 'late' if it is more than ``lateness_hours``
    behind the maximum event time of all earlier deliveries. Future, late and invalid rows go to ``dropped_lines``, and
    ``delivery_report`` accounts for all rows of every delivery. An event stays in the deduplication state until any
    duplicate of it would be rejected as late.

    A run may process several deliveries or only part of one. A delivery older than one already processed would change
    which rows were late, so it fails the job.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_timely_events")
    lateness_ms = round(lateness_hours * HOUR_MS)
    _pin_setting(spark, f"{out_dir}/intake/lateness_hours", lateness_hours)
    session = _create_streaming_session(spark)

    lines = (
        session.readStream.schema(EVENT_LINES_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(f"{data_dir}/event_lines*.parquet")
    )
    classify_batch = partial(_classify_raw_lines, out_dir, lateness_ms)
    _run_until_caught_up(
        parse_event_lines(lines).writeStream.foreachBatch(classify_batch),
        out_dir,
        "intake",
    )
    arrival_stats = _read_arrival_stats(spark, out_dir)

    # Spark drops rows at or before the watermark, which starts at zero, so shift event time forward by 1 ms.
    candidates = (
        session.readStream.schema(ON_TIME_EVENTS_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(f"{out_dir}/intake/candidates/*")
        .withColumn("clock", F.timestamp_millis(F.unix_millis("timestamp") + 1))
        .withWatermark("clock", "0 seconds")
    )
    # A query's watermark is the minimum across its inputs. This input emits no rows but holds the watermark at the
    # current delivery's lateness cutoff, preserving the state needed to deduplicate the rest of that delivery.
    watermark_hold = (
        session.readStream.schema("newest_before_ms bigint")
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .json(f"{out_dir}/intake/tallies/*")
        .select(
            F.timestamp_millis(F.coalesce("newest_before_ms", F.lit(0))).alias("clock")
        )
        .withWatermark("clock", f"{lateness_ms} milliseconds")
        .where(F.unix_millis("clock") < 0)
    )
    events = candidates.unionByName(
        watermark_hold, allowMissingColumns=True
    ).dropDuplicatesWithinWatermark(EVENT_COLUMNS)
    _run_until_caught_up(
        events.drop("clock").writeStream.foreachBatch(partial(_append_events, out_dir)),
        out_dir,
        "timely_events",
    )
    write_json_record(
        spark,
        f"{out_dir}/intake/deduplicated_arrivals",
        arrival_stats[-1]["arrival"] + 1 if arrival_stats else 0,
    )

    _write_delivery_report(spark, out_dir, arrival_stats)
    batch_dirs = glob_paths(spark, f"{out_dir}/timely_events/batch=*")
    return (
        spark.read.schema(ON_TIME_EVENTS_SCHEMA)
        .parquet(*batch_dirs)
        .select(*EVENT_COLUMNS, "delivered_on")
    )


def stream_closed_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: float = SESSION_GAP_MINUTES,
    lateness_hours: float = 24,
) -> DataFrame:
    """Append each session to ``closed_sessions`` exactly once, as soon as no on-time event can change it.

    A session closes when the maximum event time is more than the session gap plus the lateness threshold past its last
    event. Open sessions stay in state for the next run, and closed ones are evicted. Each run assumes that the
    deliveries it reads are complete. If more of a delivery arrives later, its ``overtaken`` events could belong to
    sessions already emitted, so they are excluded here and counted in ``delivery_report``.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_closed_sessions")
    table_dir = f"{out_dir}/closed_sessions"
    _pin_setting(spark, f"{out_dir}/intake/gap_minutes", gap_minutes)

    # Spark closes a session when the watermark reaches its end; the extra millisecond makes that comparison strict.
    sessions = (
        _read_on_time_events_stream(spark, data_dir, out_dir, lateness_hours)
        .where(~F.col("overtaken"))
        .withColumn("millis", F.unix_millis("timestamp"))
        .withWatermark(
            "timestamp", f"{round(lateness_hours * HOUR_MS) + 1} milliseconds"
        )
        .groupBy(
            "visitorid",
            F.session_window(
                "timestamp", f"{round(gap_minutes * MINUTE_MS)} milliseconds"
            ),
        )
        .agg(
            F.timestamp_millis(F.min("millis")).alias("session_start"),
            F.timestamp_millis(F.max("millis")).alias("session_end"),
            F.count("*").alias("event_count"),
            *[
                F.count_if(F.col("event") == event).alias(name)
                for name, event in EVENT_TYPE_BY_COUNTER.items()
            ],
        )
        .drop("session_window")
    )
    _run_until_caught_up(
        sessions.writeStream.format("parquet").option("path", table_dir),
        out_dir,
        "closed_sessions",
    )
    return spark.read.schema(CLOSED_SESSIONS_SCHEMA).parquet(table_dir)


def stream_active_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_days: int = 7,
    lateness_hours: float = 24,
    item_buckets: int = 1024,
) -> DataFrame:
    """Maintain per-item counts over a sliding window and append each delivery's changes to ``active_items``.

    State holds each item's daily counts for the last ``window_days`` event dates. When an item's last date expires, a
    row of zeros is emitted and the item is evicted. Each task pre-aggregates its events, so even a hot item reaches the
    state function as only a few rows.

    Calling the state function costs far more than summing an item's counts, so items are hashed into ``item_buckets``
    buckets, each updated as a unit. The bucket count affects only performance; a few thousand active items per bucket
    works well. An event-time timeout fires when a bucket's oldest date expires, even if the delivery contains none of
    its items.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_active_items")
    table_dir = f"{out_dir}/active_items"
    _pin_setting(spark, f"{out_dir}/intake/window_days", window_days)
    _pin_setting(spark, f"{out_dir}/intake/item_buckets", item_buckets)
    events = _read_on_time_events_stream(spark, data_dir, out_dir, lateness_hours)
    window = _ItemSlidingWindow(_read_arrival_stats(spark, out_dir), window_days)

    changes = (
        events.select(
            "itemid",
            "arrival",
            "delivered_on",
            F.unix_date(to_utc_date("timestamp")).alias("day"),
            F.lit(1).alias("event_count"),
            *[
                (F.col("event") == event).cast("int").alias(name)
                for name, event in EVENT_TYPE_BY_COUNTER.items()
            ],
        )
        .mapInArrow(
            _sum_counters_per_batch,
            f"itemid bigint, arrival int, delivered_on date, day int, {COUNTERS_SCHEMA}",
        )
        .withColumn(
            "leaves_at",
            F.timestamp_millis(
                (F.col("day").cast("bigint") + window_days + 1) * DAY_MS
            ),
        )
        .withWatermark("leaves_at", f"{window_days} days")
        .withColumn("bucket", F.pmod(F.xxhash64("itemid"), item_buckets))
        .groupBy("bucket")
        .applyInPandasWithState(
            window.advance,
            ITEM_CHANGES_SCHEMA,
            "item_days binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    _run_until_caught_up(
        changes.writeStream.format("parquet").option("path", table_dir),
        out_dir,
        "active_items",
    )

    # A delivery split across micro-batches has one row per part, so compute the net change across all of them.
    return (
        spark.read.schema(ITEM_CHANGES_SCHEMA)
        .parquet(table_dir)
        .groupBy("delivered_on", "itemid")
        .agg(
            F.min_by("previous", "arrival").alias("before"),
            F.max_by(F.array(*COUNTER_NAMES), "arrival").alias("after"),
        )
        .where(F.col("before") != F.col("after"))
        .select(
            "delivered_on",
            "itemid",
            *[
                F.col("after")[index].alias(name)
                for index, name in enumerate(COUNTER_NAMES)
            ],
        )
    )


# Streaming query helpers


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    return clone_session(spark, STREAM_DEFAULTS | spark.conf.getAll)


def _run_until_caught_up(
    writer: DataStreamWriter, out_dir: str, checkpoint_name: str
) -> None:
    """Run a streaming query until it has processed all available data."""
    query = (
        writer.option("checkpointLocation", f"{out_dir}/progress/{checkpoint_name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _pin_setting(spark: SparkSession, path: str, value: float) -> None:
    """Persist a setting on first use and reject later changes, which would invalidate existing state."""
    pinned_value = read_json_record(spark, path)
    if pinned_value is None:
        write_json_record(spark, path, value)
    elif pinned_value != value:
        raise ValueError(
            f"This stream was started with {path} at {pinned_value}. For {value}, take a new output folder."
        )


def _read_on_time_events_stream(
    spark: SparkSession, data_dir: str, out_dir: str, lateness_hours: float
) -> DataFrame:
    stream_timely_events(spark, data_dir, out_dir, lateness_hours)
    reader = (
        _create_streaming_session(spark)
        .readStream.schema(ON_TIME_EVENTS_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
    )
    return reader.parquet(f"{out_dir}/timely_events/batch=*")


# Classification and reporting. Stats hold a few numbers per delivery and arrival, so they grow with time, not volume.


def _read_arrival_stats(spark: SparkSession, out_dir: str) -> list[dict]:
    paths = glob_paths(spark, f"{out_dir}/intake/tallies/*")
    return [stats for path in paths for stats in read_json_record(spark, path) or []]


def _classify_raw_lines(
    out_dir: str, lateness_ms: int, lines: DataFrame, arrival: int
) -> None:
    """Split a micro-batch into rejected lines and candidates. Its stats file is written last, as a commit marker."""
    spark = lines.sparkSession
    stats_path = f"{out_dir}/intake/tallies/{arrival:09}.json"
    if read_json_record(spark, stats_path) is not None:
        return
    prior_stats = _read_arrival_stats(spark, out_dir)
    last_stats = (
        prior_stats[-1]
        if prior_stats
        else {"delivered_on": "", "newest_before_ms": None, "newest_ms": 0}
    )
    is_behind_watermark = F.col("timestamp") < last_stats["newest_ms"] - lateness_ms

    end_of_day_ms = (F.unix_date("delivered_on").cast("bigint") + 1) * DAY_MS
    rejection_reason = F.when(event_rejection_reason().isNotNull(), "invalid").when(
        F.col("timestamp") >= end_of_day_ms, "future"
    )
    lines = lines.withColumn("reason", rejection_reason).persist()
    max_event_times = (
        lines.groupBy("delivered_on")
        .agg(F.max(F.when(F.col("reason").isNull(), F.col("timestamp"))))
        .collect()
    )

    stats_by_delivery = {}
    for delivered_on, max_event_ms in sorted(max_event_times):
        if str(delivered_on) < last_stats["delivered_on"]:
            raise ValueError(
                f"The delivery of {delivered_on} came after that of {last_stats['delivered_on']} was judged."
            )
        last_stats = stats_by_delivery[delivered_on] = {
            "arrival": arrival,
            "delivered_on": str(delivered_on),
            "newest_before_ms": last_stats[
                (
                    "newest_before_ms"
                    if str(delivered_on) == last_stats["delivered_on"]
                    else "newest_ms"
                )
            ],
            "newest_ms": max(last_stats["newest_ms"], max_event_ms or 0),
            "rows": {},
        }
    map_args = [
        F.lit(value)
        for day, stats in stats_by_delivery.items()
        for value in (str(day), stats["newest_before_ms"])
    ]
    cutoff_ms = (
        F.create_map(*map_args).cast("map<string, bigint>")[
            F.col("delivered_on").cast("string")
        ]
        - lateness_ms
    )
    classified = lines.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("timestamp") < cutoff_ms, "late"))
    )

    rejected_lines = classified.where(F.col("reason").isNotNull()).select(
        "delivered_on", *LINE_KEY, "reason", "line"
    )
    rejected_lines.write.mode("overwrite").parquet(
        f"{out_dir}/dropped_lines/arrival={arrival}"
    )

    # Streaming deduplication keeps an arbitrary row among duplicates in the same batch. Each batch must therefore
    # contain only the first occurrence, even if an interrupted run left earlier arrivals pending. Deduplicating here
    # also keeps a heavily duplicated row from skewing a single task.
    on_time_lines = classified.where(F.col("reason").isNull()).withColumn(
        "overtaken", is_behind_watermark
    )
    candidates = (
        valid_events(on_time_lines, "delivered_on", "overtaken")
        .groupBy(*EVENT_COLUMNS, "overtaken")
        .agg(
            F.min("delivered_on").alias("delivered_on"), F.lit(arrival).alias("arrival")
        )
    )
    for pending_arrival in range(
        read_json_record(spark, f"{out_dir}/intake/deduplicated_arrivals") or 0, arrival
    ):
        pending_events = spark.read.schema(ON_TIME_EVENTS_SCHEMA).parquet(
            f"{out_dir}/intake/candidates/{pending_arrival}"
        )
        is_duplicate = [
            candidates[name].eqNullSafe(pending_events[name]) for name in EVENT_COLUMNS
        ]
        candidates = candidates.join(pending_events, is_duplicate, "left_anti")
    candidates.write.mode("overwrite").parquet(f"{out_dir}/intake/candidates/{arrival}")

    for delivered_on, reason, row_count in (
        classified.groupBy("delivered_on", "reason").count().collect()
    ):
        stats_by_delivery[delivered_on]["rows"][reason or "timely"] = row_count
    write_json_record(spark, stats_path, list(stats_by_delivery.values()))
    lines.unpersist()


def _append_events(out_dir: str, events: DataFrame, batch_id: int) -> None:
    spark = events.sparkSession
    batch_dir = f"{out_dir}/timely_events/batch={batch_id}"
    if glob_paths(spark, f"{batch_dir}/_SUCCESS"):
        # Downstream queries track these files by name, so a replay must not rewrite them.
        # The batch still has to run to update the deduplication state.
        events.write.mode("overwrite").format("noop").save()
    else:
        events.write.mode("overwrite").parquet(batch_dir)
    events_by_delivery = (
        spark.read.schema(ON_TIME_EVENTS_SCHEMA)
        .parquet(batch_dir)
        .groupBy(F.col("delivered_on").cast("string"))
    )
    counts = events_by_delivery.agg(F.count("*"), F.count_if("overtaken")).collect()
    write_json_record(spark, f"{out_dir}/intake/accepted/{batch_id}.json", counts)


def _write_delivery_report(
    spark: SparkSession, out_dir: str, arrival_stats: list[dict]
) -> None:
    """Write ``delivery_report``. The duplicate count is the number of on-time rows minus accepted rows."""
    totals = defaultdict(Counter)
    for stats in arrival_stats:
        totals[stats["delivered_on"]].update(
            stats["rows"], repeated=stats["rows"].get("timely", 0)
        )
    for path in glob_paths(spark, f"{out_dir}/intake/accepted/*"):
        for delivered_on, accepted_count, overtaken_count in read_json_record(
            spark, path
        ):
            totals[delivered_on].update(
                accepted=accepted_count,
                overtaken=overtaken_count,
                repeated=-accepted_count,
            )

    report = {"delivered_on": pa.array(map(dt.date.fromisoformat, totals), pa.date32())}
    for category in ("accepted", "repeated", "late", "future", "invalid", "overtaken"):
        report[f"{category}_rows"] = pa.array(
            [counts[category] for counts in totals.values()], pa.int64()
        )
    report = spark.createDataFrame(pa.table(report))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/delivery_report")


# Item counters


def _sum_counters_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_cols = [name for name in batch.schema.names if name not in COUNTER_NAMES]
        sums = (
            pa.table(batch)
            .group_by(key_cols, use_threads=False)
            .aggregate([(name, "sum") for name in COUNTER_NAMES])
        )
        yield from sums.select(
            key_cols + [f"{name}_sum" for name in COUNTER_NAMES]
        ).rename_columns(key_cols + COUNTER_NAMES).to_batches()


def _sum_counters_by_key(*arrays: np.ndarray) -> np.ndarray:
    """Sum the counters, grouped and sorted by the first two columns: (item, day) or (item, step)."""
    rows = np.vstack(arrays)
    rows = rows[np.lexsort([rows[:, 1], rows[:, 0]])]
    group_starts = np.flatnonzero(mark_group_starts(rows[:, 0], rows[:, 1]))
    return np.hstack(
        [rows[group_starts, :2], np.add.reduceat(rows[:, 2:], group_starts)]
    )


class _ItemSlidingWindow:
    """Sliding window shared by all items. Each step is an (arrival, delivery) pair with the latest event day so far.

    A row's event time is the end of the day on which it expires from the window, and the watermark delay is the window
    length. The watermark is therefore the end of the latest event day, and drops only rows outside the window.
    """

    def __init__(self, arrival_stats: list[dict], window_days: int):
        self.window_days = window_days
        self.steps = [
            (stats["arrival"], dt.date.fromisoformat(stats["delivered_on"]))
            for stats in arrival_stats
        ]
        self.latest_days = [stats["newest_ms"] // DAY_MS for stats in arrival_stats]

    def _leaves_at_step(self, days: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.latest_days, days + self.window_days)

    def advance(
        self, _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Advance a bucket through all steps known to be complete, and yield the item counts that changed.

        Rows of ``daily_counts`` are (item, day, *counters), and rows of ``changes`` are (item, step, *counters).
        """
        daily_counts = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, 2 + len(COUNTER_NAMES))
        # Use the last emitted counts as the baseline, at step -1.
        changes = daily_counts.copy()
        changes[:, 1] = -1

        current_step = bisect_left(
            self.latest_days, state.getCurrentWatermarkMs() // DAY_MS - 1
        )
        for batch in () if state.hasTimedOut else batches:
            rows = np.column_stack(
                [
                    batch[name].to_numpy(np.int64)
                    for name in ("itemid", "day", *COUNTER_NAMES)
                ]
            )
            arrivals = zip(batch["arrival"].tolist(), batch["delivered_on"].tolist())
            steps = np.array(
                [bisect_left(self.steps, arrival) for arrival in arrivals], np.int64
            )
            current_step = steps.max(initial=current_step)
            in_window = steps < self._leaves_at_step(rows[:, 1])
            daily_counts = _sum_counters_by_key(daily_counts, rows[in_window])
            changes = _sum_counters_by_key(
                changes, np.column_stack([rows[:, 0], steps, rows[:, 2:]])[in_window]
            )
        steps = self._leaves_at_step(daily_counts[:, 1])
        changes = _sum_counters_by_key(
            changes,
            np.column_stack([daily_counts[:, 0], steps, -daily_counts[:, 2:]])[
                steps <= current_step
            ],
        )
        daily_counts = daily_counts[steps > current_step]

        if len(daily_counts):
            state.update((daily_counts.tobytes(),))
            state.setTimeoutTimestamp(
                (int(daily_counts[:, 1].min()) + self.window_days + 1) * DAY_MS - 1
            )
        else:
            state.remove()

        item_ids, steps, deltas = changes[:, 0], changes[:, 1], changes[:, 2:]
        previous_counts = deltas.cumsum(axis=0) - deltas
        previous_counts -= previous_counts[
            np.arange(len(item_ids)) - rows_before(item_ids)
        ]
        is_changed = (steps >= 0) & deltas.any(axis=1)
        if is_changed.any():
            arrivals, delivery_dates = zip(
                *[self.steps[step] for step in steps[is_changed]]
            )
            yield pd.DataFrame(
                {
                    "delivered_on": delivery_dates,
                    "itemid": item_ids[is_changed],
                    **dict(
                        zip(COUNTER_NAMES, (previous_counts + deltas)[is_changed].T)
                    ),
                    "arrival": arrivals,
                    "previous": previous_counts[is_changed].tolist(),
                }
            )
