"""Streaming jobs that update tables incrementally as event files arrive.

Each job streams ``raw_events*.parquet`` (or ``event_lines*.parquet``) from the input directory, processes the files
added since its last run with the same output directory, and returns its table. Schedule it as often as the table should
be refreshed. ``files_per_batch`` splits a large backlog into several micro-batches.

Most of these tables accept arbitrarily late events, and a duplicate may arrive weeks after the original. A watermark
would drop such events, and without one Spark's state store would grow without bound, so state is kept in Parquet
instead. Events are deduplicated once into ``live_clean_events``, and the aggregation jobs stream new files from that
table; those that share an output directory must therefore run sequentially. Results are stored in versioned tables,
with each batch's changed rows upserted as one version. A batch reads only the partitions and keys that it affects. A
replayed batch reads the same state as its first attempt and overwrites that attempt's version, so every job has
exactly-once semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.order_statistics import ensure_window_group_limit
from tillwise.operators.features import COUNT_COLUMNS, aggregate_item_days
from tillwise.operators.related_items import recommend_related
from tillwise.operators.sequences import (
    MAX_LENGTH,
    get_recent_distinct_events,
    visitor_sequences,
)
from tillwise.operators.sessions import (
    SESSION_GAP_MINUTES,
    build_activity_spans,
    summarize_sessions,
)
from tillwise.sources.cleaning import to_utc_date, valid_events
from tillwise.sources.deliveries import parse_event_lines
from tillwise.sources.schemas import (
    CLEAN_EVENTS_SCHEMA,
    DAY_MS,
    EVENT_COLUMNS,
    EVENT_LINES_SCHEMA,
    HOUR_MS,
    MINUTE_MS,
    RAW_EVENTS_SCHEMA,
)
from tillwise.sources.storage import (
    VersionedUpsertTable,
    append_missing_rows,
    glob_paths,
    new_run_dir,
)

# Effectively unlimited, so a single micro-batch processes all pending files.
UNLIMITED_FILES_PER_TRIGGER = 2**31 - 1
# By default Spark ignores new files modified over a week before the latest one, which would skip a moved backlog.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
# Tables that grow over time are partitioned into periods of this many days; per-visitor tables into hash buckets.
PERIOD_DAYS = 14
VISITOR_BUCKETS = 16

EVENT_VOLUME_SCHEMA = (
    "window_hours int, window_start timestamp, event string, event_count bigint"
)
ITEM_COUNTS_SCHEMA = "itemid bigint, date date, views bigint, adds bigint, sales bigint"
SESSIONS_SCHEMA = (
    "visitorid bigint, session_start timestamp, session_end timestamp, "
    "event_count bigint, views bigint, adds bigint, sales bigint, band string"
)
HISTORIES_SCHEMA = (
    "visitorid bigint, "
    "events array<struct<timestamp: timestamp, itemid: bigint, event: string, transactionid: bigint>>"
)
LIVE_RECS_SCHEMA = (
    "visitorid bigint, timestamp timestamp, itemid bigint, recs array<bigint>"
)
HOURLY_COUNTS_SCHEMA = "hour_start timestamp, event string, outcome string, event_count bigint, newest timestamp"
DELIVERY_COUNTS_SCHEMA = "delivered_on date, date date, on_time_rows bigint, late_rows bigint, newest timestamp"


# Tables without a lateness threshold


def stream_clean_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = UNLIMITED_FILES_PER_TRIGGER,
) -> DataFrame:
    """Clean and deduplicate incoming events, and append them to ``live_clean_events``, partitioned by date.

    The table also stores ``received``: the source file's modification time, or the processing time if it has none.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_clean_events")
    table_dir = f"{out_dir}/live_clean_events"
    raw_events = (
        spark.readStream.schema(RAW_EVENTS_SCHEMA)
        .options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            **NO_FILE_AGE_LIMIT_OPTIONS,
        )
        .parquet(f"{data_dir}/raw_events*.parquet")
    )

    def append_batch(batch_df: DataFrame, _: int) -> None:
        events = batch_df.groupBy(*EVENT_COLUMNS).agg(
            F.min("received").alias("received")
        )
        append_missing_rows(
            events.withColumn("date", to_utc_date("timestamp")),
            table_dir,
            EVENT_COLUMNS,
        )

    # Archives and images that do not preserve modification times set them to 1970-01-01.
    modified_at = F.col("_metadata.file_modification_time")
    received_at = F.when(F.unix_millis(modified_at) >= DAY_MS, modified_at).otherwise(
        F.current_timestamp()
    )
    (
        valid_events(raw_events.withColumn("received", received_at), "received")
        .writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{out_dir}/progress/live_clean_events")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not glob_paths(spark, table_dir):
        return spark.createDataFrame([], CLEAN_EVENTS_SCHEMA)
    return spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(table_dir).drop("date")


def _read_clean_events_stream(
    spark: SparkSession, data_dir: str, out_dir: str, files_per_batch: int
) -> DataFrame:
    stream_clean_events(spark, data_dir, out_dir, files_per_batch)
    reader = spark.readStream.schema(
        f"{CLEAN_EVENTS_SCHEMA}, received timestamp"
    ).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return reader.parquet(f"{out_dir}/live_clean_events/date=*")


def stream_event_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = UNLIMITED_FILES_PER_TRIGGER,
) -> DataFrame:
    """Update ``live_event_volume``: event counts by type per UTC hour and per 24-hour window, sliding hourly."""
    out_dir = out_dir or new_run_dir(spark, "stream_event_volume")
    key_cols = ["window_hours", "window_start", "event"]
    table = VersionedUpsertTable(
        spark, f"{out_dir}/live_event_volume", EVENT_VOLUME_SCHEMA, key_cols
    )
    events = _read_clean_events_stream(spark, data_dir, out_dir, files_per_batch)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts = batch_df.groupBy(
            F.window("timestamp", "1 hour").start.alias("window_start"), "event"
        ).agg(F.lit(1).alias("window_hours"), F.count("*").alias("event_count"))
        # Expand the hourly aggregates, rather than individual events, into the 24 sliding windows.
        sliding_counts = hourly_counts.withColumns(
            {
                "window_hours": F.lit(24),
                "window_start": F.window("window_start", "24 hours", "1 hour").start,
            }
        )
        deltas = hourly_counts.unionByName(sliding_counts)
        existing = table.read(before=batch_id, keys=deltas.select(*key_cols))
        table.upsert(
            deltas.unionByName(existing)
            .groupBy(*key_cols)
            .agg(F.sum("event_count").alias("event_count")),
            batch_id,
        )

    (
        events.writeStream.foreachBatch(update_counts)
        .option("checkpointLocation", f"{out_dir}/progress/live_event_volume")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return table.read()


def stream_item_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = UNLIMITED_FILES_PER_TRIGGER,
) -> DataFrame:
    """Update ``live_item_counts``: views, cart additions and sales per item and event date, including late events."""
    out_dir = out_dir or new_run_dir(spark, "stream_item_counts")
    key_cols = ["itemid", "date"]
    period = F.floor(F.unix_date("date") / PERIOD_DAYS)
    table = VersionedUpsertTable(
        spark, f"{out_dir}/live_item_counts", ITEM_COUNTS_SCHEMA, key_cols, period
    )
    events = _read_clean_events_stream(spark, data_dir, out_dir, files_per_batch)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        deltas = aggregate_item_days(batch_df).persist()
        existing = table.read(
            batch_id, table.parts_of(deltas), deltas.select(*key_cols)
        )
        totals = (
            deltas.unionByName(existing)
            .groupBy(*key_cols)
            .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
        )
        table.upsert(totals, batch_id)
        deltas.unpersist()

    (
        events.writeStream.foreachBatch(update_counts)
        .option("checkpointLocation", f"{out_dir}/progress/live_item_counts")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return table.read()


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = UNLIMITED_FILES_PER_TRIGGER,
    gap_minutes: float = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Update ``live_sessions``: one summary per session, including open ones. Late events can extend or merge sessions.

    Existing sessions are treated as activity spans and merged with the batch's spans using the same sessionization
    logic, so their events never need to be read again.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_sessions")
    key_cols = ["visitorid", "session_start"]
    period = F.floor(F.unix_millis("session_end") / (PERIOD_DAYS * DAY_MS))
    table = VersionedUpsertTable(
        spark, f"{out_dir}/live_sessions", SESSIONS_SCHEMA, key_cols, period
    )
    events = _read_clean_events_stream(spark, data_dir, out_dir, files_per_batch)

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        spans = build_activity_spans(batch_df, gap_minutes).persist()
        # Sessions that end more than one session gap before a visitor's first new event cannot change.
        cutoff_ms = F.unix_millis(F.min("first_seen")) - gap_minutes * MINUTE_MS
        first_period = spans.agg(F.floor(cutoff_ms / (PERIOD_DAYS * DAY_MS))).first()[0]
        affected_sessions = (
            table.read(
                batch_id, F.col("part") >= first_period, spans.select("visitorid")
            )
            .join(
                spans.groupBy("visitorid").agg(cutoff_ms.alias("reach_ms")), "visitorid"
            )
            .filter(F.unix_millis("session_end") >= F.col("reach_ms"))
        )
        existing_spans = affected_sessions.withColumnsRenamed(
            {"session_start": "first_seen", "session_end": "last_seen"}
        )
        event_count = F.col("event_count")
        merged = summarize_sessions(
            spans.unionByName(existing_spans, allowMissingColumns=True), gap_minutes
        ).withColumn(
            "band",
            F.when(event_count < 5, "short")
            .when(event_count <= 15, "medium")
            .otherwise("long"),
        )
        table.upsert(
            merged,
            batch_id,
            removed_rows=affected_sessions.select(*key_cols, "session_end"),
        )
        spans.unpersist()

    (
        events.writeStream.foreachBatch(update_sessions)
        .option("checkpointLocation", f"{out_dir}/progress/live_sessions")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return table.read()


def stream_visitor_histories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = UNLIMITED_FILES_PER_TRIGGER,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Update ``live_histories``: each visitor's most recent items (50 by default), as input for live recommenders.

    The table stores full events, so deduplication needs no extra state: a duplicate of a stored event is detected
    there, and a duplicate of an older event is truncated again.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_visitor_histories")
    bucket = F.pmod(F.hash("visitorid"), VISITOR_BUCKETS)
    table = VersionedUpsertTable(
        spark, f"{out_dir}/live_histories", HISTORIES_SCHEMA, ["visitorid"], bucket
    )
    ensure_window_group_limit(spark, max_length)
    raw_events = (
        spark.readStream.schema(RAW_EVENTS_SCHEMA)
        .options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            **NO_FILE_AGE_LIMIT_OPTIONS,
        )
        .parquet(f"{data_dir}/raw_events*.parquet")
    )

    def update_histories(batch_df: DataFrame, batch_id: int) -> None:
        existing = table.read(
            batch_id, table.parts_of(batch_df), batch_df.select("visitorid")
        )
        sort_cols = ["timestamp", "itemid", "event", "transactionid"]
        # Spark also applies the row_number filter before the shuffle, which limits skew from crawlers.
        recency_window = Window.partitionBy("visitorid").orderBy(
            *[F.desc(name) for name in sort_cols]
        )
        histories = (
            batch_df.unionByName(existing.select("visitorid", F.inline("events")))
            .distinct()
            .withColumn("recency", F.row_number().over(recency_window))
            .filter(F.col("recency") <= max_length)
            .groupBy("visitorid")
            .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("events"))
        )
        table.upsert(histories, batch_id)

    (
        valid_events(raw_events)
        .writeStream.foreachBatch(update_histories)
        .option("checkpointLocation", f"{out_dir}/progress/live_histories")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return table.read().select(
        "visitorid",
        F.col("events.itemid").alias("item_seq"),
        F.size("events").alias("seq_length"),
        F.array_max("events.timestamp").alias("last_seen"),
    )


def stream_live_recs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = UNLIMITED_FILES_PER_TRIGGER,
) -> DataFrame:
    """Look up related-item recommendations for each incoming event and append them to ``live_recs``.

    Recommendations come from the ``cooccurrence_recs`` table in the output directory. If it does not exist, it is built
    from the files received so far.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_live_recs")
    table_dir = f"{out_dir}/live_recs"
    key_cols = ["visitorid", "timestamp", "itemid"]

    if not glob_paths(spark, f"{out_dir}/cooccurrence_recs/_SUCCESS"):
        events = valid_events(
            spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
                f"{data_dir}/raw_events*.parquet"
            )
        )
        sequences = visitor_sequences(get_recent_distinct_events(events))
        recommend_related(sequences).write.mode("overwrite").parquet(
            f"{out_dir}/cooccurrence_recs"
        )
    # Rebalancing adds a plain shuffle below the join, so AQE can split partitions skewed by popular items.
    recs_by_item = (
        spark.read.schema("itemid bigint, rec_rank int, rec_item bigint")
        .parquet(f"{out_dir}/cooccurrence_recs")
        .groupBy("itemid")
        .agg(
            F.sort_array(F.collect_list(F.struct("rec_rank", "rec_item")))[
                "rec_item"
            ].alias("recs")
        )
        .hint("rebalance")
    )
    raw_events = (
        spark.readStream.schema(RAW_EVENTS_SCHEMA)
        .options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            **NO_FILE_AGE_LIMIT_OPTIONS,
        )
        .parquet(f"{data_dir}/raw_events*.parquet")
    )

    def append_recommendations(batch_df: DataFrame, _: int) -> None:
        recommendations = (
            batch_df.select(*key_cols)
            .distinct()
            .join(recs_by_item, "itemid", "left")
            .select(
                *key_cols,
                F.coalesce("recs", F.array()).alias("recs"),
                to_utc_date("timestamp").alias("date"),
            )
        )
        append_missing_rows(recommendations, table_dir, key_cols)

    (
        valid_events(raw_events)
        .writeStream.foreachBatch(append_recommendations)
        .option("checkpointLocation", f"{out_dir}/progress/live_recs")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not glob_paths(spark, table_dir):
        return spark.createDataFrame([], LIVE_RECS_SCHEMA)
    return spark.read.schema(LIVE_RECS_SCHEMA).parquet(table_dir).drop("date")


# Tables with a lateness threshold


def stream_settled_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = UNLIMITED_FILES_PER_TRIGGER,
    lateness_hours: float = 24,
    clock_skew_hours: float = 1,
) -> DataFrame:
    """Update ``settled_hours``: hourly event counts that become final once the lateness threshold has passed.

    Each clean event is counted under one ``status``. An hour is 'pending' until the maximum event time is
    ``lateness_hours`` past its end, and 'settled' afterwards. Events that arrive for a settled hour are 'late'. Events
    timestamped more than ``clock_skew_hours`` after they were received are 'future' and excluded from the maximum event
    time; otherwise a single bad clock would settle all upcoming hours. Late and future events are also written to
    ``unsettled_events``.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_settled_hours")
    key_cols = ["hour_start", "event", "outcome"]
    table = VersionedUpsertTable(
        spark, f"{out_dir}/settled_hours", HOURLY_COUNTS_SCHEMA, key_cols
    )
    events = _read_clean_events_stream(spark, data_dir, out_dir, files_per_batch)

    is_counted = F.col("outcome") == "counted"
    # Hours that start at or before this cutoff are settled. It can fall anywhere within the last settled hour.
    cutoff_ms = (
        F.unix_millis(F.max(F.when(is_counted, F.col("newest"))))
        - (lateness_hours + 1) * HOUR_MS
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        existing = table.read(before=batch_id)
        clock_skew_ms = F.unix_millis("timestamp") - F.unix_millis("received")
        classified = batch_df.withColumn(
            "hour_start", F.window("timestamp", "1 hour").start
        ).withColumn(
            "outcome",
            F.when(clock_skew_ms > clock_skew_hours * HOUR_MS, "future")
            .when(
                F.unix_millis("hour_start") <= existing.agg(cutoff_ms).first()[0],
                "late",
            )
            .otherwise("counted"),
        )
        classified.filter(~is_counted).write.mode("overwrite").parquet(
            f"{out_dir}/unsettled_events/batch_id={batch_id}"
        )

        deltas = classified.groupBy(*key_cols).agg(
            F.count("*").alias("event_count"), F.max("timestamp").alias("newest")
        )
        totals = (
            deltas.unionByName(existing.join(deltas, key_cols, "left_semi"))
            .groupBy(*key_cols)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.max("newest").alias("newest"),
            )
        )
        table.upsert(totals, batch_id)

    (
        events.writeStream.foreachBatch(update_counts)
        .option("checkpointLocation", f"{out_dir}/progress/settled_hours")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    hourly_counts = table.read()
    is_settled = F.unix_millis("hour_start") <= hourly_counts.agg(cutoff_ms).scalar()
    status = (
        F.when(~is_counted, F.col("outcome"))
        .when(is_settled, "settled")
        .otherwise("pending")
    )
    return hourly_counts.select(
        "hour_start", "event", status.alias("status"), "event_count"
    )


def stream_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = UNLIMITED_FILES_PER_TRIGGER,
    lateness_hours: float = 24,
) -> DataFrame:
    """Count on-time and late events per event date, and write the late ones to ``late_events``.

    A row is late if it is more than ``lateness_hours`` behind the maximum event time of all earlier deliveries. This
    acts as a watermark, but it advances per delivery rather than per micro-batch, and rejected rows are retained. A
    batch may contain several deliveries or part of one. A delivery older than one already counted would change which
    rows were late, so it fails the job.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_late_cutoff")
    key_cols = ["delivered_on", "date"]
    table = VersionedUpsertTable(
        spark, f"{out_dir}/delivery_counts", DELIVERY_COUNTS_SCHEMA, key_cols
    )
    lines = (
        spark.readStream.schema(EVENT_LINES_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(f"{data_dir}/event_lines*.parquet")
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        existing = table.read(before=batch_id)
        min_batch_date = batch_df.agg(F.min("delivered_on")).first()[0]
        max_counted_date = existing.agg(F.max("delivered_on")).first()[0]
        if min_batch_date and max_counted_date and min_batch_date < max_counted_date:
            raise ValueError(
                f"The delivery of {min_batch_date} came after that of {max_counted_date} was counted. Recount into a new output folder."
            )
        # One row per delivery date, so this is small enough for an unpartitioned window and a broadcast join.
        earlier_deliveries = Window.orderBy("delivered_on").rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermarks = (
            batch_df.select("delivered_on", F.col("timestamp").alias("newest"))
            .unionByName(existing.select("delivered_on", "newest"))
            .groupBy("delivered_on")
            .agg(F.unix_millis(F.max("newest")).alias("newest_ms"))
            .select(
                "delivered_on",
                F.max("newest_ms").over(earlier_deliveries).alias("newest_before_ms"),
            )
        )
        delay_ms = F.col("newest_before_ms") - F.unix_millis("timestamp")
        is_late = F.coalesce(delay_ms > lateness_hours * HOUR_MS, F.lit(False))
        events = batch_df.join(F.broadcast(watermarks), "delivered_on")

        late_events = events.filter(is_late).drop("newest_before_ms")
        late_events.write.mode("overwrite").parquet(
            f"{out_dir}/late_events/batch_id={batch_id}"
        )

        deltas = events.groupBy(
            "delivered_on", to_utc_date("timestamp").alias("date")
        ).agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max("timestamp").alias("newest"),
        )
        totals = (
            deltas.unionByName(existing.join(deltas, key_cols, "left_semi"))
            .groupBy(*key_cols)
            .agg(
                *[F.sum(name).alias(name) for name in ("on_time_rows", "late_rows")],
                F.max("newest").alias("newest"),
            )
        )
        table.upsert(totals, batch_id)
        batch_df.unpersist()

    (
        valid_events(parse_event_lines(lines), "file_name", "line_no", "delivered_on")
        .writeStream.foreachBatch(update_counts)
        .option("checkpointLocation", f"{out_dir}/progress/delivery_counts")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return (
        table.read()
        .groupBy("date")
        .agg(*[F.sum(name).alias(name) for name in ("on_time_rows", "late_rows")])
    )
