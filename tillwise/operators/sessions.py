"""Sessionization, the purchase funnel, and filters for bots and low-activity visitors.

A crawler can account for a large share of all events, so to avoid skew no job here runs a window over all of a
crawler's events. Events are first counted per visitor and short time bucket, which Spark pre-aggregates map-side.
The windows then run over those buckets, whose number per visitor is bounded by the time range of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.order_statistics import ensure_window_group_limit
from tillwise.operators.catalog import get_latest_attributes
from tillwise.sources.cleaning import valid_events, valid_properties
from tillwise.sources.schemas import (
    EVENT_COLUMNS,
    MINUTE_MS,
    RAW_EVENTS_SCHEMA,
    RAW_PROPERTIES_SCHEMA,
)
from tillwise.sources.storage import MAX_BROADCAST_ROWS, ensure_checkpoint_dir

SESSION_GAP_MINUTES = 30
SESSION_HISTOGRAM_BINS = 30
COUNTING_SLOT_MINUTES = 30

# Visitors with more events than this are treated as skewed keys. Affects performance only, not the resulting sessions.
EVENTS_PER_VISITOR = 10_000


def _time_bucket(minutes: float) -> Column:
    """Return the index of the event's time bucket, counting buckets of ``minutes`` from the Unix epoch.

    The coalesce fallback is never used; it only marks the column as non-nullable. Otherwise a join on it would push a
    null check into only one side's scan, preventing the two sides from reusing the same scan and deduplication.
    """
    if minutes <= 0:
        raise ValueError(f"The session gap must be positive, not {minutes}.")
    return F.coalesce(
        F.floor(F.unix_millis("timestamp") / (minutes * MINUTE_MS)), F.lit(0)
    )


# Sessions


def build_activity_spans(events: DataFrame, gap_minutes: float) -> DataFrame:
    """Aggregate events per visitor and ``gap_minutes`` time bucket. A bucket is too short to span two sessions."""
    return events.groupBy("visitorid", _time_bucket(gap_minutes).alias("slot")).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("event") == "view").alias("views"),
        F.count_if(F.col("event") == "addtocart").alias("adds"),
        F.count_if(F.col("event") == "transaction").alias("sales"),
    )


def assign_session_numbers(spans: DataFrame, gap_minutes: float) -> DataFrame:
    """Add the session number and session start time to each activity span. Spans may overlap.

    A span starts a new session if it begins more than ``gap_minutes`` after the latest end of all preceding spans.
    """
    visitor_window = Window.partitionBy("visitorid").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_ms = F.unix_millis("first_seen") - F.unix_millis(previous_end)
    is_new_session = F.coalesce(idle_ms > gap_minutes * MINUTE_MS, F.lit(True))
    return spans.withColumn(
        "opened_at", F.when(is_new_session, F.col("first_seen"))
    ).select(
        *spans.columns,
        F.count("opened_at").over(visitor_window).alias("session_no"),
        F.max("opened_at").over(visitor_window).alias("session_start"),
    )


def summarize_sessions(spans: DataFrame, gap_minutes: float) -> DataFrame:
    """Aggregate activity spans into one row per session, with its start time, end time and event counts."""
    return (
        assign_session_numbers(spans, gap_minutes)
        .groupBy("visitorid", "session_start")
        .agg(
            F.max("last_seen").alias("session_end"),
            *[
                F.sum(name).alias(name)
                for name in ("event_count", "views", "adds", "sales")
            ],
        )
    )


def sessionize_events(
    spark: SparkSession, data_dir: str, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Assign every event to a session that ends after more than ``gap_minutes`` of inactivity."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    session_buckets = assign_session_numbers(
        build_activity_spans(events, gap_minutes), gap_minutes
    )
    return (
        events.withColumn("slot", _time_bucket(gap_minutes))
        .join(session_buckets, ["visitorid", "slot"])
        .select(*EVENT_COLUMNS, "session_no", "session_start")
    )


def session_sequences(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: float = SESSION_GAP_MINUTES,
    max_length: int = 50,
) -> DataFrame:
    """Return one row per session with its latest items, oldest first, and minute offsets from the first of them."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    ensure_checkpoint_dir(spark)
    hot_keys = (
        events.groupBy("visitorid")
        .count()
        .filter(F.col("count") > EVENTS_PER_VISITOR)
        .select("visitorid")
    )
    hot_keys = hot_keys.checkpoint()
    hot_keys = (
        F.broadcast(hot_keys) if hot_keys.count() <= MAX_BROADCAST_ROWS else hot_keys
    )
    sessions = _collect_visits_by_visitor(
        events.join(hot_keys, "visitorid", "left_anti"), gap_minutes, max_length
    ).unionByName(
        _collect_visits_by_time_bucket(
            events.join(hot_keys, "visitorid", "left_semi").distinct(),
            gap_minutes,
            max_length,
        )
    )
    start_ms = F.element_at("millis_list", -1)
    elapsed_minutes = F.transform(
        "millis_list",
        lambda ts_ms: F.floor((ts_ms - start_ms) / MINUTE_MS).cast("double"),
    )
    return sessions.select(
        "visitorid",
        "session_no",
        "event_count",
        F.size("itemid_list").alias("seq_length"),
        F.reverse("itemid_list").alias("item_seq"),
        F.reverse(elapsed_minutes).alias("time_seq"),
    )


def _collect_visits_by_visitor(
    events: DataFrame, gap_minutes: float, max_length: int
) -> DataFrame:
    """Collect each session's latest items and timestamps, newest first. Deduplication reuses the shuffle by visitor."""
    event_cols = ["millis", "itemid", "event", "transactionid"]
    window = Window.partitionBy("visitorid").orderBy(*event_cols)
    idle_ms = F.col("millis") - F.lag("millis").over(window)
    flag_cols = {
        "is_copy": F.struct(*event_cols).eqNullSafe(
            F.lag(F.struct(*event_cols)).over(window)
        ),
        "opens_session": F.coalesce(idle_ms > gap_minutes * MINUTE_MS, F.lit(True)),
    }
    latest_events = F.slice(
        F.sort_array(F.collect_list(F.struct("millis", "itemid")), asc=False),
        1,
        max_length,
    )
    array_cols = [
        latest_events[name].alias(f"{name}_list") for name in ("itemid", "millis")
    ]
    return (
        events.select(
            "visitorid", F.unix_millis("timestamp").alias("millis"), *event_cols[1:]
        )
        .withColumns(flag_cols)
        .filter(~F.col("is_copy"))
        .withColumn(
            "session_no",
            F.count_if("opens_session").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("visitorid", "session_no")
        .agg(F.count("*").alias("event_count"), *array_cols)
    )


def _collect_visits_by_time_bucket(
    events: DataFrame, gap_minutes: float, max_length: int
) -> DataFrame:
    """Collect the same arrays as ``_collect_visits_by_visitor`` without shuffling all of a visitor's events to one task.

    ``events`` must already be deduplicated.
    """
    session_window = Window.partitionBy("visitorid", "session_no")
    session_buckets = assign_session_numbers(
        build_activity_spans(events, gap_minutes), gap_minutes
    ).select(
        "visitorid",
        "slot",
        "session_no",
        F.sum("event_count").over(session_window).alias("event_count"),
    )

    # Spark also applies the row_number filter before the shuffle, so very long sessions are truncated map-side.
    ensure_window_group_limit(events.sparkSession, max_length)
    recency_window = session_window.orderBy(F.desc("millis"), F.desc("itemid"))
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.withColumns(
            {"millis": F.unix_millis("timestamp"), "slot": _time_bucket(gap_minutes)}
        )
        .join(session_buckets, ["visitorid", "slot"])
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= max_length)
        .withColumns(
            {
                f"{name}_list": F.collect_list(name).over(unbounded_window)
                for name in ("itemid", "millis")
            }
        )
        .filter(F.col("recency") == 1)
        .select("visitorid", "session_no", "event_count", "itemid_list", "millis_list")
    )


def build_session_histogram(sessions: DataFrame) -> DataFrame:
    """Count sessions by size in 30 equal-width bins, excluding those above the 95th percentile."""
    # n events yield fewer than sqrt(2n) distinct session sizes, so the unpartitioned windows stay small at any scale.
    size_counts = sessions.groupBy(F.col("event_count").alias("size")).agg(
        F.count("*").alias("sessions")
    )
    global_window = Window.partitionBy()
    num_smaller_sessions = F.sum("sessions").over(
        global_window.orderBy("size")
    ) - F.col("sessions")
    # A size is at or below p95 if and only if its lowest zero-based rank is at or below the rank of p95.
    within_p95 = 100 * num_smaller_sessions <= 95 * (
        F.sum("sessions").over(global_window) - 1
    )
    trimmed_counts = size_counts.withColumn("within_p95", within_p95).filter(
        F.col("within_p95")
    )

    min_size = F.min("size").over(global_window)
    max_size = F.max("size").over(global_window)
    margin = F.when(min_size == max_size, 0.5).otherwise(0.0)
    counts_with_range = trimmed_counts.withColumns(
        {"low": min_size - margin, "span": max_size - min_size + 2 * margin}
    )

    num_bins = SESSION_HISTOGRAM_BINS
    # Multiply before dividing so that a size exactly on a bin edge falls in the upper bin.
    bin_index = F.least(
        F.floor((F.col("size") - F.col("low")) * num_bins / F.col("span")),
        F.lit(num_bins - 1),
    )
    return (
        counts_with_range.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
        )
        .groupBy(
            "bin",
            (F.col("low") + F.col("span") * F.col("bin") / num_bins).alias(
                "lower_edge"
            ),
            (F.col("low") + F.col("span") * (F.col("bin") + 1) / num_bins).alias(
                "upper_edge"
            ),
        )
        .agg(
            F.sum(
                F.when(bin_index == F.col("bin"), F.col("sessions")).otherwise(0)
            ).alias("sessions")
        )
    )


def session_length_histogram(
    spark: SparkSession, data_dir: str, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute the histogram of events per session, up to the 95th percentile."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    return build_session_histogram(
        summarize_sessions(build_activity_spans(events, gap_minutes), gap_minutes)
    )


def build_session_funnel(sessions: DataFrame) -> DataFrame:
    """Count sessions at each funnel stage, with conversion rates relative to all sessions and to the previous stage."""
    has_view = F.col("views") > 0
    has_cart = F.col("adds") > 0
    has_purchase = F.col("sales") > 0
    return sessions.agg(
        F.count("*").alias("sessions"),
        F.count_if(has_view).alias("with_view"),
        F.count_if(has_cart).alias("with_cart"),
        F.count_if(has_view & has_cart).alias("view_and_cart"),
        F.count_if(has_cart & has_purchase).alias("cart_and_purchase"),
    ).withColumns(
        {
            "view_cart_rate": F.try_divide("view_and_cart", "sessions"),
            "cart_purchase_rate": F.try_divide("cart_and_purchase", "sessions"),
            "cart_given_view": F.try_divide("view_and_cart", "with_view"),
            "purchase_given_cart": F.try_divide("cart_and_purchase", "with_cart"),
        }
    )


def session_funnel(
    spark: SparkSession, data_dir: str, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute session-level view-to-cart and cart-to-purchase conversion. Duplicates do not affect the result."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    return build_session_funnel(
        summarize_sessions(build_activity_spans(events, gap_minutes), gap_minutes)
    )


# Visitor filters


def bot_filter(
    spark: SparkSession, data_dir: str, daily_limit: int = 10_000
) -> DataFrame:
    """Drop a visitor's events on UTC days when their event count exceeds ``daily_limit``; keep their other days."""
    events = (
        valid_events(
            spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
                f"{data_dir}/raw_events.parquet"
            )
        )
        .distinct()
        .withColumn("slot", _time_bucket(COUNTING_SLOT_MINUTES))
    )
    visitor_day_window = Window.partitionBy(
        "visitorid", F.floor(F.col("slot") * COUNTING_SLOT_MINUTES / (24 * 60))
    )
    non_bot_buckets = (
        events.groupBy("visitorid", "slot")
        .count()
        .withColumn("day_events", F.sum("count").over(visitor_day_window))
        .filter(F.col("day_events") <= daily_limit)
    )
    return events.join(non_bot_buckets, ["visitorid", "slot"]).select(
        *EVENT_COLUMNS, "day_events"
    )


def eligible_events_filter(
    spark: SparkSession,
    data_dir: str,
    min_events: int = 5,
    require_category: bool = True,
    drop_duplicates: bool = True,
) -> DataFrame:
    """Return events eligible for modelling: those on categorized items, by visitors with ``min_events`` or more of them."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )
    if drop_duplicates:
        events = events.distinct()

    # The rebalance hint adds a plain shuffle below the join, so AQE can split partitions skewed by popular items.
    item_categories = (
        get_latest_attributes(properties.filter(F.col("property") == "categoryid"))
        .filter(F.col("categoryid").isNotNull())
        .select("itemid", "categoryid")
        .hint("rebalance")
    )
    enriched_events = events.join(
        item_categories, "itemid", "inner" if require_category else "left"
    ).withColumn("slot", _time_bucket(COUNTING_SLOT_MINUTES))
    eligible_buckets = (
        enriched_events.groupBy("visitorid", "slot")
        .count()
        .withColumn(
            "visitor_events", F.sum("count").over(Window.partitionBy("visitorid"))
        )
        .filter(F.col("visitor_events") >= min_events)
    )
    return enriched_events.join(eligible_buckets, ["visitorid", "slot"]).select(
        *EVENT_COLUMNS, "categoryid", "visitor_events"
    )
