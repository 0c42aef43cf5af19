"""Exploratory analysis of the raw export and profiling of the clean layer.

The jobs on the raw export keep duplicate rows and unknown event names, because their purpose is to show the data
quality issues that cleaning has to handle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.order_statistics import exact_percentiles, add_global_row_number
from tillwise.operators.sessions import (
    SESSION_GAP_MINUTES,
    build_activity_spans,
    build_session_funnel,
    build_session_histogram,
    summarize_sessions,
)
from tillwise.sources.cleaning import (
    CSV_OPTIONS,
    clean_categories,
    clean_events,
    clean_properties,
    to_utc_date,
    valid_events,
)
from tillwise.sources.schemas import (
    CLEAN_CATEGORIES_SCHEMA,
    CLEAN_EVENTS_SCHEMA,
    CLEAN_PROPERTIES_SCHEMA,
    HOUR_MS,
    MAX_EPOCH_MS,
    RAW_EVENTS_SCHEMA,
)
from tillwise.sources.storage import ensure_checkpoint_dir, new_run_dir, write_report

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
ACTIVITY_HISTOGRAM_BINS = 14
GAP_EDGES_SECONDS = [0, 60, 300, 600, 900, 1200, 1800]


# Traffic in the raw export


def count_by_day(raw: DataFrame) -> DataFrame:
    """Count rows per UTC date, zero-filling missing dates between the first and the last."""
    daily_counts = (
        raw.filter(F.col("timestamp").between(0, MAX_EPOCH_MS))
        .groupBy(to_utc_date(F.timestamp_millis("timestamp")).alias("busy_date"))
        .count()
    )
    # The unpartitioned window has at most one row per day. Each row is exploded to fill the date gap up to the next.
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("busy_date").over(Window.orderBy("busy_date")), 1),
        "busy_date",
    )
    return (
        daily_counts.withColumn("last_quiet_date", fill_end_date)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.datediff("last_quiet_date", "busy_date"))),
        )
        .select(
            F.date_add("busy_date", "offset").alias("date"),
            F.when(F.col("offset") == 0, F.col("count"))
            .otherwise(0)
            .alias("event_count"),
        )
    )


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw event counts per day, with zero for days without traffic."""
    return count_by_day(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )


def count_by_hour_and_weekday(raw: DataFrame) -> DataFrame:
    """Count rows with a non-null visitor ID in a matrix of 24 UTC hours by seven weekdays."""
    weekday = F.weekday(to_utc_date(F.timestamp_millis("timestamp")))
    counts = (
        raw.filter(
            F.col("timestamp").between(0, MAX_EPOCH_MS) & F.col("visitorid").isNotNull()
        )
        .groupBy((F.floor(F.col("timestamp") / HOUR_MS) % 24).cast("int").alias("hour"))
        .agg(
            *[
                F.count_if(weekday == index).alias(name)
                for index, name in enumerate(WEEKDAYS)
            ]
        )
    )
    hours = raw.sparkSession.range(0, 24, numPartitions=1).select(
        F.col("id").cast("int").alias("hour")
    )
    return hours.join(counts, "hour", "left").fillna(0)


def hour_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw event counts by hour of day and weekday."""
    return count_by_hour_and_weekday(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )


# Events per visitor


def _count_returning_visitors_by_size(raw: DataFrame) -> DataFrame:
    """Build a frequency table of events per visitor (``size``) for visitors with more than one event.

    n rows yield fewer than sqrt(2n) distinct sizes, so exact percentiles over this table are cheap at any scale.
    """
    return (
        raw.filter(F.col("visitorid").isNotNull())
        .groupBy("visitorid")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .groupBy("size")
        .agg(F.count("*").alias("visitors"))
    )


def visitor_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events per returning visitor: mean, percentiles, and short, medium and long segment counts."""
    raw = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    event_count = F.col("size")
    visitor_count = F.col("visitors")
    return (
        _count_returning_visitors_by_size(raw)
        .agg(
            F.sum(visitor_count).alias("visitors"),
            F.try_divide(
                F.sum(event_count * visitor_count), F.sum(visitor_count)
            ).alias("mean_events"),
            F.percentile(event_count, 0.5, visitor_count).alias("median_events"),
            F.percentile(event_count, 0.95, visitor_count).alias("p95_events"),
            F.percentile(event_count, 0.99, visitor_count).alias("p99_events"),
            F.sum(F.when(event_count < 5, visitor_count)).alias("short_visitors"),
            F.sum(F.when(event_count.between(5, 15), visitor_count)).alias(
                "medium_visitors"
            ),
            F.sum(F.when(event_count > 15, visitor_count)).alias("long_visitors"),
        )
        .fillna(0, ["visitors", "short_visitors", "medium_visitors", "long_visitors"])
    )


def build_visitor_histogram(raw: DataFrame) -> DataFrame:
    """Count returning visitors in 14 equal-width bins of event count, from 2 events to the 99th percentile."""
    num_bins = ACTIVITY_HISTOGRAM_BINS
    # The 99th percentile of integers is a multiple of 0.01, so scaling by 100 makes the bin assignment exact.
    p99 = F.percentile("size", 0.99, F.col("visitors")).over(Window.partitionBy())
    scaled_sizes = _count_returning_visitors_by_size(raw).select(
        "visitors",
        (100 * (F.col("size") - 2)).alias("offset"),
        F.round(100 * (p99 - 2)).alias("span"),
    )
    bin_index = F.least(
        F.floor(F.col("offset") * num_bins / F.col("span")), F.lit(num_bins - 1)
    )
    return (
        scaled_sizes.filter((F.col("span") > 0) & (F.col("offset") <= F.col("span")))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .groupBy(
            "bin",
            (2 + F.col("span") * F.col("bin") / (100 * num_bins)).alias("lower_edge"),
            (2 + F.col("span") * (F.col("bin") + 1) / (100 * num_bins)).alias(
                "upper_edge"
            ),
        )
        .agg(
            F.sum(
                F.when(bin_index == F.col("bin"), F.col("visitors")).otherwise(0)
            ).alias("visitors")
        )
    )


def visitor_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of events per visitor, up to the 99th percentile."""
    return build_visitor_histogram(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )


# Time between a visitor's events


def _compute_event_gaps(raw: DataFrame) -> DataFrame:
    """Return the gaps between each visitor's consecutive events as ``seconds``, with ``gaps`` as the frequency weight.

    A window partitioned only by visitor would skew on crawlers, sending all their rows to one task. Instead, duplicate
    timestamps are counted as zero-length gaps. One lag then runs over the distinct timestamps within each hour, and
    another across hours.
    """
    events = raw.filter(
        F.col("timestamp").between(0, MAX_EPOCH_MS) & F.col("visitorid").isNotNull()
    ).withColumn("hour", F.floor(F.col("timestamp") / HOUR_MS))

    previous_time = F.lag("timestamp").over(
        Window.partitionBy("visitorid", "hour").orderBy("timestamp")
    )
    positive_gap = F.struct(
        (F.col("timestamp") - F.col("previous_time")).alias("ms"),
        F.lit(1).alias("gaps"),
    )
    zero_gaps = F.struct(F.lit(0).alias("ms"), (F.col("count") - 1).alias("gaps"))
    within_hour_gaps = (
        events.groupBy("visitorid", "hour", "timestamp")
        .count()
        .withColumn("previous_time", previous_time)
        .select(F.inline(F.array(positive_gap, zero_gaps)))
    )

    previous_end = F.lag("last").over(Window.partitionBy("visitorid").orderBy("hour"))
    cross_hour_gaps = (
        events.groupBy("visitorid", "hour")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .select((F.col("first") - previous_end).alias("ms"), F.lit(1).alias("gaps"))
    )
    return (
        within_hour_gaps.unionByName(cross_hour_gaps)
        .filter(F.col("ms").isNotNull() & (F.col("gaps") > 0))
        .select((F.col("ms") / 1000).alias("seconds"), "gaps")
    )


def event_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between a visitor's events: exact median and the quick, active and comparison breakdown."""
    ensure_checkpoint_dir(spark)
    raw = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    # The exact median takes several passes, so checkpoint the frequency table to avoid rescanning the events.
    gap_frequencies = (
        _compute_event_gaps(raw)
        .groupBy("seconds")
        .agg(F.sum("gaps").alias("gaps"))
        .checkpoint()
    )
    (median,) = exact_percentiles(
        gap_frequencies, "seconds", [Fraction(1, 2)], frequency="gaps"
    ) or [None]

    seconds = F.col("seconds")
    gap_count = F.col("gaps")
    return (
        gap_frequencies.agg(
            F.sum(gap_count).alias("gaps"),
            F.lit(median).cast("double").alias("median_seconds"),
            F.sum(F.when(seconds <= 60, gap_count)).alias("quick_gaps"),
            F.sum(F.when((seconds > 60) & (seconds <= 300), gap_count)).alias(
                "active_gaps"
            ),
            F.sum(F.when(seconds > 300, gap_count)).alias("comparison_gaps"),
        )
        .fillna(0, ["gaps", "quick_gaps", "active_gaps", "comparison_gaps"])
        .withColumn(
            "within_minute_pct", F.try_divide(100 * F.col("quick_gaps"), "gaps")
        )
    )


def build_gap_histogram(raw: DataFrame) -> DataFrame:
    """Count gaps of up to 30 minutes in six bins. Bins are [lower, upper), but the last includes its upper edge."""
    seconds = F.col("seconds")
    max_seconds = GAP_EDGES_SECONDS[-1]
    bins = []
    for lower, upper in zip(GAP_EDGES_SECONDS, GAP_EDGES_SECONDS[1:]):
        in_bin = (seconds >= lower) & (
            seconds <= upper if upper == max_seconds else seconds < upper
        )
        gap_count = F.coalesce(F.sum(F.when(in_bin, F.col("gaps"))), F.lit(0)).alias(
            "gaps"
        )
        bins.append(
            F.struct(
                F.lit(lower).alias("lower_seconds"),
                F.lit(upper).alias("upper_seconds"),
                gap_count,
            )
        )
    return (
        _compute_event_gaps(raw)
        .agg(F.array(*bins).alias("bins"))
        .select(F.inline("bins"))
    )


def event_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of the time between a visitor's consecutive events, up to 30 minutes."""
    return build_gap_histogram(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles of the gaps in one pass, with a rank error of at most 0.11 percent.

    The sketch does not support weights, so it covers only the positive gaps and returns a fine grid of quantiles.
    Zero-length gaps are counted exactly, and their count is subtracted from each target rank.
    """
    gaps = _compute_event_gaps(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    steps = 500
    positive_gap = F.when(F.col("seconds") > 0, F.col("seconds"))
    sketch = gaps.agg(
        F.sum("gaps").alias("gaps"),
        F.count(positive_gap).alias("positive_gaps"),
        F.percentile_approx(
            positive_gap, F.lit([step / steps for step in range(steps + 1)]), 10_000
        ).alias("grid"),
    ).filter(F.col("gaps") > 0)

    rank_among_positive = F.col("gaps") * F.col("percentile") / 100 - (
        F.col("gaps") - F.col("positive_gaps")
    )
    grid_index = F.round(steps * rank_among_positive / F.col("positive_gaps")).cast(
        "int"
    )
    return sketch.withColumn("percentile", F.explode(F.lit([50, 95, 99]))).select(
        "percentile",
        "gaps",
        F.when(rank_among_positive > 0, F.get("grid", grid_index))
        .otherwise(0.0)
        .alias("seconds"),
    )


def raw_event_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Return the row count, date range and distinct visitor and item counts; write four chart tables and a report."""
    out_dir = out_dir or new_run_dir(spark, "raw_event_overview")
    if csv_files:
        # Each chart scans the input separately, so checkpoint it to parse the CSV only once.
        ensure_checkpoint_dir(spark)
        raw = (
            spark.read.schema(RAW_EVENTS_SCHEMA)
            .options(**CSV_OPTIONS)
            .csv(f"{data_dir}/{csv_files}")
        )
        raw = raw.select("timestamp", "visitorid", "itemid").checkpoint()
    else:
        raw = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
            f"{data_dir}/raw_events.parquet"
        )

    charts = {
        "daily_event_volume": count_by_day(raw),
        "hour_weekday_matrix": count_by_hour_and_weekday(raw),
        "visitor_activity_histogram": build_visitor_histogram(raw),
        "event_gap_histogram": build_gap_histogram(raw),
    }
    for name, chart_df in charts.items():
        chart_df.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    event_time = F.timestamp_millis(
        F.when(F.col("timestamp").between(0, MAX_EPOCH_MS), F.col("timestamp"))
    )
    overview = raw.agg(
        F.count("*").alias("event_rows"),
        to_utc_date(F.min(event_time)).alias("date_min"),
        to_utc_date(F.max(event_time)).alias("date_max"),
        F.count_distinct("visitorid").alias("unique_visitors"),
        F.count_distinct("itemid").alias("unique_items"),
    ).toArrow()
    sections = {
        "Overview": overview.to_pylist()[0],
        "Chart tables": {name: f"{out_dir}/{name}" for name in charts},
    }
    write_report(
        spark, f"{out_dir}/reports/raw_event_overview.md", "Raw event export", sections
    )
    return spark.createDataFrame(overview)


# Clean events


def compute_event_breakdown(events: DataFrame) -> DataFrame:
    """Count events by type, by UTC date and by UTC hour of day, all from one aggregation per type and hour."""
    hourly_counts = events.groupBy(
        "event", F.floor(F.unix_millis("timestamp") / HOUR_MS).alias("epoch_hour")
    ).count()
    buckets = hourly_counts.select(
        "count",
        "event",
        F.date_from_unix_date(F.floor(F.col("epoch_hour") / 24).cast("int"))
        .cast("string")
        .alias("date"),
        F.lpad((F.col("epoch_hour") % 24).cast("string"), 2, "0").alias("hour"),
    )
    return (
        buckets.unpivot("count", ["event", "date", "hour"], "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(F.sum("count").alias("event_count"))
    )


def event_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean event counts by type, by day and by hour of day."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    return compute_event_breakdown(events)


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and items per day, per month and overall, with a standard error below one percent.

    Events are read once into daily HyperLogLog sketches, which are merged for the longer periods. Duplicates do not
    affect the estimates.
    """
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    daily_sketches = events.groupBy(to_utc_date("timestamp").alias("date")).agg(
        F.hll_sketch_agg("visitorid", 14).alias("visitors"),
        F.hll_sketch_agg("itemid", 14).alias("items"),
    )
    date_str = F.col("date").cast("string")
    return (
        daily_sketches.withColumn(
            "period",
            F.explode(F.array(date_str, F.substring(date_str, 1, 7), F.lit("all"))),
        )
        .groupBy("period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("unique_visitors"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("unique_items"),
        )
    )


# Item popularity


def get_top_items(events: DataFrame, count: int = 15) -> DataFrame:
    """Rank the items with the most events. The limit is applied first to keep the unpartitioned window small."""
    sort_keys = [F.desc("event_count"), F.asc("itemid")]
    top_df = (
        events.groupBy("itemid")
        .agg(F.count("*").alias("event_count"))
        .orderBy(*sort_keys)
        .limit(count)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("item_rank"),
        "itemid",
        "event_count",
    )


def top_items(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the items with the most events."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    return get_top_items(events, count)


def _build_popularity_tiers(item_counts: DataFrame) -> DataFrame:
    """Group items into tiers by event count, each with the cumulative item and event counts of all more popular tiers.

    n events yield fewer than sqrt(2n) tiers, so the running-total window stays small regardless of catalog size.
    """
    tiers = item_counts.groupBy("event_count").agg(
        F.count("*").alias("items"), F.sum("event_count").alias("events")
    )
    cumulative_window = Window.orderBy(F.desc("event_count"))
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return tiers.select(
        "event_count",
        "items",
        (F.sum("items").over(cumulative_window) - F.col("items")).alias("items_before"),
        (F.sum("events").over(cumulative_window) - F.col("events")).alias(
            "events_before"
        ),
        F.sum("events").over(global_window).alias("all_events"),
    )


def item_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-tail curve: the cumulative share of events at each item popularity rank."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    item_counts = events.groupBy("itemid").agg(F.count("*").alias("event_count"))
    ranked = add_global_row_number(
        item_counts, [F.desc("event_count"), "itemid"], "item_rank"
    )

    cumulative_events = F.col("events_before") + (
        F.col("item_rank") - F.col("items_before")
    ) * F.col("event_count")
    return ranked.join(_build_popularity_tiers(ranked), "event_count").select(
        "itemid",
        "event_count",
        "item_rank",
        (cumulative_events / F.col("all_events")).alias("cumulative_share"),
    )


def summarize_long_tail(events: DataFrame) -> DataFrame:
    """Compute five long-tail coverage metrics from the popularity tiers, without ranking individual items."""
    tiers = _build_popularity_tiers(
        events.groupBy("itemid").agg(F.count("*").alias("event_count"))
    )
    metrics = [F.coalesce(F.sum("items"), F.lit(0)).alias("total_items")]
    for pct in (50, 80, 90):
        items_needed = F.ceil(
            (pct * F.col("all_events") - 100 * F.col("events_before"))
            / (100 * F.col("event_count"))
        )
        threshold_rank = F.when(
            items_needed.between(1, F.col("items")),
            F.col("items_before") + items_needed,
        )
        metrics.append(F.min(threshold_rank).alias(f"items_for_{pct}"))
    for top_n in (10, 100):
        items_in_top_n = F.greatest(
            F.least(F.col("items"), top_n - F.col("items_before")), F.lit(0)
        )
        metrics.append(
            (F.sum(items_in_top_n * F.col("event_count")) / F.max("all_events")).alias(
                f"top_{top_n}_share"
            )
        )
    return tiers.agg(*metrics)


def long_tail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many items cover 50, 80 and 90 percent of events, and the event share of the top 10 and top 100."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    return summarize_long_tail(events)


# Clean layer profiling


def profile_clean_tables(
    spark: SparkSession, clean_dir: str, out_dir: str
) -> DataFrame:
    """Return the shape and null counts of the clean tables, and write a report on events, sessions and popularity."""
    tables = {
        "events": spark.read.schema(CLEAN_EVENTS_SCHEMA)
        .parquet(f"{clean_dir}/clean_events")
        .drop("date"),
        "properties": spark.read.schema(CLEAN_PROPERTIES_SCHEMA)
        .parquet(f"{clean_dir}/clean_properties")
        .drop("date"),
        "categories": spark.read.schema(CLEAN_CATEGORIES_SCHEMA).parquet(
            f"{clean_dir}/clean_categories"
        ),
    }
    events_nulls, properties_nulls, categories_nulls = [
        table.agg(
            F.count("*").alias("row_count"),
            *[F.count_if(F.isnull(name)).alias(name) for name in table.columns],
        )
        .unpivot("row_count", table.columns, "column_name", "null_count")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            F.lit(len(table.columns)).alias("column_count"),
            "null_count",
            F.try_divide(100 * F.col("null_count"), "row_count").alias("missing_pct"),
        )
        for table_name, table in tables.items()
    ]
    profile = spark.createDataFrame(
        events_nulls.union(properties_nulls).union(categories_nulls).toArrow()
    )

    events = tables["events"]
    sessions = summarize_sessions(
        build_activity_spans(events, SESSION_GAP_MINUTES), SESSION_GAP_MINUTES
    )
    # Safe to collect: every section has a fixed number of rows, or one per calendar day.
    sections = {
        "Shape and missing values": profile.collect(),
        "Event breakdown": compute_event_breakdown(events)
        .orderBy("dimension", "bucket")
        .collect(),
        "Session length histogram": build_session_histogram(sessions)
        .orderBy("bin")
        .collect(),
        "Session funnel": build_session_funnel(sessions).first().asDict(),
        "Top items": get_top_items(events).collect(),
        "Long tail summary": summarize_long_tail(events).first().asDict(),
    }
    write_report(
        spark, f"{out_dir}/reports/clean_layer_profile.md", "Clean layer", sections
    )
    return profile


def clean_layer_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three clean tables from the raw exports, then profile them."""
    out_dir = out_dir or new_run_dir(spark, "clean_layer_profile")
    clean_events(spark, data_dir, out_dir)
    clean_properties(spark, data_dir, out_dir)
    clean_categories(spark, data_dir, out_dir)
    return profile_clean_tables(spark, out_dir, out_dir)
