"""Cleaning stage: convert the raw exports into typed, validated, deduplicated tables for downstream jobs.

The input directory contains ``raw_events.parquet``, ``raw_properties.parquet`` and ``raw_categories.parquet``, or CSV
files with the same columns and a header row. Each job overwrites one table in the output directory.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.settings import load_settings
from tillwise.sources.schemas import (
    CLEAN_CATEGORIES_SCHEMA,
    CLEAN_EVENTS_SCHEMA,
    CLEAN_PROPERTIES_SCHEMA,
    DAY_MS,
    EVENT_COLUMNS,
    EVENT_TYPES,
    MAX_EPOCH_MS,
    RAW_CATEGORIES_SCHEMA,
    RAW_EVENTS_SCHEMA,
    RAW_PROPERTIES_SCHEMA,
    ROOT_PARENT_ID,
)
from tillwise.sources.storage import new_run_dir, write_report

# A field that cannot be parsed as its declared type becomes null, and the rest of the row is kept. A header that does
# not match the schema raises an error, because values would otherwise be read into the wrong columns.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "PERMISSIVE",
}

# Matches the first number in a property value: 'n12.500' -> 12.5, '-8 x 2' -> -8, '4,90' -> 4.
FIRST_NUMBER = r"-?[0-9]+(\.[0-9]+)?"


# Cleaning rules


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. Shop days start at midnight UTC; ``to_date`` uses the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(timestamp) / DAY_MS).cast("int"))


def valid_events(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep rows with a valid timestamp, known event type, visitor ID and item ID; convert epoch millis to timestamps.

    Duplicates are kept. Deduplication needs a shuffle, so callers add ``distinct()`` only if it affects their result.
    Only the five event columns and ``extra_columns`` are returned: Spark appends an export's partition columns to any
    explicit schema, and an arrival date column would prevent redelivered events from being deduplicated.
    """
    events = raw_df.filter(
        F.col("timestamp").between(0, MAX_EPOCH_MS)
        & F.col("event").isin(EVENT_TYPES)
        & F.col("visitorid").isNotNull()
        & F.col("itemid").isNotNull()
    )
    return events.select(*EVENT_COLUMNS, *extra_columns).withColumn(
        "timestamp", F.timestamp_millis("timestamp")
    )


def event_rejection_reason() -> Column:
    """Return a column naming the first ``valid_events`` check that a raw row fails, or null if the row is valid."""
    return (
        F.when(
            F.col("timestamp").isNull() | ~F.col("timestamp").between(0, MAX_EPOCH_MS),
            "bad_ts",
        )
        .when(F.col("event").isNull() | ~F.col("event").isin(EVENT_TYPES), "bad_event")
        .when(F.col("visitorid").isNull(), "missing_visitor")
        .when(F.col("itemid").isNull(), "missing_item")
    )


def valid_properties(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp, item ID, property and a value containing a number, and parse that number."""
    return raw_df.filter(
        F.col("timestamp").between(0, MAX_EPOCH_MS)
        & F.col("itemid").isNotNull()
        & F.col("property").isNotNull()
        & F.col("value").rlike("[0-9]")
    ).select(
        F.timestamp_millis("timestamp").alias("timestamp"),
        "itemid",
        "property",
        F.regexp_extract("value", FIRST_NUMBER, 0).cast("double").alias("value"),
    )


def deduplicate_property_snapshots(raw_df: DataFrame) -> DataFrame:
    """Deduplicate valid property rows by timestamp, item and property, keeping the minimum value on conflict."""
    return (
        valid_properties(raw_df)
        .groupBy("timestamp", "itemid", "property")
        .agg(F.min("value").alias("value"))
    )


def resolve_category_parents(raw_df: DataFrame) -> DataFrame:
    """Return one row per category with its minimum parent ID, or ``ROOT_PARENT_ID`` if it has no parent."""
    return (
        raw_df.filter(F.col("categoryid").isNotNull())
        .groupBy("categoryid")
        .agg(F.coalesce(F.min("parentid"), F.lit(ROOT_PARENT_ID)).alias("parentid"))
    )


# Jobs


def clean_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_files: str | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Write valid, deduplicated events to ``clean_events`` in timestamp order. Late events and bot traffic are kept.

    With ``by_date`` the table is partitioned by UTC date, so deliveries and backfills only touch affected partitions.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_events")
    table_dir = f"{out_dir}/clean_events"
    if csv_files:
        raw_df = (
            spark.read.schema(RAW_EVENTS_SCHEMA)
            .options(**CSV_OPTIONS)
            .csv(f"{data_dir}/{csv_files}")
        )
    else:
        raw_df = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
            f"{data_dir}/raw_events.parquet"
        )

    # Sort on all columns so that a burst of events with the same timestamp can be split across files, avoiding skew.
    events = valid_events(raw_df)
    if by_date:
        events = events.withColumn("date", to_utc_date("timestamp"))
        _overwrite_all_partitions(
            _sort_and_deduplicate(events, ["date", *EVENT_COLUMNS]), table_dir
        )
    else:
        _sort_and_deduplicate(events, EVENT_COLUMNS).write.mode("overwrite").parquet(
            table_dir
        )
    return spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(table_dir).drop("date")


def _sort_and_deduplicate(rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort and deduplicate rows. Range partitioning co-locates duplicates, so ``distinct`` needs no extra shuffle."""
    return (
        rows.repartitionByRange(*sort_columns)
        .distinct()
        .sortWithinPartitions(*sort_columns)
    )


def _overwrite_all_partitions(rows: DataFrame, table_dir: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "date"
    ).parquet(table_dir)


def clean_properties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_files: str | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Write the numeric property history to ``clean_properties``. ``csv_files`` may be a glob matching several files.

    With ``by_date`` the table is partitioned by the snapshots' UTC date.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_properties")
    table_dir = f"{out_dir}/clean_properties"
    if csv_files:
        raw_df = (
            spark.read.schema(RAW_PROPERTIES_SCHEMA)
            .options(**CSV_OPTIONS)
            .csv(f"{data_dir}/{csv_files}")
        )
    else:
        raw_df = spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )

    snapshots = deduplicate_property_snapshots(raw_df)
    if by_date:
        _overwrite_all_partitions(
            snapshots.withColumn("date", to_utc_date("timestamp")).hint(
                "rebalance", "date"
            ),
            table_dir,
        )
    else:
        snapshots.write.mode("overwrite").parquet(table_dir)
    return spark.read.schema(CLEAN_PROPERTIES_SCHEMA).parquet(table_dir).drop("date")


def clean_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Write ``clean_categories``. Orphaned categories and cycles are kept; ``category_paths`` flags them."""
    out_dir = out_dir or new_run_dir(spark, "clean_categories")
    if csv_files:
        raw_df = (
            spark.read.schema(RAW_CATEGORIES_SCHEMA)
            .options(**CSV_OPTIONS)
            .csv(f"{data_dir}/{csv_files}")
        )
    else:
        raw_df = spark.read.schema(RAW_CATEGORIES_SCHEMA).parquet(
            f"{data_dir}/raw_categories.parquet"
        )

    resolve_category_parents(raw_df).write.mode("overwrite").parquet(
        f"{out_dir}/clean_categories"
    )
    return spark.read.schema(CLEAN_CATEGORIES_SCHEMA).parquet(
        f"{out_dir}/clean_categories"
    )


def _reconcile_row_counts(
    raw_df: DataFrame,
    reason_expr: Column,
    reasons: Sequence[str],
    clean_stats: DataFrame,
) -> dict[str, object]:
    """Break down the raw row count into rejected rows by reason, dropped duplicates and retained rows.

    ``clean_stats`` is a single-row summary of the clean table that includes ``rows_after``.
    """
    rejection_counts = [
        F.count_if(reason_expr == reason).alias(f"rows_dropped_{reason}")
        for reason in reasons
    ]
    before = raw_df.agg(F.count("*").alias("rows_before"), *rejection_counts).first()
    after = clean_stats.first()
    duplicate_count = before.rows_before - sum(before[1:]) - after.rows_after
    return {**before.asDict(), "duplicates_dropped": duplicate_count, **after.asDict()}


def clean_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Clean all three sources, write a Markdown summary for each, and return the data quality metrics.

    Each dropped row is counted once, under the first check it fails, so each source's counts sum to its raw row count.
    Events and properties are partitioned by date to support daily updates and backfills.
    """
    settings = load_settings(config_file).clean
    out_dir = out_dir or new_run_dir(spark, "clean_all_sources")

    raw_dfs = {}
    for source, schema, csv_files in (
        ("events", RAW_EVENTS_SCHEMA, settings.events_csv),
        ("properties", RAW_PROPERTIES_SCHEMA, settings.properties_csv),
        ("categories", RAW_CATEGORIES_SCHEMA, settings.categories_csv),
    ):
        if csv_files:
            raw_dfs[source] = (
                spark.read.schema(schema)
                .options(**CSV_OPTIONS)
                .csv(f"{data_dir}/{csv_files}")
            )
        else:
            raw_dfs[source] = spark.read.schema(schema).parquet(
                f"{data_dir}/raw_{source}.parquet"
            )
    summaries = {}

    event_stats = clean_events(
        spark, data_dir, out_dir, settings.events_csv, by_date=True
    ).agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("visitorid").alias("unique_visitors"),
        F.count_distinct("itemid").alias("unique_items"),
        to_utc_date(F.min("timestamp")).alias("date_min"),
        to_utc_date(F.max("timestamp")).alias("date_max"),
    )
    reasons = ["bad_ts", "bad_event", "missing_visitor", "missing_item"]
    summaries["events"] = _reconcile_row_counts(
        raw_dfs["events"], event_rejection_reason(), reasons, event_stats
    )

    property_stats = clean_properties(
        spark, data_dir, out_dir, settings.properties_csv, by_date=True
    ).agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("itemid").alias("unique_items"),
        F.count_distinct("property").alias("unique_properties"),
    )
    property_rejection_reason = (
        F.when(
            F.col("timestamp").isNull() | ~F.col("timestamp").between(0, MAX_EPOCH_MS),
            "bad_ts",
        )
        .when(F.col("value").isNull() | ~F.col("value").rlike("[0-9]"), "bad_value")
        .when(F.col("itemid").isNull() | F.col("property").isNull(), "missing_ids")
    )
    reasons = ["bad_ts", "bad_value", "missing_ids"]
    summaries["properties"] = _reconcile_row_counts(
        raw_dfs["properties"], property_rejection_reason, reasons, property_stats
    )

    category_stats = clean_categories(
        spark, data_dir, out_dir, settings.categories_csv
    ).agg(
        F.count("*").alias("rows_after"),
        F.count("categoryid").alias("unique_categories"),
        F.count_distinct("parentid").alias("unique_parents"),
    )
    category_rejection_reason = F.when(F.col("categoryid").isNull(), "missing")
    summaries["categories"] = _reconcile_row_counts(
        raw_dfs["categories"], category_rejection_reason, ["missing"], category_stats
    )

    report = []
    for source, metrics in summaries.items():
        write_report(
            spark,
            f"{out_dir}/reports/cleaning_{source}.md",
            f"Cleaning of {source}",
            {"Summary": metrics},
        )
        for metric, value in metrics.items():
            report.append(
                {
                    "source": source,
                    "metric": metric,
                    "value": None if value is None else str(value),
                }
            )
    return spark.createDataFrame(pa.Table.from_pylist(report))


def quarantine_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each distinct raw row that cleaning drops to ``quarantined_events``, with its reason and drop count.

    The sum of ``dropped_rows`` plus the clean event count equals the raw row count, so every dropped row is auditable.
    """
    out_dir = out_dir or new_run_dir(spark, "quarantine_events")
    raw_df = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
        f"{data_dir}/raw_events.parquet"
    )

    counts = (
        raw_df.groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("fault", event_rejection_reason())
    )
    quarantined = counts.select(
        *EVENT_COLUMNS,
        F.coalesce("fault", F.lit("duplicate")).alias("reason"),
        F.when(F.col("fault").isNull(), F.col("copies") - 1)
        .otherwise(F.col("copies"))
        .alias("dropped_rows"),
    ).filter(F.col("dropped_rows") > 0)

    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantined_events")
    return spark.read.schema(quarantined.schema).parquet(
        f"{out_dir}/quarantined_events"
    )
