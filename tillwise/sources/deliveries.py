"""Ingest daily deliveries and incrementally update the stored tables.

Each job stores its tables in the output directory. The first run bootstraps them from the raw exports; later runs
only apply the deliveries in the input directory. Jobs never rewrite existing files and derive the pending changes
from the stored data. They are therefore idempotent: a delivery can be reapplied and an interrupted run can be retried.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.features import COUNT_COLUMNS, HORIZON_DAYS, aggregate_item_days
from tillwise.operators.sequences import ITEM_INDEX, index_items
from tillwise.sources.cleaning import (
    deduplicate_property_snapshots,
    to_utc_date,
    valid_events,
)
from tillwise.sources.schemas import (
    CLEAN_EVENTS_SCHEMA,
    CLEAN_PROPERTIES_SCHEMA,
    EVENT_COLUMNS,
    EVENT_LINES_SCHEMA,
    RAW_EVENTS_SCHEMA,
    RAW_PROPERTIES_SCHEMA,
)
from tillwise.sources.storage import (
    VersionedUpsertTable,
    append_missing_rows,
    checkpoint_with_size_hint,
    ensure_checkpoint_dir,
    glob_paths,
    new_run_dir,
)

HEADER = ",".join(EVENT_COLUMNS)
LINE_KEY = ["file_name", "line_no"]
URI_SCHEME_PATTERN = r"^[^/:]+:/+"
# An item's features are recomputed together, so the feature table is hash-partitioned by item.
ITEM_BUCKETS = 16

MERGED_EVENTS_SCHEMA = f"{CLEAN_EVENTS_SCHEMA}, first_delivered_on date, date date"
ITEM_DAY_FEATURES_SCHEMA = (
    "itemid bigint, date date, views bigint, adds bigint, sales bigint, "
    "sales_sum_7d bigint, sales_sum_30d bigint, target_next7 bigint"
)


# Event files


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the five event columns and a ``status``, skipping empty lines and headers.

    Every comma is a delimiter, nothing is trimmed, and empty fields become null. Malformed lines get nulls in all five
    columns. Spark's CSV reader is too lenient for this: it accepts padded numbers and truncates or pads the field list.
    """
    status = F.when(F.size("fields") != len(EVENT_COLUMNS), "bad_field_count")
    parsed_columns = []
    for position, name in enumerate(EVENT_COLUMNS):
        text = F.when(F.get("fields", position) != "", F.get("fields", position))
        if name == "event":
            parsed_columns.append(text.alias(name))
        else:
            number = F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
            status = status.when(text.isNotNull() & number.isNull(), "bad_number")
            parsed_columns.append(number.alias(name))

    # `inline` ensures each line is parsed once. Otherwise Spark would repeat the parsing in every downstream filter.
    return (
        lines.filter(~F.col("line").isin("", HEADER))
        .withColumn("fields", F.split("line", ","))
        .select(
            *lines.columns,
            F.inline(
                F.array(
                    F.struct(status.otherwise("ok").alias("status"), *parsed_columns)
                )
            ),
        )
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", F.col(name))
                for name in EVENT_COLUMNS
            }
        )
    )


def ingest_event_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Load delivered lines into the typed ``ingested_events`` table; quarantine malformed ones in ``rejected_lines``.

    Lines are read from ``event_lines.parquet``, or from the directory or glob ``csv_files`` under ``data_dir``.
    Each line is keyed by its file path relative to ``data_dir`` and its line number, so reloading a file is a no-op.
    Returns the stored parse result for every line of these files.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_event_files")
    ensure_checkpoint_dir(spark)
    if csv_files:
        (input_dir,) = glob_paths(spark, data_dir)
        # Spark reports file paths as URLs with literal plus signs, so escape those before decoding.
        path = F.url_decode(
            F.replace(
                F.regexp_replace("_metadata.file_path", URI_SCHEME_PATTERN, ""),
                F.lit("+"),
                F.lit("%2B"),
            )
        )
        file_name = F.substr(
            path,
            F.lit(len(re.sub(URI_SCHEME_PATTERN, "", f"{input_dir.rstrip('/')}/")) + 1),
        )
        # Large files are split into blocks across tasks. Number the lines within each block, then offset them by the
        # line count of the preceding blocks.
        raw_lines = spark.read.text(f"{data_dir}/{csv_files}").select(
            file_name.alias("file_name"),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
        block_keys = ["file_name", "file_block_start"]
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("file_block_start")
        )
        block_offsets = (
            raw_lines.groupBy(*block_keys)
            .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
            .select(*block_keys, (last_line_no - F.col("last_serial")).alias("shift"))
        )
        lines = raw_lines.join(block_offsets, block_keys).withColumn(
            "line_no", F.col("serial") + F.col("shift")
        )
    else:
        lines = spark.read.schema(EVENT_LINES_SCHEMA).parquet(
            f"{data_dir}/event_lines.parquet"
        )

    is_ok = F.col("status") == "ok"
    parsed_lines = parse_event_lines(lines).select(
        *LINE_KEY,
        "status",
        *EVENT_COLUMNS,
        F.when(~is_ok, F.col("line")).alias("raw_line"),
    )
    accepted = parsed_lines.filter(is_ok).select(*LINE_KEY, *EVENT_COLUMNS)
    rejected = parsed_lines.filter(~is_ok).select(
        *LINE_KEY, F.col("status").alias("reason"), "raw_line"
    )

    files = checkpoint_with_size_hint(
        lines.select("file_name").distinct(), for_join=True
    )
    # File names include their date, so Parquet min/max statistics prune nearly all earlier loads.
    in_range = F.col("file_name").between(
        *files.agg(F.min("file_name"), F.max("file_name")).first()
    )
    stored_tables = []
    for rows, table_dir in (
        (accepted, f"{out_dir}/ingested_events"),
        (rejected, f"{out_dir}/rejected_lines"),
    ):
        if glob_paths(spark, table_dir):
            rows = rows.join(
                spark.read.schema(rows.schema).parquet(table_dir).filter(in_range),
                LINE_KEY,
                "left_anti",
            )
        rows.write.mode("append").parquet(table_dir)
        stored_tables.append(
            spark.read.schema(rows.schema).parquet(table_dir).filter(in_range)
        )

    return (
        stored_tables[0]
        .unionByName(stored_tables[1], allowMissingColumns=True)
        .join(files, "file_name", "left_semi")
        .select(
            *LINE_KEY,
            F.coalesce("reason", F.lit("ok")).alias("status"),
            *EVENT_COLUMNS,
            "raw_line",
        )
    )


def merge_event_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert delivered events that are not yet in ``merged_events``, regardless of how late they arrive.

    The table is partitioned by event date. ``first_delivered_on`` is null for events from the original export.
    """
    out_dir = out_dir or new_run_dir(spark, "merge_event_deliveries")
    table_dir = f"{out_dir}/merged_events"
    ensure_checkpoint_dir(spark)

    if not glob_paths(spark, f"{table_dir}/_SUCCESS"):
        initial_events = (
            valid_events(
                spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
                    f"{data_dir}/raw_events.parquet"
                )
            )
            .distinct()
            .withColumns(
                {
                    "first_delivered_on": F.lit(None).cast("date"),
                    "date": to_utc_date("timestamp"),
                }
            )
        )
        append_missing_rows(initial_events, table_dir, EVENT_COLUMNS)

    lines = spark.read.schema(EVENT_LINES_SCHEMA).parquet(
        f"{data_dir}/event_lines.parquet"
    )
    delivered_events = (
        valid_events(parse_event_lines(lines), "delivered_on")
        .groupBy(*EVENT_COLUMNS)
        .agg(F.min("delivered_on").alias("first_delivered_on"))
        .withColumn("date", to_utc_date("timestamp"))
    )
    append_missing_rows(delivered_events, table_dir, EVENT_COLUMNS)

    return spark.read.schema(MERGED_EVENTS_SCHEMA).parquet(table_dir).drop("date")


# Tables derived from the events


def _with_sums_and_target(counts: DataFrame) -> DataFrame:
    """Add rolling sales sums over each item's last 7 and 30 rows, and the target: its sales exactly one week later."""
    item_window = Window.partitionBy("itemid").orderBy("day_no")
    target = F.sum("sales").over(item_window.rangeBetween(HORIZON_DAYS, HORIZON_DAYS))
    return counts.withColumn("day_no", F.unix_date("date")).select(
        "itemid",
        "date",
        *COUNT_COLUMNS,
        F.sum("sales").over(item_window.rowsBetween(-6, 0)).alias("sales_sum_7d"),
        F.sum("sales").over(item_window.rowsBetween(-29, 0)).alias("sales_sum_30d"),
        F.coalesce(target, F.lit(0)).alias("target_next7"),
    )


def refresh_item_day_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply deliveries to ``item_day_features`` and return each row with its change type since the initial version.

    A late event affects its own day, the subsequent rolling sums and the target one week earlier. Affected item-days
    are re-aggregated from the merged events to avoid double counting, and the rolling sums of those items are
    recomputed from their stored counts. Only new or changed rows are written.
    """
    out_dir = out_dir or new_run_dir(spark, "refresh_item_day_features")
    keys = ["itemid", "date"]
    bucket = F.pmod(F.hash("itemid"), ITEM_BUCKETS)
    table = VersionedUpsertTable(
        spark, f"{out_dir}/item_day_features", ITEM_DAY_FEATURES_SCHEMA, keys, bucket
    )

    merge_event_deliveries(spark, data_dir, out_dir)
    events = spark.read.schema(MERGED_EVENTS_SCHEMA).parquet(f"{out_dir}/merged_events")
    if table.next_version() == 0:
        table.upsert(
            _with_sums_and_target(
                aggregate_item_days(events.filter(F.col("first_delivered_on").isNull()))
            )
        )

    lines = spark.read.schema(EVENT_LINES_SCHEMA).parquet(
        f"{data_dir}/event_lines.parquet"
    )
    delivered_events = valid_events(parse_event_lines(lines))
    affected_keys = delivered_events.select(
        "itemid", to_utc_date("timestamp").alias("date")
    ).distinct()
    affected_keys = checkpoint_with_size_hint(affected_keys, for_join=True)
    # Collects at most one value per calendar day. Filtering on literals enables partition pruning.
    dates = [row.date for row in affected_keys.select("date").distinct().collect()]
    new_counts = aggregate_item_days(
        events.filter(F.col("date").isin(dates)).join(affected_keys, keys, "left_semi")
    )

    existing = table.read(
        parts=table.parts_of(affected_keys), keys=affected_keys.select("itemid")
    )
    counts = (
        existing.join(affected_keys, keys, "left_anti")
        .select(*keys, *COUNT_COLUMNS)
        .unionByName(new_counts)
    )
    table.upsert(
        _with_sums_and_target(counts).join(existing, existing.columns, "left_anti")
    )

    current = table.read()
    values = F.struct(*[name for name in current.columns if name not in keys])
    baseline = table.read(before=1).select(*keys, values.alias("was"))
    action = (
        F.when(F.col("was").isNull(), "inserted")
        .when(values == F.col("was"), "unchanged")
        .otherwise("updated")
    )
    return current.join(baseline, keys, "left").select(
        *current.columns, action.alias("action")
    )


def extend_item_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    saved_index: str | None = None,
) -> DataFrame:
    """Add unseen items from the deliveries to ``extended_item_index``, assigning the next available indices.

    The table is initialized from ``saved_index`` (the output of the ``item_index`` job), or else from the raw export.
    Assigned indices never change, because trained models depend on them.
    """
    out_dir = out_dir or new_run_dir(spark, "extend_item_index")
    table = VersionedUpsertTable(
        spark,
        f"{out_dir}/extended_item_index",
        f"{ITEM_INDEX}, is_new boolean",
        ["itemid"],
    )

    if table.next_version() == 0:
        if saved_index:
            initial_index = spark.read.schema(ITEM_INDEX).parquet(saved_index)
        else:
            raw_events = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
                f"{data_dir}/raw_events.parquet"
            )
            initial_index = index_items(valid_events(raw_events))
        table.upsert(initial_index.withColumn("is_new", F.lit(False)))

    existing_index = table.read()
    lines = spark.read.schema(EVENT_LINES_SCHEMA).parquet(
        f"{data_dir}/event_lines.parquet"
    )
    new_items = index_items(valid_events(parse_event_lines(lines)), existing_index)
    max_item_idx = existing_index.agg(F.coalesce(F.max("item_idx"), F.lit(0))).scalar()
    table.upsert(
        new_items.withColumns(
            {"item_idx": F.col("item_idx") + max_item_idx, "is_new": F.lit(True)}
        )
    )
    return table.read()


# Item properties


def upsert_item_properties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert ``property_updates.parquet`` into the ``property_history`` table.

    Returns the history with each row's change type since the initial version and a flag marking the current value.
    """
    out_dir = out_dir or new_run_dir(spark, "upsert_item_properties")
    keys = ["itemid", "property", "timestamp"]
    table = VersionedUpsertTable(
        spark, f"{out_dir}/property_history", CLEAN_PROPERTIES_SCHEMA, keys
    )

    if table.next_version() == 0:
        raw_properties = spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
        table.upsert(deduplicate_property_snapshots(raw_properties))
    updates = spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
        f"{data_dir}/property_updates.parquet"
    )
    table.upsert(deduplicate_property_snapshots(updates))

    history = table.read()
    baseline = table.read(before=1).withColumnRenamed("value", "was")
    # Aggregate the latest timestamp and join on the full key to avoid skew from items with long histories.
    latest = history.groupBy("itemid", "property").agg(
        F.max("timestamp").alias("timestamp")
    )
    value = F.col("value")
    baseline_value = F.col("was")
    action = (
        F.when(baseline_value.isNull(), "inserted")
        .when(value == baseline_value, "unchanged")
        .otherwise("updated")
    )
    return (
        history.join(baseline, keys, "left")
        .join(latest.withColumn("latest", F.lit(True)), keys, "left")
        .select(
            *keys,
            value,
            action.alias("action"),
            F.col("latest").isNotNull().alias("is_current"),
        )
    )
