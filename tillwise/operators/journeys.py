"""A bucketed copy of the clean events that supports per-visitor analysis without a shuffle.

Events and visitor summaries are stored as tables with the same number of buckets. Bucketing by visitor alone would
cause skew by sending all of a crawler's events to one task. Each journey is therefore split into size-limited chunks of
consecutive events, indexed by ``leg``, and events are bucketed by the salted key ``lane`` (``visitorid`` XOR ``leg``).
The first chunk's key equals the visitor ID. Nearly every journey fits in that chunk and is co-located with its summary.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.order_statistics import add_global_row_number
from tillwise.sources.cleaning import valid_events
from tillwise.sources.schemas import (
    CLEAN_EVENTS_SCHEMA,
    EVENT_COLUMNS,
    RAW_EVENTS_SCHEMA,
)
from tillwise.sources.storage import (
    MAX_BROADCAST_ROWS,
    checkpoint_with_size_hint,
    ensure_checkpoint_dir,
    glob_paths,
    new_run_dir,
    read_json_record,
    write_json_record,
)

EVENTS_PER_CHUNK = 1_000_000
EVENTS_PER_BUCKET = 20_000_000
# The maximum matches Spark's bucket limit.
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000

JOURNEY_ORDER = ["timestamp", "itemid", "event", "transactionid"]
SUMMARY_COLUMNS = ["visitor_events", "visitor_sales", "first_seen", "last_seen"]

# Schema and sort columns for each table. The first sort column is the bucket key. For each chunk after the first,
# ``legs_after`` holds the timestamp of the previous chunk's last event.
TABLES = {
    "events": (
        f"{CLEAN_EVENTS_SCHEMA}, leg bigint, lane bigint",
        ["lane", "visitorid", *JOURNEY_ORDER],
    ),
    "visitors": (
        "visitorid bigint, visitor_events bigint, visitor_sales bigint, first_seen timestamp, last_seen timestamp, "
        "legs_after array<timestamp>",
        ["visitorid"],
    ),
}


def write_journeys(
    events: DataFrame, out_dir: str, events_per_leg: int = EVENTS_PER_CHUNK
) -> None:
    """Write already deduplicated clean events and their visitor summaries to ``journeys``, overwriting both tables."""
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    observation = Observation()
    events = (
        events.select(*EVENT_COLUMNS)
        .observe(observation, F.count("*").alias("events"))
        .checkpoint()
    )
    event_count = observation.get["events"]
    visitors = events.groupBy("visitorid").agg(
        F.count("*").alias("visitor_events"),
        F.count_if(F.col("event") == "transaction").alias("visitor_sales"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    visitors = visitors.checkpoint()

    # Number the events of all multi-chunk journeys in one distributed sort. There is at most one such visitor per
    # ``events_per_leg`` events, so the unpartitioned window stays small.
    hot_keys = visitors.filter(F.col("visitor_events") > events_per_leg)
    row_offset = F.sum("visitor_events").over(Window.orderBy("visitorid")) - F.col(
        "visitor_events"
    )
    hot_keys = checkpoint_with_size_hint(
        hot_keys.select("visitorid", row_offset.alias("ahead")), for_join=True
    )
    chunked_events = (
        add_global_row_number(
            events.join(hot_keys, "visitorid"), ["visitorid", *JOURNEY_ORDER], "number"
        )
        .withColumn("event_no", F.col("number") - F.col("ahead"))
        .withColumn("leg", F.floor((F.col("event_no") - 1) / events_per_leg))
    )
    chunk_end_times = (
        chunked_events.filter(F.col("event_no") % events_per_leg == 0)
        .groupBy("visitorid")
        .agg(F.sort_array(F.collect_list("timestamp")).alias("legs_after"))
    )
    num_extra_chunks = F.floor((F.col("visitor_events") - 1) / events_per_leg).cast(
        "int"
    )
    table_dfs = {
        "events": events.join(hot_keys, "visitorid", "left_anti")
        .select(*EVENT_COLUMNS, F.lit(0).alias("leg"))
        .union(chunked_events.select(*EVENT_COLUMNS, "leg"))
        .withColumn("lane", F.col("visitorid").bitwiseXOR(F.col("leg"))),
        "visitors": visitors.join(chunk_end_times, "visitorid", "left").withColumn(
            "legs_after", F.slice("legs_after", 1, num_extra_chunks)
        ),
    }

    # Clear the layout metadata first and write it last, so an interrupted overwrite leaves no readable partial store.
    buckets = min(
        max(math.ceil(event_count / EVENTS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS
    )
    write_json_record(spark, f"{out_dir}/journeys/layout.json", None)
    (base_dir,) = glob_paths(spark, f"{out_dir}/journeys")
    for table, (_, sort_cols) in TABLES.items():
        # Repartitioning and bucketing use the same hash, so each bucket is written as one sorted file.
        writer = (
            table_dfs[table]
            .repartition(buckets, sort_cols[0])
            .write.bucketBy(buckets, sort_cols[0])
            .sortBy(*sort_cols)
        )
        writer.saveAsTable(
            _catalog_name(base_dir, table, buckets),
            "parquet",
            "overwrite",
            path=f"{base_dir}/{table}",
        )
    layout = {
        "buckets": buckets,
        "events_per_leg": events_per_leg,
        "events": event_count,
    }
    write_json_record(spark, f"{out_dir}/journeys/layout.json", layout)


def open_journeys(
    spark: SparkSession, store_dir: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the stored events, visitor summaries and layout metadata. Works in any session, even without a metastore.

    Spark reads bucketing metadata only from its catalog, so the tables are registered there if they are missing.
    """
    layout = read_json_record(spark, f"{store_dir}/journeys/layout.json")
    if not layout:
        raise FileNotFoundError(
            f"There are no complete stored journeys in {store_dir}. Run visitor_journeys first."
        )
    (base_dir,) = glob_paths(spark, f"{store_dir}/journeys")
    escaped_dir = base_dir.replace("\\", "\\\\").replace("'", "\\'")

    tables = []
    for table, (schema, sort_cols) in TABLES.items():
        name = _catalog_name(base_dir, table, layout["buckets"])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
            f"CLUSTERED BY ({sort_cols[0]}) SORTED BY ({', '.join(sort_cols)}) INTO {layout['buckets']} BUCKETS "
            f"LOCATION '{escaped_dir}/{table}'"
        )
        spark.catalog.refreshTable(name)
        tables.append(spark.table(name))
    return *tables, layout


def _catalog_name(base_dir: str, table: str, buckets: int) -> str:
    return f"journey_{table}_{hashlib.sha256(f'{buckets} {base_dir}'.encode()).hexdigest()[:16]}"


def read_journeys(
    spark: SparkSession, store_dir: str, visitor: int | None = None
) -> DataFrame:
    """Return full journeys for one ``visitor`` or all visitors, with event numbers, time gaps and summary columns.

    The window and the summary join run per bucket. Filtering by visitor prunes the scan to the buckets holding that
    visitor's chunks. An unknown visitor returns no rows.
    """
    events, visitors, layout = open_journeys(spark, store_dir)
    chunk_size = layout["events_per_leg"]
    if visitor is not None:
        visitors = visitors.filter(F.col("visitorid") == visitor)
        num_chunks = math.ceil(
            sum(row.visitor_events for row in visitors.collect()) / chunk_size
        )
        bucket_keys = [visitor ^ chunk_index for chunk_index in range(num_chunks)]
        events = events.filter(
            F.col("lane").isin(bucket_keys) & (F.col("visitorid") == visitor)
        )

    first_chunks = visitors.select(
        F.col("visitorid").alias("lane"), F.struct(*SUMMARY_COLUMNS).alias("of_lane")
    )
    extra_chunks = visitors.select(
        "visitorid",
        F.struct(*SUMMARY_COLUMNS).alias("of_leg"),
        F.posexplode("legs_after").alias("leg", "after"),
    ).withColumn("leg", F.col("leg") + 1)
    if layout["events"] // chunk_size <= MAX_BROADCAST_ROWS:
        extra_chunks = F.broadcast(extra_chunks)

    window = Window.partitionBy("lane", "visitorid").orderBy(*JOURNEY_ORDER)
    gap_ms = F.unix_millis("timestamp") - F.unix_millis(F.coalesce("previous", "after"))
    return (
        events.withColumns(
            {
                "number": F.row_number().over(window),
                "previous": F.lag("timestamp").over(window),
            }
        )
        .join(first_chunks.hint("merge"), "lane", "left")
        .join(extra_chunks, ["visitorid", "leg"], "left")
        .select(
            "visitorid",
            (F.col("leg") * chunk_size + F.col("number")).alias("event_no"),
            "timestamp",
            "event",
            "itemid",
            "transactionid",
            (gap_ms / 1000).alias("gap_seconds"),
            *[
                F.coalesce("of_leg", "of_lane")[name].alias(name)
                for name in SUMMARY_COLUMNS
            ],
        )
    )


def visitor_journeys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    events_per_leg: int = EVENTS_PER_CHUNK,
) -> DataFrame:
    """Clean and deduplicate the raw events, write the bucketed tables, and return every visitor's journey from them."""
    out_dir = out_dir or new_run_dir(spark, "visitor_journeys")
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    write_journeys(events, out_dir, events_per_leg)
    return read_journeys(spark, out_dir)
