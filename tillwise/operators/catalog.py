"""Product catalog jobs: current and historical item attributes, the category tree, and integrity checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.sources.cleaning import (
    resolve_category_parents,
    deduplicate_property_snapshots,
    to_utc_date,
    valid_events,
    valid_properties,
)
from tillwise.sources.schemas import (
    EVENT_COLUMNS,
    RAW_CATEGORIES_SCHEMA,
    RAW_EVENTS_SCHEMA,
    RAW_PROPERTIES_SCHEMA,
    ROOT_PARENT_ID,
)
from tillwise.sources.storage import checkpoint_with_size_hint, ensure_checkpoint_dir

ATTRIBUTES = ["price", "categoryid"]

# Target number of events per shard when the as-of join salts a skewed (item, date) key.
EVENTS_PER_SHARD = 200_000


# Item attributes


def category_id(value: Column) -> Column:
    """Cast a property value (a double) to a category ID, returning null if it is outside the bigint range."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))


def get_latest_attributes(properties: DataFrame, which: str = "latest") -> DataFrame:
    """Return each item's latest price and category from a parsed property history, breaking ties by smaller value.

    With ``which="first"``, use the earliest snapshot instead, which avoids data leakage from later changes.
    """
    if which not in ("latest", "first"):
        raise ValueError(f"The snapshot must be 'latest' or 'first', not {which!r}.")
    millis = F.unix_millis("timestamp")
    sort_key = F.struct(
        (-millis if which == "latest" else millis).alias("order"), "value"
    )
    price = F.min(F.when(F.col("property") == "price", sort_key))["value"]
    category = F.min(F.when(F.col("property") == "categoryid", sort_key))["value"]
    return (
        properties.filter(F.col("property").isin(ATTRIBUTES))
        .groupBy("itemid")
        .agg(price.alias("price"), category_id(category).alias("categoryid"))
    )


def item_attributes(
    spark: SparkSession, data_dir: str, which: str = "latest"
) -> DataFrame:
    """Return the 'latest' or 'first' price and category for each item. Missing properties are null."""
    raw_properties = spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
        f"{data_dir}/raw_properties.parquet"
    )
    return get_latest_attributes(valid_properties(raw_properties), which)


def events_asof_attributes(
    spark: SparkSession, data_dir: str, events_per_shard: int = EVENTS_PER_SHARD
) -> DataFrame:
    """Enrich each event with the item's price and category as of the event time."""
    raw_events = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
        f"{data_dir}/raw_events.parquet"
    )
    raw_properties = spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
        f"{data_dir}/raw_properties.parquet"
    )
    return join_attributes_as_of(
        valid_events(raw_events).distinct(),
        deduplicate_property_snapshots(raw_properties),
        events_per_shard,
    )


def join_attributes_as_of(
    events: DataFrame, properties: DataFrame, events_per_shard: int = EVENTS_PER_SHARD
) -> DataFrame:
    """Join cleaned events to their item's latest ``price`` and ``categoryid`` at or before the event time.

    Events and snapshots are unioned, and a window forward-fills the last known values. The window is partitioned by
    item and date, and each partition is seeded with the values known at midnight. Skewed (item, date) keys are salted
    into shards, with their snapshots replicated to each shard, so no single task sorts all events of a hot item.
    """
    ensure_checkpoint_dir(events.sparkSession)
    item_day_keys = ["itemid", "date"]

    events = events.withColumn("date", to_utc_date("timestamp"))
    snapshots = properties.filter(F.col("property").isin(ATTRIBUTES)).select(
        "itemid",
        to_utc_date("timestamp").alias("date"),
        "timestamp",
        *[
            F.when(F.col("property") == name, F.col("value")).alias(name)
            for name in ATTRIBUTES
        ],
    )

    # Compute start-of-day values for each day with events. The window sees at most two rows per item and calendar day.
    daily_counts = events.groupBy(*item_day_keys).agg(F.count("*").alias("events"))
    end_of_day_values = snapshots.groupBy(*item_day_keys).agg(
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("timestamp"))).alias(
                name
            )
            for name in ATTRIBUTES
        ]
    )
    start_of_day_window = (
        Window.partitionBy("itemid")
        .orderBy("date", F.asc_nulls_last("events"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start_of_day_values = (
        daily_counts.unionByName(end_of_day_values, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(start_of_day_window)
                for name in ATTRIBUTES
            }
        )
        .filter(F.col("events").isNotNull())
        .drop("events")
    )

    skewed_keys = checkpoint_with_size_hint(
        daily_counts.filter(F.col("events") > events_per_shard), for_join=True
    )
    num_shards = F.coalesce(F.ceil(F.col("events") / events_per_shard), F.lit(1))
    sharded_events = events.join(skewed_keys, item_day_keys, "left").withColumn(
        "shard", F.pmod(F.xxhash64(*EVENT_COLUMNS), num_shards)
    )
    replicated_snapshots = (
        snapshots.unionByName(start_of_day_values, allowMissingColumns=True)
        .join(skewed_keys, item_day_keys, "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
    )

    # Nulls sort first, so start-of-day values (null timestamp) lead each partition, and snapshots (null event) precede
    # events in the same millisecond.
    forward_fill_window = (
        Window.partitionBy(*item_day_keys, "shard")
        .orderBy("timestamp", "event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sharded_events.unionByName(replicated_snapshots, allowMissingColumns=True)
        .select(
            *EVENT_COLUMNS,
            *[
                F.last(name, ignorenulls=True).over(forward_fill_window).alias(name)
                for name in ATTRIBUTES
            ],
        )
        .filter(F.col("event").isNotNull())
        .withColumn("categoryid", category_id(F.col("categoryid")))
    )


# Category tree


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every category's root, depth and path, and flag orphaned branches and cycles.

    Uses pointer jumping: each iteration prepends to an unresolved path the path of the ancestor it points to, so paths
    double in length and a tree of depth d takes log2(d) iterations. Once an iteration resolves no new paths, the
    remaining categories are in a cycle or descend from one.
    """
    ensure_checkpoint_dir(spark)
    tree = resolve_category_parents(
        spark.read.schema(RAW_CATEGORIES_SCHEMA).parquet(
            f"{data_dir}/raw_categories.parquet"
        )
    )

    # The rebalance hint adds a plain shuffle before the join, so AQE can split the skew from a parent with many children.
    parent_ids = (
        tree.select(F.col("categoryid").alias("above"))
        .filter(F.col("above") != ROOT_PARENT_ID)
        .hint("rebalance")
    )
    root_status = F.when(F.col("parentid") == ROOT_PARENT_ID, "ok").when(
        F.col("above").isNull(), "orphan"
    )
    paths = (
        tree.join(parent_ids, F.col("parentid") == F.col("above"), "left")
        .select(
            "categoryid",
            "above",
            F.array("categoryid").alias("path"),
            root_status.alias("status"),
        )
        .checkpoint()
    )

    joined_path = F.concat("upper.path", "lower.path")
    prev_unresolved_count = None
    while (
        unresolved_count := paths.filter(F.col("above").isNotNull()).count()
    ) not in (0, prev_unresolved_count):
        extended_paths = (
            paths.alias("lower")
            .join(
                paths.alias("upper"), F.col("lower.above") == F.col("upper.categoryid")
            )
            .select(
                "lower.categoryid",
                "upper.above",
                joined_path.alias("path"),
                "upper.status",
            )
        )
        paths = (
            paths.filter(F.col("above").isNull())
            .unionByName(extended_paths)
            .checkpoint()
        )
        prev_unresolved_count = unresolved_count

    resolved_path = F.when(F.col("above").isNull(), F.col("path"))
    return paths.select(
        "categoryid",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        resolved_path[0].alias("root_id"),
        (F.array_size(resolved_path) - 1).alias("depth"),
        resolved_path.alias("path"),
    )


def category_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, cart additions and sales so that each category's totals include all of its descendants."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )

    item_counts = events.groupBy("itemid").agg(
        F.count_if(F.col("event") == "view").alias("views"),
        F.count_if(F.col("event") == "addtocart").alias("adds"),
        F.count_if(F.col("event") == "transaction").alias("sales"),
    )
    # Each item belongs to only one category, so distinct item counts are additive across the tree like other metrics.
    category_counts = (
        item_counts.join(get_latest_attributes(properties), "itemid")
        .groupBy("categoryid")
        .agg(
            F.count("*").alias("active_items"),
            *[F.sum(name).alias(name) for name in ("views", "adds", "sales")],
        )
    )
    # A path contains the category and its ancestors. Categories in a cycle have a null path, so explode drops them.
    return (
        category_paths(spark, data_dir)
        .join(category_counts, "categoryid", "left")
        .withColumn("categoryid", F.explode("path"))
        .groupBy("categoryid")
        .agg(
            F.count("*").alias("subtree_categories"),
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("active_items", "views", "adds", "sales")
            ],
        )
    )


# Integrity checks


def catalog_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that affect the models: missing attributes, orphaned references and null order IDs."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )
    tree = resolve_category_parents(
        spark.read.schema(RAW_CATEGORIES_SCHEMA).parquet(
            f"{data_dir}/raw_categories.parquet"
        )
    )
    category_ids = tree.select(F.col("categoryid").alias("listed_id"))

    # Pre-aggregate items and children per category to avoid skew: a large category is a single row in the joins.
    items_per_category = (
        events.select("itemid")
        .distinct()
        .join(get_latest_attributes(properties), "itemid", "left")
        .groupBy("categoryid")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("price").isNull()).alias("unpriced"),
        )
        .join(category_ids, F.col("categoryid") == F.col("listed_id"), "left")
    )
    children_per_parent = (
        tree.filter(F.col("parentid") != ROOT_PARENT_ID)
        .groupBy("parentid")
        .agg(F.count("*").alias("children"))
        .join(category_ids, F.col("parentid") == F.col("listed_id"), "left")
    )
    purchases = events.filter(F.col("event") == "transaction").distinct()

    def build_check(name: str, checked: Column, failed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(checked), F.lit(0)).alias("checked"),
            F.coalesce(F.sum(failed), F.lit(0)).alias("failed"),
        )

    item_count = F.col("items")
    child_count = F.col("children")
    has_category = F.col("categoryid").isNotNull()
    not_in_tree = F.col("listed_id").isNull()
    item_checks = F.array(
        build_check("item_without_price", item_count, F.col("unpriced")),
        build_check(
            "item_without_category", item_count, F.when(~has_category, item_count)
        ),
        build_check(
            "category_not_in_tree",
            F.when(has_category, item_count),
            F.when(has_category & not_in_tree, item_count),
        ),
    )
    tree_checks = F.array(
        build_check("parent_not_in_tree", child_count, F.when(not_in_tree, child_count))
    )
    order_checks = F.array(
        build_check(
            "purchase_without_order",
            F.lit(1),
            F.when(F.col("transactionid").isNull(), 1),
        )
    )
    return (
        items_per_category.agg(item_checks.alias("checks"))
        .union(children_per_parent.agg(tree_checks))
        .union(purchases.agg(order_checks))
        .select(F.inline("checks"))
        .withColumn("passed", F.col("failed") == 0)
    )
