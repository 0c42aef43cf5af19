"""Visitor sequences and the dense indexes that next-item models need.

A visitor's sequence is their most recent events, 50 by default, ordered by timestamp and then by item ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.order_statistics import (
    ensure_window_group_limit,
    add_global_row_number,
)
from tillwise.operators.catalog import get_latest_attributes
from tillwise.settings import FeatureSettings, load_settings
from tillwise.sources.cleaning import (
    resolve_category_parents,
    clean_categories,
    clean_events,
    clean_properties,
    valid_events,
    valid_properties,
)
from tillwise.sources.schemas import (
    CLEAN_CATEGORIES_SCHEMA,
    CLEAN_EVENTS_SCHEMA,
    CLEAN_PROPERTIES_SCHEMA,
    MINUTE_MS,
    RAW_CATEGORIES_SCHEMA,
    RAW_EVENTS_SCHEMA,
    RAW_PROPERTIES_SCHEMA,
)
from tillwise.sources.storage import new_run_dir

MAX_LENGTH = FeatureSettings.max_sequence_length

ITEM_INDEX = "itemid bigint, item_idx bigint"
VISITOR_SEQUENCES = "visitorid bigint, item_seq array<bigint>"


def recent_events(
    events: DataFrame, max_length: int = MAX_LENGTH, *tiebreakers: str
) -> DataFrame:
    """Return each visitor's latest ``max_length`` events, ranked by ``recency`` (1 is the most recent).

    Spark also applies the ``row_number`` filter before the shuffle (window group limit), so each task shuffles at most
    ``max_length`` events per visitor, even for a crawler.
    """
    ensure_window_group_limit(events.sparkSession, max_length)
    recency_window = Window.partitionBy("visitorid").orderBy(
        *map(F.desc, ["timestamp", "itemid", *tiebreakers])
    )
    return events.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= max_length
    )


def get_recent_distinct_events(
    events: DataFrame, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return each visitor's latest distinct events, already partitioned and sorted for ``visitor_sequences``.

    Deduplicating in the window avoids the shuffle and hash table of a ``distinct()`` over all events. Each task
    shuffles at most ``max_length`` distinct events per visitor, plus all their duplicates.
    """
    ensure_window_group_limit(events.sparkSession, max_length)
    sort_cols = [F.desc("timestamp"), F.desc("itemid"), "event", "transactionid"]
    recency_window = Window.partitionBy("visitorid").orderBy(*sort_cols)
    is_first_occurrence = F.row_number().over(recency_window) == F.rank().over(
        recency_window
    )
    return (
        events.withColumns(
            {
                "recency": F.dense_rank().over(recency_window),
                "is_first_copy": is_first_occurrence,
            }
        )
        .filter((F.col("recency") <= max_length) & F.col("is_first_copy"))
        .select(*events.columns)
    )


def visitor_sequences(events: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Return one row per visitor with ``item_seq``, the item IDs of their latest events, oldest first."""
    # Collecting over the ranking window reuses its sort order; a groupBy would require another sort.
    recency_window = Window.partitionBy("visitorid").orderBy(
        F.desc("timestamp"), F.desc("itemid")
    )
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        recent_events(events, max_length)
        .withColumn("items", F.collect_list("itemid").over(unbounded_window))
        .filter(F.col("recency") == 1)
        .select("visitorid", F.reverse("items").alias("item_seq"))
    )


# Indexes


def index_items(
    events: DataFrame, existing_items: DataFrame | None = None
) -> DataFrame:
    """Assign 1-based item indexes by first occurrence in (visitor, timestamp, item) order. 0 is reserved for padding.

    Items in ``existing_items`` are excluded. The anti join runs after the aggregation to avoid skew on popular items.
    """
    first_seen = events.groupBy("itemid").agg(
        F.min(F.struct("visitorid", "timestamp")).alias("first")
    )
    if existing_items is not None:
        first_seen = first_seen.join(existing_items, "itemid", "left_anti")
    return add_global_row_number(
        first_seen, ["first.visitorid", "first.timestamp", "itemid"], "item_idx"
    ).drop("first")


def item_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the item index as the Parquet table ``item_index``, and as JSON Lines for consumers outside Spark."""
    out_dir = out_dir or new_run_dir(spark, "item_index")
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )

    index_items(events).write.mode("overwrite").parquet(f"{out_dir}/item_index")
    index = spark.read.schema(ITEM_INDEX).parquet(f"{out_dir}/item_index")
    index.write.mode("overwrite").json(f"{out_dir}/item_index_json")
    return index


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``cat_seq`` vocabulary: the tree's categories indexed from 1 in ID order, with current item counts."""
    tree = resolve_category_parents(
        spark.read.schema(RAW_CATEGORIES_SCHEMA).parquet(
            f"{data_dir}/raw_categories.parquet"
        )
    )
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )

    item_categories = get_latest_attributes(
        properties.filter(F.col("property") == "categoryid")
    )
    item_counts = item_categories.groupBy("categoryid").agg(F.count("*").alias("items"))
    return (
        add_global_row_number(tree.select("categoryid"), ["categoryid"], "cat_idx")
        .join(item_counts, "categoryid", "left")
        .fillna(0)
    )


# Sequences


def build_visitor_sequences(
    spark: SparkSession, clean_dir: str, out_dir: str, config_file: str | None = None
) -> DataFrame:
    """Read the clean events and write ``visitor_sequences`` (unencoded item IDs) for the recommenders and dashboard."""
    max_length = load_settings(config_file).features.max_sequence_length
    events = spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(f"{clean_dir}/clean_events")

    visitor_sequences(events, max_length).write.mode("overwrite").parquet(
        f"{out_dir}/visitor_sequences"
    )
    return spark.read.schema(VISITOR_SEQUENCES).parquet(f"{out_dir}/visitor_sequences")


def encode_sequences(
    events: DataFrame,
    items: DataFrame,
    properties: DataFrame,
    categories: DataFrame,
    keep_events: bool = False,
) -> DataFrame:
    """Encode each visitor's recent events as three equal-length arrays, using the item and category indexes.

    The arrays hold item indexes, category indexes (0 for an unknown or unindexed category) and whole minutes since the
    first event. ``keep_events`` adds the original events as a fourth array. ``events`` must already be limited to each
    visitor's most recent events.
    """
    # Combine both indexes in one lookup so the events are joined only once. AQE handles skew from popular items.
    category_lookup = (
        get_latest_attributes(properties.filter(F.col("property") == "categoryid"))
        .join(categories, "categoryid")
        .select("itemid", F.col("cat_idx").cast("int"))
    )
    index_lookup = (
        items.join(category_lookup, "itemid", "left")
        .fillna({"cat_idx": 0})
        .hint("rebalance")
    )
    event_cols = (
        ["timestamp", "itemid", "event", "transactionid"]
        if keep_events
        else ["timestamp", "itemid"]
    )
    # Repartition first: a visitor's few events are spread over tasks, so map-side aggregation would only sort and spill.
    visitor_steps = (
        events.join(index_lookup, "itemid")
        .select("visitorid", *event_cols, "item_idx", "cat_idx")
        .repartition("visitorid")
        .groupBy("visitorid")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*event_cols, "item_idx", "cat_idx"))
            ).alias("steps")
        )
    )
    start_ms = F.unix_millis(F.col("steps")[0]["timestamp"])
    elapsed_minutes = F.transform(
        "steps.timestamp",
        lambda ts: F.floor((F.unix_millis(ts) - start_ms) / MINUTE_MS),
    )
    sequences = visitor_steps.select(
        "visitorid",
        F.size("steps").alias("seq_length"),
        F.col("steps.item_idx").alias("item_seq"),
        F.col("steps.cat_idx").alias("cat_seq"),
        elapsed_minutes.cast("array<double>").alias("time_seq"),
        F.transform("steps", lambda step: step.dropFields("item_idx", "cat_idx")).alias(
            "events"
        ),
    )
    return sequences if keep_events else sequences.drop("events")


def build_reco_sequences(
    spark: SparkSession, clean_dir: str, out_dir: str, config_file: str | None = None
) -> DataFrame:
    """Read the clean tables and write ``item_index`` and ``reco_sequences`` (item, category and time per step)."""
    max_length = load_settings(config_file).features.max_sequence_length
    events = spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(f"{clean_dir}/clean_events")
    properties = spark.read.schema(CLEAN_PROPERTIES_SCHEMA).parquet(
        f"{clean_dir}/clean_properties"
    )
    tree = spark.read.schema(CLEAN_CATEGORIES_SCHEMA).parquet(
        f"{clean_dir}/clean_categories"
    )

    index_items(events).write.mode("overwrite").parquet(f"{out_dir}/item_index")
    items = spark.read.schema(ITEM_INDEX).parquet(f"{out_dir}/item_index")
    categories = add_global_row_number(
        tree.select("categoryid"), ["categoryid"], "cat_idx"
    )
    sequences = encode_sequences(
        recent_events(events, max_length), items, properties, categories
    )

    sequences.write.mode("overwrite").parquet(f"{out_dir}/reco_sequences")
    return spark.read.schema(sequences.schema).parquet(f"{out_dir}/reco_sequences")


def reco_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Clean the three raw exports, then build the sequences and the item index from the clean tables."""
    settings = load_settings(config_file).clean
    out_dir = out_dir or new_run_dir(spark, "reco_sequences")
    clean_events(spark, data_dir, out_dir, settings.events_csv)
    clean_properties(spark, data_dir, out_dir, settings.properties_csv)
    clean_categories(spark, data_dir, out_dir, settings.categories_csv)
    return build_reco_sequences(spark, out_dir, out_dir, config_file)


def summarize_lengths(sequences: DataFrame) -> DataFrame:
    """Count sequences by ``seq_length`` and add totals. The unpartitioned window processes only one row per length."""
    length_counts = sequences.groupBy("seq_length").agg(F.count("*").alias("sequences"))
    global_window = Window.partitionBy()
    return length_counts.withColumns(
        {
            "total_sequences": F.sum("sequences").over(global_window),
            "total_interactions": F.sum(F.col("sequences") * F.col("seq_length")).over(
                global_window
            ),
        }
    ).withColumn("avg_length", F.col("total_interactions") / F.col("total_sequences"))


def sequence_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommendation overview KPIs: sequence count, mean length and length distribution."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    seq_length = F.least(F.count("*"), F.lit(MAX_LENGTH)).cast("int")
    return summarize_lengths(
        events.groupBy("visitorid").agg(seq_length.alias("seq_length"))
    )


def get_most_frequent_items(sequence_items: DataFrame, count: int) -> DataFrame:
    """Rank the most frequent items in the sequences. The unpartitioned window processes at most ``count`` rows."""
    sort_cols = [F.desc("occurrences"), F.asc("itemid")]
    return (
        sequence_items.groupBy("itemid")
        .agg(F.count("*").alias("occurrences"))
        .orderBy(*sort_cols)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("item_rank"),
            "itemid",
            F.concat(F.lit("Item "), "itemid").alias("label"),
            "occurrences",
        )
    )


def trending_items(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent items in visitors' recent sequences."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    return get_most_frequent_items(recent_events(events), count)


# Training samples


def next_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sample per visitor: the last item index as the label, plus the unpadded and zero-padded history."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    latest_events = recent_events(events.distinct())

    samples = (
        latest_events.join(index_items(events), "itemid")
        .groupBy("visitorid")
        .agg(
            F.sort_array(F.collect_list(F.struct("recency", "item_idx")), asc=False)[
                "item_idx"
            ].alias("item_seq")
        )
        .withColumn("history_length", F.size("item_seq") - 1)
        .filter(F.col("history_length") > 0)
    )
    max_history_length = latest_events.agg(F.max("recency") - 1).scalar()
    history = F.slice("item_seq", 1, F.col("history_length"))
    padding = F.array_repeat(
        F.lit(0).cast("bigint"), max_history_length - F.col("history_length")
    )
    return samples.select(
        "visitorid",
        history.alias("history"),
        "history_length",
        F.concat(padding, history).alias("padded_history"),
        F.element_at("item_seq", -1).alias("label"),
    )


def next_item_prefix_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sample per sequence prefix, with its item IDs as the history and the next item ID as the label."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    return (
        visitor_sequences(events)
        .select(
            "visitorid",
            "item_seq",
            F.posexplode("item_seq").alias("items_before", "label"),
        )
        .filter(F.col("items_before") > 0)
        .select(
            "visitorid",
            (F.col("items_before") + 1).alias("label_position"),
            F.slice("item_seq", 1, F.col("items_before")).alias("history"),
            "label",
        )
    )
