"""Count-based item-to-item recommenders built from visitor sequences, and their offline evaluation.

Pairs are only generated within a sequence, which has at most 50 items. Sequences are shuffled by item, then each
item's pairs are aggregated and pruned. Hot items use partial aggregation instead, with a top-N filter on
``row_number`` that Spark also applies before the shuffle, so their pairs do not all end up in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.item_groups import (
    encode_varint_ids,
    reduce_by_item,
    rows_before,
    mark_group_starts,
    flatten_lists,
    decode_varint_ids,
)
from tillwise.operators.catalog import get_latest_attributes
from tillwise.operators.sequences import (
    get_most_frequent_items,
    get_recent_distinct_events,
    recent_events,
    visitor_sequences,
)
from tillwise.sources.cleaning import valid_events, valid_properties
from tillwise.sources.schemas import RAW_EVENTS_SCHEMA, RAW_PROPERTIES_SCHEMA
from tillwise.sources.storage import ensure_checkpoint_dir, new_run_dir

RELATED_ITEMS = 5

PAIRS = "itemid bigint, other_item bigint, weight double, shared_sequences bigint"

# Ranking cutoff (k) for evaluation, and the minimum scores a recommender needs to pass.
LIST_LENGTH = 20
MIN_HIT_RATE = 0.35
MIN_NDCG = 0.14


# Co-occurrence


def compute_cooccurrence_weights(
    sequences: DataFrame, count: int | None = None, per_category: int | None = None
) -> DataFrame:
    """Compute a weight for every ordered pair of items that co-occur in a sequence.

    Each occurrence of the other item adds 1 / (distance + 1), measured from the anchor item's first position. Later
    occurrences count double, since subsequent views are a stronger signal than earlier ones. Each item also gets a
    self-pair, whose ``shared_sequences`` is the number of sequences containing the item.

    With ``count``, neighbors that cannot make the top ``count``, given at most ``per_category`` per category, may be
    pruned. ``per_category`` requires a ``categories`` column aligned with ``item_seq``, and adds ``rec_category``.
    """
    has_category_limit = per_category is not None

    def compute_batch_weights(batch: pa.Table) -> pa.Table:
        other_ids, row_idx = decode_varint_ids(batch["packed_seq"])
        item_ids = batch["itemid"].to_numpy()[row_idx]
        anchor_idx = np.flatnonzero(other_ids == item_ids)
        distance = (
            np.arange(len(row_idx))
            - anchor_idx[mark_group_starts(row_idx[anchor_idx])][row_idx]
        )
        order = np.lexsort([other_ids, item_ids])
        item_ids = item_ids[order]
        other_ids = other_ids[order]
        row_idx = row_idx[order]
        distance = distance[order]
        pair_starts = np.flatnonzero(mark_group_starts(item_ids, other_ids))
        weight = np.add.reduceat(
            np.where(distance > 0, 2.0, 1.0) / (np.abs(distance) + 1), pair_starts
        )
        seq_counts = np.add.reduceat(
            mark_group_starts(item_ids, other_ids, row_idx), pair_starts, dtype="int64"
        )
        item_ids = item_ids[pair_starts]
        other_ids = other_ids[pair_starts]
        pairs = pa.table(
            {
                "itemid": item_ids,
                "other_item": other_ids,
                "weight": weight,
                "shared_sequences": seq_counts,
            }
        )
        if has_category_limit:
            pairs = pairs.append_column(
                "rec_category",
                flatten_lists(batch["categories"])[0].take(order[pair_starts]),
            )
        if count is None:
            return pairs

        # Both sorts are stable, so ties are broken by neighbor id.
        ranked_idx = np.lexsort([-np.floor(weight * 1e6 + 0.5), item_ids])
        ranked_idx = ranked_idx[(item_ids != other_ids)[ranked_idx]]
        if has_category_limit:
            category_codes = (
                pairs["rec_category"]
                .combine_chunks()
                .dictionary_encode()
                .indices.fill_null(-1)
                .to_numpy()
            )
            ranked_items = item_ids[ranked_idx]
            ranked_categories = category_codes[ranked_idx]
            by_category = np.lexsort([ranked_categories, ranked_items])
            category_rank = np.zeros(len(ranked_idx), "int64")
            category_rank[by_category] = rows_before(
                ranked_items[by_category], ranked_categories[by_category]
            )
            ranked_idx = ranked_idx[
                (ranked_categories < 0) | (category_rank < per_category)
            ]
        return pairs.take(
            np.r_[
                np.flatnonzero(item_ids == other_ids),
                ranked_idx[rows_before(item_ids[ranked_idx]) < count],
            ]
        )

    def compute_hot_item_weights(anchors: DataFrame) -> DataFrame:
        pairs = anchors.withColumn(
            "anchor_at", F.array_position("item_seq", F.col("itemid")) - 1
        ).select("*", F.posexplode("item_seq").alias("other_at", "other_item"))
        distance = F.col("other_at") - F.col("anchor_at")
        is_first_occurrence = F.array_position(
            "item_seq", F.col("other_item")
        ) - 1 == F.col("other_at")
        category_columns = (
            [F.get("categories", "other_at").alias("rec_category")]
            if has_category_limit
            else []
        )
        return pairs.groupBy("itemid", "other_item", *category_columns).agg(
            F.sum(
                F.when(distance > 0, 2.0).otherwise(1.0) / (F.abs(distance) + 1)
            ).alias("weight"),
            F.count_if(is_first_occurrence).alias("shared_sequences"),
        )

    ensure_checkpoint_dir(sequences.sparkSession)
    sequences = sequences.select(
        ["item_seq", "categories"] if has_category_limit else ["item_seq"]
    ).checkpoint()
    # Each sequence is shuffled and sorted once per distinct item, so varint-encode its ids to reduce shuffle size.
    sequences = sequences.withColumn("packed_seq", encode_varint_ids("item_seq"))
    anchors = sequences.select(
        "*", F.explode(F.array_distinct("item_seq")).alias("itemid")
    )
    schema = f"{PAIRS}, rec_category bigint" if has_category_limit else PAIRS
    batch_columns = [name for name in anchors.columns if name != "item_seq"]
    return reduce_by_item(
        anchors, compute_batch_weights, schema, compute_hot_item_weights, batch_columns
    )


def _order_by_weight_desc() -> list[Column]:
    # Round to six decimals so that floating-point summation order cannot affect tie-breaking.
    return [F.round("weight", 6).desc(), F.asc("other_item")]


def cooccurrence_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``cooccurrence_matrix``, the full item-to-item table with no minimum support."""
    out_dir = out_dir or new_run_dir(spark, "cooccurrence_matrix")
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )

    sequences = visitor_sequences(get_recent_distinct_events(events))
    matrix = compute_cooccurrence_weights(sequences).filter(
        F.col("other_item") != F.col("itemid")
    )

    matrix.write.mode("overwrite").parquet(f"{out_dir}/cooccurrence_matrix")
    return spark.read.schema(matrix.schema).parquet(f"{out_dir}/cooccurrence_matrix")


def recommend_related(sequences: DataFrame, count: int = RELATED_ITEMS) -> DataFrame:
    """Return each item's top ``count`` neighbors by co-occurrence weight.

    Confidence is the weight divided by the number of sequences containing the item, as a percentage capped at 100.
    """
    # Rank the self-pair first so that its sequence count can be copied to the item's other rows.
    rank_window = Window.partitionBy("itemid").orderBy(
        F.col("other_item") != F.col("itemid"), *_order_by_weight_desc()
    )
    neighbors = (
        compute_cooccurrence_weights(sequences, count)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count + 1)
        .withColumn(
            "sequences",
            F.min_by("shared_sequences", "place").over(Window.partitionBy("itemid")),
        )
        .filter(F.col("place") > 1)
    )
    confidence = F.least(100 * F.col("weight") / F.col("sequences"), F.lit(100.0))
    band = (
        F.when(F.round(confidence, 6) > 70, "high")
        .when(F.round(confidence, 6) > 40, "medium")
        .otherwise("low")
    )
    return neighbors.select(
        "itemid",
        (F.col("place") - 1).alias("rec_rank"),
        F.col("other_item").alias("rec_item"),
        "weight",
        confidence.alias("confidence"),
        band.alias("band"),
    )


def cooccurrence_recs(
    spark: SparkSession, data_dir: str, count: int = RELATED_ITEMS
) -> DataFrame:
    """Recommend up to ``count`` related items per item using position-weighted co-occurrence."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    return recommend_related(
        visitor_sequences(get_recent_distinct_events(events)), count
    )


def visitor_last_item_recs(
    spark: SparkSession, data_dir: str, visitor: int | None = None
) -> DataFrame:
    """Recommend items related to each visitor's most recent item.

    Passing ``visitor`` filters to that visitor and adds ``first_items``, the first ten items of their sequence.
    Every call recomputes from raw events; ``serving.session_explorer`` serves these lookups from precomputed tables.
    """
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    ensure_checkpoint_dir(spark)
    sequences = visitor_sequences(get_recent_distinct_events(events)).checkpoint()

    # The rebalance hint adds a plain shuffle before the join, so AQE can split partitions skewed by hot items.
    related = recommend_related(sequences).hint("rebalance", "itemid", "rec_rank")
    visitors = sequences.withColumn("last_item", F.element_at("item_seq", -1))
    recs = visitors.join(related, F.col("last_item") == F.col("itemid"))

    columns = ["visitorid", "last_item", "rec_rank", "rec_item", "confidence", "band"]
    if visitor is None:
        return recs.select(*columns)
    return recs.filter(F.col("visitorid") == visitor).select(
        *columns, F.slice("item_seq", 1, 10).alias("first_items")
    )


def diversified_recs(
    spark: SparkSession,
    data_dir: str,
    per_category: int = 2,
    count: int = RELATED_ITEMS,
) -> DataFrame:
    """Recommend the top ``count`` of all co-occurring items per item, with at most ``per_category`` per category."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )

    # The rebalance hint adds a plain shuffle before the join, so AQE can split partitions skewed by hot items.
    categories = (
        get_latest_attributes(properties.filter(F.col("property") == "categoryid"))
        .select(
            F.col("itemid").alias("other_item"),
            F.col("categoryid").alias("rec_category"),
        )
        .hint("rebalance")
    )
    # Join categories to events rather than pairs, since there are far fewer events.
    events_oldest_first = F.sort_array(
        F.collect_list(F.struct("recency", "other_item", "rec_category")), asc=False
    )
    sequences = (
        recent_events(events)
        .select("visitorid", "recency", F.col("itemid").alias("other_item"))
        .join(categories, "other_item", "left")
        .repartition("visitorid")
        .groupBy("visitorid")
        .agg(events_oldest_first.alias("steps"))
        .select(
            F.col("steps.other_item").alias("item_seq"),
            F.col("steps.rec_category").alias("categories"),
        )
    )
    # Uncategorized neighbors are exempt from the category limit, but at most `count` of them can be recommended.
    category_window = Window.partitionBy("itemid", "rec_category").orderBy(
        *_order_by_weight_desc()
    )
    candidates = (
        compute_cooccurrence_weights(sequences, count, per_category)
        .filter(F.col("other_item") != F.col("itemid"))
        .withColumn("category_rank", F.row_number().over(category_window))
        .filter(F.col("category_rank") <= count)
        .filter(
            F.col("rec_category").isNull() | (F.col("category_rank") <= per_category)
        )
    )
    return (
        candidates.withColumn(
            "rec_rank",
            F.row_number().over(
                Window.partitionBy("itemid").orderBy(*_order_by_weight_desc())
            ),
        )
        .filter(F.col("rec_rank") <= count)
        .select(
            "itemid",
            "rec_rank",
            F.col("other_item").alias("rec_item"),
            "rec_category",
            "weight",
        )
    )


def cold_start_item_recs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = RELATED_ITEMS,
) -> DataFrame:
    """Write ``cold_start_recs``: ``count`` recommendations for every catalog item, including items with no events.

    Co-occurrence neighbors come first, with fallback to category popularity and then global popularity. The top
    ``count + 1`` items of each fallback are enough, since only the item itself and duplicates are excluded.
    """
    out_dir = out_dir or new_run_dir(spark, "cold_start_item_recs")
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )

    items = (
        events.groupBy("itemid")
        .agg(F.count("*").alias("events"))
        .join(get_latest_attributes(properties), "itemid", "full")
        .select(
            "itemid", "categoryid", (-F.coalesce("events", F.lit(0))).alias("rarity")
        )
    )
    ids_by_popularity = F.sort_array(F.collect_list(F.struct("rarity", "itemid")))[
        "itemid"
    ]
    global_top_items = (
        items.orderBy("rarity", "itemid")
        .limit(count + 1)
        .agg(ids_by_popularity)
        .scalar()
    )
    # The rebalance hint adds a plain shuffle before the join, so AQE can split partitions skewed by large categories.
    category_top_items = (
        items.filter(F.col("categoryid").isNotNull())
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("categoryid").orderBy("rarity", "itemid")
            ),
        )
        .filter(F.col("place") <= count + 1)
        .groupBy("categoryid")
        .agg(ids_by_popularity.alias("leaders"))
        .hint("rebalance")
    )
    neighbors = (
        recommend_related(visitor_sequences(events), count)
        .groupBy("itemid")
        .agg(
            F.sort_array(F.collect_list(F.struct("rec_rank", "rec_item")))[
                "rec_item"
            ].alias("partners")
        )
    )

    candidates = F.concat(
        F.coalesce("partners", F.array()),
        F.coalesce("leaders", F.array()),
        global_top_items,
    )
    source = (
        F.when(F.array_contains("partners", F.col("rec_item")), "cooccurrence")
        .when(F.array_contains("leaders", F.col("rec_item")), "category")
        .otherwise("popular")
    )
    recs = (
        items.join(neighbors, "itemid", "left")
        .join(category_top_items, "categoryid", "left")
        .withColumn(
            "entries", F.slice(F.array_except(candidates, F.array("itemid")), 1, count)
        )
        .select("*", F.posexplode("entries").alias("entries_before", "rec_item"))
        .select(
            "itemid",
            (F.col("entries_before") + 1).alias("rec_rank"),
            "rec_item",
            source.alias("source"),
        )
    )

    recs.write.mode("overwrite").parquet(f"{out_dir}/cold_start_recs")
    return spark.read.schema(recs.schema).parquet(f"{out_dir}/cold_start_recs")


# Transitions


def get_top_successors(sequences: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """Return each item's most frequent immediate successors, with their transition probabilities."""
    num_transitions = F.size("item_seq") - 1
    adjacent_pairs = F.arrays_zip(
        F.slice("item_seq", 1, num_transitions).alias("itemid"),
        F.slice("item_seq", 2, num_transitions).alias("next_item"),
    )
    transitions = (
        sequences.select(F.inline(adjacent_pairs))
        .groupBy("itemid", "next_item")
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_totals = transitions.groupBy("itemid").agg(
        F.sum("transitions").alias("departures")
    )
    rank_window = Window.partitionBy("itemid").orderBy(
        F.desc("transitions"), "next_item"
    )
    return (
        transitions.withColumn("rec_rank", F.row_number().over(rank_window))
        .filter(F.col("rec_rank") <= count)
        .join(outgoing_totals, "itemid")
        .withColumn("probability", F.col("transitions") / F.col("departures"))
        .select("itemid", "rec_rank", "next_item", "transitions", "probability")
    )


def transition_recs(
    spark: SparkSession, data_dir: str, count: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the ``count`` most frequent next items for each item. Self-transitions are included."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    return get_top_successors(visitor_sequences(events), count)


# Evaluation


def compute_ranking_metrics(
    ranked: DataFrame, samples: Column | None = None
) -> DataFrame:
    """Compute hit rate, NDCG and a pass/fail flag from ``hit_rank``, the label's rank or null for a miss.

    ``samples`` is the number of samples each row represents, one by default.
    """
    samples = F.lit(1) if samples is None else samples
    totals = ranked.agg(
        F.sum(samples).alias("samples"),
        F.sum(F.when(F.col("hit_rank").isNotNull(), samples)).alias("hits"),
        F.sum(samples / F.log2(F.col("hit_rank") + 1)).alias("gain"),
    ).fillna(0)
    hit_rate = F.try_divide("hits", "samples")
    ndcg = F.try_divide("gain", "samples")
    passed = (hit_rate >= MIN_HIT_RATE) & (ndcg >= MIN_NDCG)
    return totals.select(
        "samples",
        "hits",
        hit_rate.alias("hit_rate"),
        ndcg.alias("ndcg"),
        passed.alias("passed"),
    )


def recommender_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity, transition and co-occurrence models on each visitor's held-out last item."""
    ensure_checkpoint_dir(spark)
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()

    # Hold out the labels before building any model to avoid leakage. All three models read the checkpoint.
    histories = (
        visitor_sequences(events)
        .filter(F.size("item_seq") >= 2)
        .select(
            F.slice("item_seq", 1, F.size("item_seq") - 1).alias("item_seq"),
            F.element_at("item_seq", -1).alias("label"),
        )
        .checkpoint()
    )
    # Pre-aggregate visitors by last item and label so that hot items do not skew the joins below.
    eval_cases = histories.groupBy(
        F.element_at("item_seq", -1).alias("itemid"), "label"
    ).count()

    # The popularity list has at most 20 rows, so it can be broadcast.
    popular_items = get_most_frequent_items(
        histories.select(F.explode("item_seq").alias("itemid")), LIST_LENGTH
    ).select(F.col("itemid").alias("label"), F.col("item_rank").alias("hit_rank"))
    successors = get_top_successors(histories, LIST_LENGTH).select(
        "itemid", F.col("next_item").alias("label"), F.col("rec_rank").alias("hit_rank")
    )
    neighbors = recommend_related(histories, LIST_LENGTH).select(
        "itemid", F.col("rec_item").alias("label"), F.col("rec_rank").alias("hit_rank")
    )
    ranked_cases = {
        "popularity": eval_cases.join(F.broadcast(popular_items), "label", "left"),
        "transition": eval_cases.join(successors, ["itemid", "label"], "left"),
        "cooccurrence": eval_cases.join(neighbors, ["itemid", "label"], "left"),
    }
    popularity, transition, cooccurrence = [
        compute_ranking_metrics(ranked, F.col("count")).select(
            F.lit(model).alias("model"), "*"
        )
        for model, ranked in ranked_cases.items()
    ]
    return popularity.union(transition).union(cooccurrence)
