"""Exact ranks and percentiles over a whole table, without a single-partition bottleneck.

Spark's built-in ``row_number`` over an unpartitioned window and its exact ``percentile`` both end in a single task.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.sources.storage import ensure_checkpoint_dir

CELLS_PER_LOG_UNIT = 128
CELLS_PER_SPLIT = 4096


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number in the given sort order.

    A distributed sort range-partitions the table. Rows are numbered within each partition, then offset by the row
    count of the preceding partitions. Rows with equal sort keys land in the same partition, so ``order_by`` should
    end with a unique tiebreaker column.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The sort samples its range boundaries. Checkpoint to keep them stable across both uses below and task retries.
    sorted_df = (
        df.orderBy(*order_by)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
        .checkpoint()
    )
    # One row per shuffle partition, regardless of table size.
    stats_df = sorted_df.groupBy("range_no").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("range_no"))
    offsets_df = stats_df.select(
        "range_no", (cumulative_count - F.col("last_serial")).alias("shift")
    )
    return sorted_df.join(F.broadcast(offsets_df), "range_no").select(
        *df.columns, (F.col("serial") + F.col("shift")).alias(output_col)
    )


def exact_percentiles(
    df: DataFrame,
    column: str,
    fractions: Sequence[Fraction],
    frequency: str | None = None,
) -> list[float]:
    """Return percentiles of a column of finite numbers, linearly interpolated at position ``fraction * (n - 1)``.

    Avoids sorting the table by refining a histogram. The first pass counts values in logarithmic buckets (cells).
    Each later pass splits only the buckets containing a target rank into 4096 sub-buckets, until each target bucket
    holds a single distinct value; a trillion rows take four or five passes. Only bucket counts are shuffled and
    collected, and their number does not grow with the table.

    ``frequency`` names an optional column of per-row frequency weights. Empty input returns an empty list.
    """
    value = F.col(column).cast("double")
    row_count = F.sum(frequency) if frequency else F.count("*")

    def collect_histogram(bucket_key: Column) -> list[Row]:
        return (
            df.withColumn("cell", bucket_key)
            .filter(F.col("cell").isNotNull())
            .groupBy("cell")
            .agg(
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                row_count.alias("size"),
            )
            .drop("cell")
            .collect()
        )

    buckets = sorted(
        collect_histogram(
            F.floor(F.signum(value) * F.log1p(F.abs(value)) * CELLS_PER_LOG_UNIT)
        )
    )
    if not buckets:
        return []
    total = sum(bucket.size for bucket in buckets)
    positions = [fraction * (total - 1) for fraction in fractions]
    target_ranks = {math.floor(position) for position in positions} | {
        math.ceil(position) for position in positions
    }

    while True:
        cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
        bucket_by_rank = {
            rank: buckets[bisect_right(cumulative_counts, rank)]
            for rank in target_ranks
        }
        to_split = {
            bucket for bucket in bucket_by_rank.values() if bucket.low < bucket.high
        }
        if not to_split:
            break
        split_keys = []
        for index, bucket in enumerate(sorted(to_split)):
            # Split small buckets directly by distinct value.
            normalized = (value - bucket.low) / (bucket.high - bucket.low)
            sub_bucket = (
                value
                if bucket.size <= CELLS_PER_SPLIT
                else F.floor(normalized * CELLS_PER_SPLIT)
            )
            split_keys.append(
                F.when(
                    value.between(bucket.low, bucket.high),
                    F.array(F.lit(float(index)), sub_bucket),
                )
            )
        buckets = sorted(
            [b for b in buckets if b not in to_split]
            + collect_histogram(F.coalesce(*split_keys))
        )

    percentiles = []
    for position in positions:
        lower = bucket_by_rank[math.floor(position)].low
        upper = bucket_by_rank[math.ceil(position)].low
        percentiles.append(lower + (upper - lower) * float(position % 1))
    return percentiles


def ensure_window_group_limit(spark: SparkSession, limit: int) -> None:
    """Ensure that a ``row_number <= limit`` filter is pushed down before the window's shuffle.

    Spark only does this up to a threshold, 1000 by default. Above it, all rows of a hot key are shuffled to one task.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(config_key)) < limit:
        spark.conf.set(config_key, limit)
