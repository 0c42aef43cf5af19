"""Item-by-day features for demand forecasting.

Events are first aggregated to one row per item and UTC day with any event. An item then has at most one row per
calendar day, so per-item window partitions stay small even for popular items. Categories can be arbitrarily large, so
their statistics are aggregated per category and day and joined back, never computed in a window over items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.catalog import get_latest_attributes
from tillwise.settings import FeatureSettings, load_settings
from tillwise.sources.cleaning import (
    clean_events,
    clean_properties,
    to_utc_date,
    valid_events,
    valid_properties,
)
from tillwise.sources.schemas import (
    CLEAN_EVENTS_SCHEMA,
    CLEAN_PROPERTIES_SCHEMA,
    RAW_EVENTS_SCHEMA,
    RAW_PROPERTIES_SCHEMA,
)
from tillwise.sources.storage import (
    checkpoint_with_size_hint,
    ensure_checkpoint_dir,
    new_run_dir,
)

COUNT_COLUMNS = ["views", "adds", "sales"]
HORIZON_DAYS = 7

# Smoothing weight of the category mean, relative to a weight of 1 for the item's own rate.
RATE_SMOOTHING = 10.0


def aggregate_item_days(events: DataFrame) -> DataFrame:
    """Count views, cart additions and sales per item and UTC date. All three are zero on days with only removals."""
    return events.groupBy("itemid", to_utc_date("timestamp").alias("date")).agg(
        F.count_if(F.col("event") == "view").alias("views"),
        F.count_if(F.col("event") == "addtocart").alias("adds"),
        F.count_if(F.col("event") == "transaction").alias("sales"),
    )


def build_item_window_columns(
    settings: FeatureSettings, *partition_cols: str
) -> dict[str, Column]:
    """Return per-item rolling sum and lag columns by name. Weekly sums are always included, as the rates need them.

    Spark recomputes a sliding frame for every row, so the sums are differences of running totals (``<count>_so_far``).
    """
    window = Window.partitionBy("itemid", *partition_cols).orderBy("day_no")
    rolling_sums = {
        f"{metric}_sum_{window_size}d": F.col(f"{metric}_so_far")
        - F.lag(f"{metric}_so_far", window_size, 0).over(window)
        for window_size in sorted({7, *settings.rolling_windows})
        for metric in COUNT_COLUMNS
    }
    lags = {
        f"sales_lag_{offset}d": F.lag("sales", offset, 0).over(window)
        for offset in settings.sales_lags
    }
    same_weekday_lag = F.sum("sales").over(window.rangeBetween(-7, -7))
    return {
        **rolling_sums,
        **lags,
        "sales_lag_dow": F.coalesce(same_weekday_lag, F.lit(0)),
    }


def add_item_history(
    counts: DataFrame, settings: FeatureSettings, *partition_cols: str
) -> DataFrame:
    """Add the per-item window features and the target. The windows share one ordering, so Spark sorts once.

    ``partition_cols`` are extra partition keys that split an item's rows into independent time series.
    """
    window = Window.partitionBy("itemid", *partition_cols).orderBy("day_no")
    target = F.sum("sales").over(window.rangeBetween(HORIZON_DAYS, HORIZON_DAYS))
    columns = {
        "target_next7": F.coalesce(target, F.lit(0)),
        "has_price_lag": F.lag("date", 7).over(window).isNotNull(),
    }
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        f"{metric}_so_far": F.sum(metric).over(cumulative_window)
        for metric in COUNT_COLUMNS
    }
    counts = counts.withColumn("day_no", F.unix_date("date")).withColumns(totals)
    return counts.withColumns(
        build_item_window_columns(settings, *partition_cols) | columns
    ).drop("day_no", *totals)


def build_weekly_rate_columns() -> dict[str, Column]:
    return {
        "ctr_7d": F.try_divide("adds_sum_7d", "views_sum_7d"),
        "buyrate_7d": F.try_divide("sales_sum_7d", "views_sum_7d"),
    }


def _smooth_toward_category(
    panel: DataFrame,
    sales_smoothing: float,
    past_only: bool,
    category_totals: DataFrame | None = None,
) -> DataFrame:
    """Add weekly rates, smooth them and weekly sales toward the category mean, and add the category total per date.

    The mean covers all of the category's rows, or with ``past_only`` those up to and including the row's date.
    Items without a category are not pooled and get nulls. ``category_totals`` can supply precomputed daily aggregates.
    """
    panel = panel.withColumns(build_weekly_rate_columns())
    ctr = F.coalesce("ctr_7d", F.lit(0.0))
    buyrate = F.coalesce("buyrate_7d", F.lit(0.0))
    if category_totals is None:
        category_totals = (
            panel.filter(F.col("categoryid").isNotNull())
            .groupBy("categoryid", "date")
            .agg(
                F.count("*").alias("rows"),
                F.sum(ctr).alias("ctr_total"),
                F.sum(buyrate).alias("buyrate_total"),
                F.sum("sales_sum_7d").alias("cat_sales_7d"),
            )
        )
    window = (
        Window.partitionBy("categoryid").orderBy("date")
        if past_only
        else Window.partitionBy("categoryid")
    )
    row_count = F.sum("rows").over(window)
    category_means = category_totals.select(
        "categoryid",
        "date",
        "cat_sales_7d",
        (F.sum("ctr_total").over(window) / row_count).alias("mean_ctr"),
        (F.sum("buyrate_total").over(window) / row_count).alias("mean_buyrate"),
        (F.sum("cat_sales_7d").over(window) / row_count).alias("mean_sales"),
    )
    if not past_only:
        # Checkpoint and count the means before the join. Otherwise adaptive query execution (AQE) would shuffle the
        # wide feature rows before detecting that the means table is small.
        ensure_checkpoint_dir(panel.sparkSession)
        category_means = checkpoint_with_size_hint(category_means, for_join=True)
    return panel.join(category_means, ["categoryid", "date"], "left").withColumns(
        {
            "ctr_sm_7d": (ctr + RATE_SMOOTHING * F.col("mean_ctr"))
            / (1 + RATE_SMOOTHING),
            "buyrate_sm_7d": (buyrate + RATE_SMOOTHING * F.col("mean_buyrate"))
            / (1 + RATE_SMOOTHING),
            "sales_sm_7d": (
                F.col("sales_sum_7d") + sales_smoothing * F.col("mean_sales")
            )
            / (1 + sales_smoothing),
        }
    )


def assemble_features(
    panel: DataFrame,
    settings: FeatureSettings,
    category_totals: DataFrame | None = None,
) -> DataFrame:
    """Build the ``forecast_features`` columns from item-day rows that have window features, price and category."""
    # Every row of an item has its latest price, so the seven-row lag equals the current price whenever that row exists.
    lagged_price = F.when(F.col("has_price_lag"), F.col("price"))
    weekday = F.weekday("date")
    return _smooth_toward_category(
        panel, settings.sales_smoothing, False, category_totals
    ).select(
        "itemid",
        "date",
        *COUNT_COLUMNS,
        "price",
        "categoryid",
        *build_item_window_columns(settings),
        "ctr_7d",
        "buyrate_7d",
        "ctr_sm_7d",
        "buyrate_sm_7d",
        "cat_sales_7d",
        "sales_sm_7d",
        F.try_divide(F.col("price") - lagged_price, lagged_price).alias(
            "price_pct_chg_7d"
        ),
        (weekday >= 5).cast("int").alias("is_weekend"),
        F.weekofyear("date").alias("weekofyear"),
        F.month("date").alias("month"),
        F.dayofyear("date").alias("day_of_year"),
        *[(weekday == day).cast("int").alias(f"dow_{day}") for day in range(7)],
        "target_next7",
    )


def build_forecast_features(
    spark: SparkSession, clean_dir: str, out_dir: str, config_file: str | None = None
) -> DataFrame:
    """Read the clean tables and write ``forecast_features``, the training table for the demand models.

    Rolling sums and lags are row-based, so they cover only the days on which the item had an event. The same-weekday
    lag and the target are calendar-based: they are the sales exactly seven days earlier and later, respectively.
    """
    settings = load_settings(config_file).features
    events = spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(f"{clean_dir}/clean_events")
    properties = spark.read.schema(CLEAN_PROPERTIES_SCHEMA).parquet(
        f"{clean_dir}/clean_properties"
    )

    # Persist this narrow DataFrame because both the category means and the feature rows are derived from it.
    panel = (
        aggregate_item_days(events)
        .join(get_latest_attributes(properties), "itemid", "left")
        .persist()
    )
    try:
        features = assemble_features(add_item_history(panel, settings), settings)
        features.write.mode("overwrite").parquet(f"{out_dir}/forecast_features")
    finally:
        panel.unpersist()
    return spark.read.schema(features.schema).parquet(f"{out_dir}/forecast_features")


def forecast_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Clean the raw events and properties, then build the feature table from the clean tables."""
    settings = load_settings(config_file).clean
    out_dir = out_dir or new_run_dir(spark, "forecast_features")
    clean_events(spark, data_dir, out_dir, settings.events_csv)
    clean_properties(spark, data_dir, out_dir, settings.properties_csv)
    return build_forecast_features(spark, out_dir, out_dir, config_file)


def past_only_smoothing(
    spark: SparkSession,
    data_dir: str,
    sales_smoothing: float = FeatureSettings.sales_smoothing,
) -> DataFrame:
    """Smooth item rates toward their category's expanding mean, so that later events do not leak into earlier rows."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )

    rolling_window = Window.partitionBy("itemid").orderBy("date").rowsBetween(-6, 0)
    panel = (
        aggregate_item_days(events)
        .withColumns(
            {
                f"{metric}_sum_7d": F.sum(metric).over(rolling_window)
                for metric in COUNT_COLUMNS
            }
        )
        .join(
            get_latest_attributes(properties.filter(F.col("property") == "categoryid")),
            "itemid",
            "left",
        )
    )
    return _smooth_toward_category(panel, sales_smoothing, past_only=True).select(
        "itemid", "date", "categoryid", "ctr_sm_7d", "buyrate_sm_7d", "sales_sm_7d"
    )


def calendar_window_features(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = FeatureSettings.rolling_windows,
    lags: Sequence[int] = FeatureSettings.sales_lags,
) -> DataFrame:
    """Compute rolling sums, lags and next-week sales over calendar days, treating days without events as zero."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()

    # Map each feature name to (column to sum, start offset, end offset), with offsets in days from the row's date.
    ranges = {
        f"{metric}_cal_{days}d": (metric, 1 - days, 0)
        for days in windows
        for metric in COUNT_COLUMNS
    }
    ranges |= {f"sales_ago_{days}d": ("sales", -days, -days) for days in lags}
    ranges["target_next7_sum"] = ("sales", 1, HORIZON_DAYS)

    window = Window.partitionBy("itemid").orderBy("day_no")
    feature_cols = [
        F.coalesce(F.sum(metric).over(window.rangeBetween(start, end)), F.lit(0)).alias(
            name
        )
        for name, (metric, start, end) in ranges.items()
    ]
    return (
        aggregate_item_days(events)
        .withColumn("day_no", F.unix_date("date"))
        .select("itemid", "date", *feature_cols)
    )


def item_conversion_and_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's daily conversion rate (sales per view) and its share of its category's daily sales."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )
    categories = get_latest_attributes(
        properties.filter(F.col("property") == "categoryid")
    ).select("itemid", "categoryid")

    panel = aggregate_item_days(events).join(categories, "itemid", "left")
    # The rebalance hint adds a plain shuffle before the join, so AQE can split skewed (category, date) partitions.
    category_totals = (
        aggregate_item_days(events.filter(F.col("event") == "transaction"))
        .join(categories, "itemid")
        .groupBy("categoryid", "date")
        .agg(F.sum("sales").alias("category_sales"))
        .hint("rebalance")
    )
    return panel.join(category_totals, ["categoryid", "date"], "left").select(
        "itemid",
        "date",
        "categoryid",
        *COUNT_COLUMNS,
        F.try_divide("sales", "views").alias("conversion_rate"),
        F.try_divide("sales", "category_sales").alias("category_share"),
    )


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each item's price over its active days, and compare it with the price seven rows earlier."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    )
    properties = valid_properties(
        spark.read.schema(RAW_PROPERTIES_SCHEMA).parquet(
            f"{data_dir}/raw_properties.parquet"
        )
    )

    active_days = events.select(
        "itemid", to_utc_date("timestamp").alias("date"), F.lit(True).alias("active")
    ).distinct()
    closing_prices = (
        properties.filter(F.col("property") == "price")
        .groupBy("itemid", to_utc_date("timestamp").alias("date"))
        .agg(
            F.min_by("value", F.struct(-F.unix_millis("timestamp"), "value")).alias(
                "price"
            )
        )
    )

    # When a date has both a price row and an activity row, the price row sorts first because its `active` is null.
    fill_window = Window.partitionBy("itemid").orderBy("date", "active")
    daily_prices = (
        active_days.unionByName(closing_prices, allowMissingColumns=True)
        .withColumn("price", F.last("price", ignorenulls=True).over(fill_window))
        .filter(F.col("active"))
        .withColumn(
            "price_lag_7d",
            F.lag("price", 7).over(Window.partitionBy("itemid").orderBy("date")),
        )
    )
    pct_change = F.try_divide(F.col("price") - F.col("price_lag_7d"), "price_lag_7d")
    return daily_prices.select(
        "itemid", "date", "price", "price_lag_7d", pct_change.alias("price_pct_chg_7d")
    )
