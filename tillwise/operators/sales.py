"""Sales reports over the daily ledger: overview, rankings, deep dives and a two-week projection.

The dashboard jobs accept an inclusive date range and a category filter, and include all rows by default.
Totals are rounded to the cent when used as sort keys, so floating-point summation order cannot affect tie-breaking.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.order_statistics import add_global_row_number
from tillwise.sources.schemas import (
    DAILY_LEDGER_SCHEMA,
    PRODUCT_MAPPING_SCHEMA,
    RAW_CATEGORIES_SCHEMA,
)

# The projection applies weekly seasonality to the mean and damped trend of a series' most recent dates.
PROJECTION_DAYS = 14
BASELINE_WINDOW_DAYS = 14
CURRENT_WINDOW_DAYS = 7
TREND_DAMPING = 0.1
ITEM_SEASONAL_AMPLITUDE = 0.15
CATEGORY_SEASONAL_AMPLITUDE = 0.2

# Amounts below this tolerance are floating-point error and are treated as zero.
EPSILON = 1e-9

# Inclusive date range of the winter report.
WINTER_START = dt.date(2024, 12, 1)
WINTER_END = dt.date(2025, 2, 28)


def filter_bookings(
    ledger: DataFrame,
    amount_columns: Sequence[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Return ledger rows with an item, a date and finite ``amount_columns``, within the given dates and categories.

    Rows are not deduplicated: identical bookings are separate sales. Empty ``categories`` means all categories.
    """
    if start and end and start > end:
        raise ValueError(f"The start date {start} lies after the end date {end}.")
    condition = F.col("itemid").isNotNull() & F.col("date").isNotNull()
    for column in amount_columns:
        # Spark orders NaN above infinity, so this rules out both.
        condition &= F.abs(column) < math.inf
    if start:
        condition &= F.col("date") >= start
    if end:
        condition &= F.col("date") <= end
    if categories:
        condition &= F.col("categoryid").isin(*categories)
    return ledger.filter(condition)


# Overview


def summarize_business(bookings: DataFrame) -> DataFrame:
    """Return a single row of KPIs computed from daily, category and item totals."""
    total = F.sum("sales").alias("total")
    rounded_total = F.round("total", 2)

    # One row per calendar day at most, so the unpartitioned window is small.
    daily_totals = (
        bookings.groupBy("date")
        .agg(total, F.count("*").alias("rows"))
        .withColumn("step", F.row_number().over(Window.orderBy("date")))
    )
    summary = daily_totals.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("ledger_rows"),
        F.sum("total").alias("total_sales"),
        F.avg("total").alias("avg_daily_sales"),
        F.min(F.struct(-rounded_total, "date", "total")).alias("best"),
        F.min(F.struct(rounded_total, "date", "total")).alias("worst"),
        F.regr_slope("total", "step").alias("slope"),
    )

    def get_count_and_top_seller(key: str) -> Column:
        totals = bookings.filter(F.col(key).isNotNull()).groupBy(key).agg(total)
        top_seller = F.min(F.struct(-rounded_total, F.col(key).alias("id"), "total"))
        return totals.agg(
            F.struct(F.count("*").alias("count"), top_seller.alias("leader"))
        ).scalar()

    slope = F.when(F.abs("slope") < EPSILON, 0.0).otherwise(F.col("slope"))
    return summary.withColumns(
        {
            "item": get_count_and_top_seller("itemid"),
            "category": get_count_and_top_seller("categoryid"),
        }
    ).select(
        "ledger_rows",
        "total_sales",
        F.try_divide("total_sales", "ledger_rows").alias("avg_sale"),
        F.col("item.count").alias("active_items"),
        F.col("category.count").alias("categories"),
        "avg_daily_sales",
        F.col("best.date").alias("best_day"),
        F.col("best.total").alias("best_day_sales"),
        F.col("worst.date").alias("worst_day"),
        F.col("worst.total").alias("worst_day_sales"),
        F.col("category.leader.id").alias("top_category"),
        F.col("category.leader.total").alias("top_category_sales"),
        F.col("item.leader.id").alias("top_item"),
        F.col("item.leader.total").alias("top_item_sales"),
        slope.alias("trend_slope"),
        F.when(slope > 0, "growing").when(slope <= 0, "declining").alias("trend"),
    )


def business_insights(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Return the business overview: KPIs, best and worst day, top category and item, and the sales trend."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return summarize_business(
        filter_bookings(ledger, ["sales"], start, end, categories)
    )


def aggregate_daily_sales(bookings: DataFrame) -> DataFrame:
    """Sum sales per date and add a moving average over the last seven dates with data.

    The unpartitioned window is small, since it has only one row per date.
    """
    daily_totals = bookings.groupBy("date").agg(F.sum("sales").alias("sales"))
    return daily_totals.withColumn(
        "moving_avg_7", F.avg("sales").over(Window.orderBy("date").rowsBetween(-6, 0))
    )


def daily_sales_trend(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Return daily revenue and its moving average for the trend chart."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return aggregate_daily_sales(
        filter_bookings(ledger, ["sales"], start, end, categories)
    )


# Rankings


def ledger_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard filter options: the sorted categories, each with the ledger's overall date range."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    bookings = filter_bookings(ledger, ["sales"])
    date_ranges = bookings.groupBy("categoryid").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    overall_range = date_ranges.agg(
        F.struct(F.min("first").alias("first_date"), F.max("last").alias("last_date"))
    ).scalar()
    return (
        date_ranges.filter(F.col("categoryid").isNotNull())
        .withColumn("period", overall_range)
        .select(
            "categoryid",
            F.concat(F.lit("Category "), "categoryid").alias("label"),
            "period.*",
        )
        .orderBy("categoryid")
    )


def rank_categories(
    bookings: DataFrame, selected_categories: DataFrame | None = None
) -> DataFrame:
    """Aggregate bookings by category and rank by revenue, then id, optionally limited to ``selected_categories``."""
    totals = (
        bookings.filter(F.col("categoryid").isNotNull())
        .groupBy("categoryid")
        .agg(
            F.concat(F.lit("Category "), "categoryid").alias("label"),
            F.sum("sales").alias("total_sales"),
            F.count("*").alias("ledger_rows"),
            F.avg("sales").alias("avg_sale"),
            F.count_distinct("itemid").alias("active_items"),
        )
    )
    # Filter after aggregating to one row per category, so large categories do not skew the join.
    if selected_categories is not None:
        totals = totals.join(selected_categories, "categoryid", "left_semi")
    return add_global_row_number(
        totals, [F.round("total_sales", 2).desc(), "categoryid"], "sales_rank"
    )


def filtered_category_ranking(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Rank the selected categories by their revenue in a date range; ``ledger_filter_choices`` lists the options."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return rank_categories(filter_bookings(ledger, ["sales"], start, end, categories))


def winter_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories in the category tree, or all if it is empty, by December 2024 to February 2025 revenue."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    category_tree = spark.read.schema(RAW_CATEGORIES_SCHEMA).parquet(
        f"{data_dir}/raw_categories.parquet"
    )
    valid_categories = category_tree.filter(F.col("categoryid").isNotNull())
    bookings = filter_bookings(ledger, ["sales"], WINTER_START, WINTER_END)
    return rank_categories(
        bookings, None if valid_categories.isEmpty() else valid_categories
    )


def get_top_items_by_category(bookings: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` items by revenue in each category.

    Spark applies the rank limit before the window's shuffle, so large categories do not cause skew.
    """
    rank_window = Window.partitionBy("categoryid").orderBy(
        F.round("total_sales", 2).desc(), "itemid"
    )
    return (
        bookings.filter(F.col("categoryid").isNotNull())
        .groupBy("categoryid", "itemid")
        .agg(F.sum("sales").alias("total_sales"))
        .select(
            "categoryid",
            F.row_number().over(rank_window).alias("sales_rank"),
            "itemid",
            "total_sales",
        )
        .filter(F.col("sales_rank") <= count)
    )


def top_products_by_category(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Return the five best-selling items per category. A recategorized item is ranked in each by its sales there."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return get_top_items_by_category(
        filter_bookings(ledger, ["sales"], start, end, categories)
    )


def named_item_performance(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Rank items by revenue and add the names of each item and its latest category from the manual product mapping."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    mapping = spark.read.schema(PRODUCT_MAPPING_SCHEMA).parquet(
        f"{data_dir}/product_mapping.parquet"
    )

    category_recency_key = F.when(
        F.col("categoryid").isNotNull(), F.struct(-F.unix_date("date"), "categoryid")
    )
    totals = (
        filter_bookings(ledger, ["sales"], start, end, categories)
        .groupBy("itemid")
        .agg(
            F.min(category_recency_key)["categoryid"].alias("categoryid"),
            F.sum("sales").alias("total_sales"),
            F.count("*").alias("ledger_rows"),
            F.avg("sales").alias("avg_sale"),
        )
    )

    # The mapping may have multiple or blank names for an id. Deduplicate to one name per id to avoid join fan-out.
    item_names = mapping.groupBy(F.col("item_id").alias("itemid")).agg(
        F.min(F.nullif(F.trim("item_name"), F.lit(""))).alias("item_name")
    )
    category_names = mapping.groupBy(F.col("category_id").alias("categoryid")).agg(
        F.min(F.nullif(F.trim("category_name"), F.lit(""))).alias("category_name")
    )
    # The rebalance hint adds a plain shuffle before the last join, so AQE can split skewed category partitions.
    return (
        add_global_row_number(
            totals, [F.round("total_sales", 2).desc(), "itemid"], "sales_rank"
        )
        .join(item_names, "itemid", "left")
        .join(category_names.hint("rebalance"), "categoryid", "left")
        .select(
            "itemid",
            F.coalesce("item_name", F.col("itemid").cast("string")).alias("item_name"),
            "categoryid",
            F.coalesce("category_name", F.col("categoryid").cast("string")).alias(
                "category_name"
            ),
            "total_sales",
            "ledger_rows",
            "avg_sale",
            "sales_rank",
        )
    )


# Projections and deep dives


def summarize_series(bookings: DataFrame, key: str) -> DataFrame:
    """Summarize the daily sales series of each item or category: totals, peak day, and recent level and trend.

    The window runs over daily totals, so each key has at most one row per calendar day.
    """
    daily_totals = (
        bookings.filter(F.col(key).isNotNull())
        .groupBy(key, "date")
        .agg(F.sum("sales").alias("sales"), F.count("*").alias("rows"))
        .withColumn(
            "recency",
            F.row_number().over(Window.partitionBy(key).orderBy(F.desc("date"))),
        )
    )
    sales, recency = F.col("sales"), F.col("recency")
    in_baseline = recency <= BASELINE_WINDOW_DAYS
    sales_change = F.min_by(sales, recency) - F.max_by(
        sales, F.when(in_baseline, recency)
    )
    return daily_totals.groupBy(key).agg(
        F.sum(sales).alias("total_sales"),
        F.sum("rows").alias("ledger_rows"),
        F.min(F.struct(-F.round(sales, 2), "date", sales)).alias("peak"),
        F.max("date").alias("last_date"),
        F.avg(F.when(recency <= CURRENT_WINDOW_DAYS, sales)).alias("current_avg"),
        F.avg(F.when(in_baseline, sales)).alias("level"),
        F.coalesce(
            F.try_divide(sales_change, F.count_if(in_baseline) - 1), F.lit(0.0)
        ).alias("trend"),
    )


def _build_projection_columns(seasonal_amplitude: float, days: int) -> list[Column]:
    """Build one column expression per projected day from a series' ``level`` and ``trend``."""
    level, trend = F.col("level"), F.col("trend")
    columns = []
    for horizon in range(1, days + 1):
        seasonal_factor = 1 + seasonal_amplitude * math.sin(
            2 * math.pi * (horizon - 1) / 7
        )
        forecast = seasonal_factor * (level + TREND_DAMPING * horizon * trend)
        columns.append(
            F.when((level > 0) & (forecast >= EPSILON), forecast).otherwise(0.0)
        )
    return columns


def project_sales(
    series: DataFrame, key: str, seasonal_amplitude: float, days: int = PROJECTION_DAYS
) -> DataFrame:
    """Project daily revenue for each summarized item or category, starting the day after its series ends."""
    if days < 1:
        raise ValueError(f"A projection needs at least one day, not {days}.")
    projections = series.select(
        key,
        "last_date",
        F.posexplode(
            F.array(*_build_projection_columns(seasonal_amplitude, days))
        ).alias("days_between", "forecast"),
    )
    horizon = F.col("days_between") + 1
    return projections.select(
        key,
        horizon.alias("horizon"),
        F.date_add("last_date", horizon).alias("date"),
        "forecast",
    )


def item_forecast_14d(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
    days: int = PROJECTION_DAYS,
) -> DataFrame:
    """Project each item's daily revenue ``days`` ahead from its recent level, trend and weekly seasonality."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    series = summarize_series(
        filter_bookings(ledger, ["sales"], start, end, categories), "itemid"
    )
    return project_sales(series, "itemid", ITEM_SEASONAL_AMPLITUDE, days)


def category_forecast_14d(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
    days: int = PROJECTION_DAYS,
) -> DataFrame:
    """Project each category's daily revenue ``days`` ahead, with stronger weekly seasonality than for items."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    series = summarize_series(
        filter_bookings(ledger, ["sales"], start, end, categories), "categoryid"
    )
    return project_sales(series, "categoryid", CATEGORY_SEASONAL_AMPLITUDE, days)


def item_sales_chart(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
    days: int = PROJECTION_DAYS,
) -> DataFrame:
    """Return chart data for each item: actual and planned daily revenue, plus the projection."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    bookings = filter_bookings(ledger, ["sales"], start, end, categories)

    finite_forecast = F.when(F.abs("forecast") < math.inf, F.col("forecast"))
    historical = bookings.groupBy("itemid", "date").agg(
        F.lit("booked").alias("kind"),
        F.sum("sales").alias("sales"),
        F.sum(finite_forecast).alias("forecast"),
    )
    projected = project_sales(
        summarize_series(bookings, "itemid"), "itemid", ITEM_SEASONAL_AMPLITUDE, days
    ).drop("horizon")
    return historical.unionByName(
        projected.withColumn("kind", F.lit("projected")), allowMissingColumns=True
    )


def category_sales_chart(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
    days: int = PROJECTION_DAYS,
    category: int | None = None,
) -> DataFrame:
    """Return chart data for each category, or only ``category``: actual and planned revenue, plus the projection.

    ``sales`` and ``forecast`` are summed independently, so a row with one null or non-finite amount still contributes
    the other.
    """
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    category_filter = (
        F.col("categoryid").isNotNull()
        if category is None
        else F.col("categoryid") == category
    )
    bookings = filter_bookings(ledger, [], start, end, categories).filter(
        category_filter
    )

    totals = {
        name: F.sum(F.when(F.abs(name) < math.inf, F.col(name)))
        for name in ("sales", "forecast")
    }
    historical = bookings.groupBy(
        "categoryid", F.lit("booked").alias("kind"), "date"
    ).agg(
        F.lit(0).alias("horizon"),
        *[
            F.when(F.abs(total) >= EPSILON, total).otherwise(0.0).alias(name)
            for name, total in totals.items()
        ],
    )
    series = summarize_series(filter_bookings(bookings, ["sales"]), "categoryid")
    projected = project_sales(
        series, "categoryid", CATEGORY_SEASONAL_AMPLITUDE, days
    ).withColumn("kind", F.lit("projected"))
    return historical.unionByName(projected, allowMissingColumns=True)


def item_forecast_backtest(
    spark: SparkSession, data_dir: str, holdout_days: int = 7
) -> DataFrame:
    """Backtest the item projections on a holdout of the most recent dates, and report MAE and WMAPE by horizon."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    bookings = filter_bookings(ledger, ["sales"])
    cutoff_date = bookings.agg(F.date_sub(F.max("date"), holdout_days)).scalar()

    projected = project_sales(
        summarize_series(bookings.filter(F.col("date") < cutoff_date), "itemid"),
        "itemid",
        ITEM_SEASONAL_AMPLITUDE,
    )
    actual = (
        bookings.filter(F.col("date") >= cutoff_date)
        .groupBy("itemid", "date")
        .agg(F.sum("sales").alias("sales"))
    )

    abs_error = F.abs(F.col("sales") - F.col("forecast"))
    return (
        projected.join(actual, ["itemid", "date"])
        .groupBy("horizon")
        .agg(
            F.count("*").alias("samples"),
            F.avg(abs_error).alias("mae"),
            F.try_divide(F.sum(abs_error), F.sum(F.abs("sales"))).alias("wmape"),
        )
    )


def _with_projection_summary(series: DataFrame, seasonal_amplitude: float) -> DataFrame:
    """Add the mean projected revenue and its percentage growth over the current average."""
    first_day, *remaining_days = _build_projection_columns(
        seasonal_amplitude, PROJECTION_DAYS
    )
    current_avg = F.col("current_avg")
    growth = F.when(
        current_avg > 0, 100 * (F.col("future_avg") - current_avg) / current_avg
    )
    return series.withColumn(
        "future_avg", sum(remaining_days, first_day) / PROJECTION_DAYS
    ).withColumn("growth_pct", F.when(F.abs(growth) >= EPSILON, growth).otherwise(0.0))


def summarize_items(series: DataFrame) -> DataFrame:
    """Return one row per item with its totals, peak day and projected growth."""
    return _with_projection_summary(series, ITEM_SEASONAL_AMPLITUDE).select(
        "itemid",
        "total_sales",
        (F.col("total_sales") / F.col("ledger_rows")).alias("avg_sale"),
        "ledger_rows",
        F.col("peak.date").alias("peak_day"),
        F.col("peak.sales").alias("peak_sales"),
        "current_avg",
        "future_avg",
        "growth_pct",
    )


def item_deep_dive(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
    item: int | None = None,
) -> DataFrame:
    """Return sales, peak day, recent average and projected growth for each item, or only ``item``."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    summary = summarize_items(
        summarize_series(
            filter_bookings(ledger, ["sales"], start, end, categories), "itemid"
        )
    )
    return summary if item is None else summary.filter(F.col("itemid") == item)


def summarize_categories(series: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return one row per category with its totals and projected growth.

    The market share denominator includes uncategorized sales.
    """
    product_counts = bookings.groupBy("categoryid").agg(
        F.count_distinct("itemid").alias("products")
    )
    overall_sales = bookings.agg(F.sum("sales")).scalar()
    return (
        _with_projection_summary(series, CATEGORY_SEASONAL_AMPLITUDE)
        .join(product_counts, "categoryid")
        .select(
            "categoryid",
            F.col("total_sales").alias("revenue"),
            (F.col("total_sales") / F.col("ledger_rows")).alias("avg_sale"),
            "products",
            F.try_divide(100 * F.col("total_sales"), overall_sales).alias(
                "market_share_pct"
            ),
            "current_avg",
            "future_avg",
            "growth_pct",
        )
    )


def category_deep_dive(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
    category: int | None = None,
) -> DataFrame:
    """Return revenue, product count, market share, recent average and projected growth for each category.

    Passing ``category`` filters the result to that category.
    """
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    bookings = filter_bookings(ledger, ["sales"], start, end, categories)
    summary = summarize_categories(summarize_series(bookings, "categoryid"), bookings)
    return (
        summary if category is None else summary.filter(F.col("categoryid") == category)
    )
