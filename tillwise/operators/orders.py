"""Daily shop KPIs computed from the event log, independently of the ledger."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.catalog import join_attributes_as_of
from tillwise.operators.sales import filter_bookings
from tillwise.sources.cleaning import clean_events, clean_properties, to_utc_date
from tillwise.sources.schemas import (
    CLEAN_EVENTS_SCHEMA,
    CLEAN_PROPERTIES_SCHEMA,
    EVENT_COLUMNS,
)
from tillwise.sources.storage import new_run_dir


def build_order_kpis(
    spark: SparkSession,
    clean_dir: str,
    out_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Read the clean tables and write the dashboard's ``daily_order_kpis``: interactions, orders and revenue per day.

    Each purchase is one unit, priced as of the event time. Purchases without a finite price count as unpriced and add
    no revenue. An order is counted on every date it has events. Average order value excludes purchases without a
    transaction ID. ``categories`` filters on the item's category as of the event time.
    """
    table_dir = f"{out_dir}/dashboard/business/daily_order_kpis"
    events = spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(f"{clean_dir}/clean_events")
    properties = spark.read.schema(CLEAN_PROPERTIES_SCHEMA).parquet(
        f"{clean_dir}/clean_properties"
    )
    # Use the date partition column if present, so the date filter benefits from partition pruning.
    events = (
        events
        if "date" in events.columns
        else events.withColumn("date", to_utc_date("timestamp"))
    )
    events = filter_bookings(events, [], start, end).select(*EVENT_COLUMNS)

    is_sale = F.col("event") == "transaction"
    if categories:
        events = join_attributes_as_of(events, properties).filter(
            F.col("categoryid").isin(list(categories))
        )
    else:
        # Limit the as-of join to purchases: only they need a price, and they are a small fraction of the log.
        purchases = join_attributes_as_of(
            events.filter(is_sale), properties.filter(F.col("property") == "price")
        )
        events = purchases.unionByName(
            events.filter(~is_sale), allowMissingColumns=True
        )

    sale_price = F.when(is_sale & (F.abs("price") < math.inf), F.col("price"))
    order_id = F.when(is_sale, F.col("transactionid"))
    kpis = (
        events.groupBy(to_utc_date("timestamp").alias("date"))
        .agg(
            F.count_if(F.col("event") == "view").alias("views"),
            F.count_if(F.col("event") == "addtocart").alias("adds"),
            F.count_if(is_sale).alias("sales"),
            F.count_distinct(F.when(is_sale, F.col("itemid"))).alias("selling_items"),
            F.count_if(is_sale & sale_price.isNull()).alias("unpriced_sales"),
            F.coalesce(F.sum(sale_price), F.lit(0.0)).alias("revenue"),
            F.count_distinct(order_id).alias("orders"),
            F.coalesce(
                F.sum(F.when(order_id.isNotNull(), sale_price)), F.lit(0.0)
            ).alias("ordered_revenue"),
        )
        .withColumn("avg_order_value", F.try_divide("ordered_revenue", "orders"))
        .drop("ordered_revenue")
    )

    kpis.write.mode("overwrite").parquet(table_dir)
    return spark.read.schema(kpis.schema).parquet(table_dir)


def daily_order_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw events and properties, then return daily KPIs across all dates and categories."""
    out_dir = out_dir or new_run_dir(spark, "daily_order_kpis")
    clean_events(spark, data_dir, out_dir)
    clean_properties(spark, data_dir, out_dir)
    return build_order_kpis(spark, out_dir, out_dir)
