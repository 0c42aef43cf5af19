"""Prediction intervals for the served demand forecasts.

Sales counts are low for most items and high for a few, so no single error distribution fits them all. The model's
training rows are grouped into size classes by forecast magnitude, and residual quantiles are computed per class.
Residuals use a square-root transform to stabilize their variance, so the top class also applies to forecasts above the
training range. Intervals depend only on the forecast value, so they are also available for new items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import serving
from tillwise.sources.storage import (
    checkpoint_with_size_hint,
    ensure_checkpoint_dir,
    new_run_dir,
    read_json_record,
    write_json_record,
    write_report,
)

# Number of log-scale bins per doubling of the forecast. Adjacent bins are merged into size classes.
CELLS_PER_DOUBLING = 2
SMALLEST_FORECAST = 1e-6
# Minimum number of rows a size class needs in each tail outside its interval.
ROWS_PER_TAIL = 5

INTERVALS = (
    "itemid bigint, forecast_date date, period string, actual bigint, forecast double, lower double, upper double, "
    "covered boolean, coverage double"
)


def _forecast_bin() -> Column:
    return F.floor(
        CELLS_PER_DOUBLING * F.log2(F.greatest("forecast", F.lit(SMALLEST_FORECAST)))
    )


def _size_class(start_bins: list[int]) -> Column:
    """Return the size class index, with 0 for the largest forecasts. The last class includes all smaller forecasts."""
    min_bin, max_bin = start_bins[-1:] + start_bins[:1] or (0, 0)
    class_ids = [
        sum(bin_id < start for start in start_bins[:-1])
        for bin_id in range(min_bin, max_bin + 1)
    ]
    return F.lit(class_ids)[
        (
            F.greatest(F.least(_forecast_bin(), F.lit(max_bin)), F.lit(min_bin))
            - min_bin
        ).cast("int")
    ]


def learn_intervals(forecasts: DataFrame, level: float) -> list[dict]:
    """Fit size classes from the ``actual`` and ``forecast`` columns.

    Each class records its starting bin (``first_cell``) and its residual quantiles (``low`` and ``high``).
    """
    if not 0 < level < 1:
        raise ValueError(
            f"The level of an interval lies between 0 and 1, not at {level}."
        )
    tail_prob = (1 - level) / 2
    forecasts = checkpoint_with_size_hint(forecasts.select("actual", "forecast"))

    # Safe to collect: the forecast range limits the number of bins to about 120.
    start_bins, class_row_count = [], 0
    for bin_id, row_count in sorted(
        forecasts.groupBy(_forecast_bin()).count().collect(), reverse=True
    ):
        class_row_count += row_count
        if class_row_count * tail_prob >= ROWS_PER_TAIL:
            start_bins.append(bin_id)
            class_row_count = 0

    quantiles = F.percentile_approx(
        F.sqrt("actual") - F.sqrt("forecast"), [tail_prob, 1 - tail_prob]
    )
    classes = sorted(
        forecasts.groupBy(_size_class(start_bins).alias("class"))
        .agg(F.count("*"), quantiles)
        .collect()
    )
    return [
        {"first_cell": bin_id, "rows": row_count, "low": low, "high": high}
        for bin_id, (_, row_count, (low, high)) in zip(start_bins or [0], classes)
    ]


def add_prediction_intervals(forecasts: DataFrame, classes: list[dict]) -> DataFrame:
    """Add ``lower`` and ``upper`` bounds, rounded to whole sales units and then widened to include the forecast."""
    size_class = _size_class([entry["first_cell"] for entry in classes])
    low, high = (
        F.lit([entry[bound] for entry in classes])[size_class]
        for bound in ("low", "high")
    )
    lower, upper = (
        F.round(F.greatest(F.sqrt("forecast") + residual, F.lit(0.0)) ** 2)
        for residual in (low, high)
    )
    return forecasts.withColumns(
        {"lower": F.least(lower, "forecast"), "upper": F.greatest(upper, "forecast")}
    )


def forecast_intervals(
    spark: SparkSession,
    features_dir: str,
    out_dir: str,
    model_dir: str,
    level: float = 0.95,
) -> DataFrame:
    """Write ``demand_intervals`` from a saved demand model and report coverage on the held-out week.

    The first call for a given model and level fits the intervals on the rows before that week and saves them in the
    model directory. Later calls reuse them.
    """
    ensure_checkpoint_dir(spark)
    forecasts = serving.forecast_all_rows(spark, features_dir, model_dir)
    is_train = F.col("period") == "train"
    classes = read_json_record(spark, f"{model_dir}/intervals/{level}.json")
    if not classes:
        classes = learn_intervals(forecasts.filter(is_train), level)
        if not classes:
            raise ValueError(
                f"The features in {features_dir} have no rows before the held-out week to learn from."
            )
        write_json_record(spark, f"{model_dir}/intervals/{level}.json", classes)

    intervals = add_prediction_intervals(
        forecasts.filter(~is_train).drop("categoryid"), classes
    )
    is_covered = F.col("actual").between(F.col("lower"), F.col("upper"))
    intervals = checkpoint_with_size_hint(intervals.withColumn("covered", is_covered))
    width = F.col("upper") - F.col("lower")
    exceedance = F.greatest(
        F.col("lower") - F.col("actual"), F.col("actual") - F.col("upper"), F.lit(0.0)
    )
    metrics = intervals.filter(F.col("period") == "validation").agg(
        F.count("*").alias("rows"),
        F.avg(F.col("covered").cast("double")).alias("coverage"),
        F.avg(width).alias("mean_width"),
        F.avg(width + 2 / (1 - level) * exceedance).alias("mean_interval_score"),
    )
    metrics = metrics.first().asDict()

    intervals = intervals.withColumn(
        "coverage", F.lit(metrics["coverage"]).cast("double")
    )
    intervals.write.mode("overwrite").parquet(f"{out_dir}/demand_intervals")
    sections = {"Held-out week": {"level": level, **metrics}}
    write_report(
        spark, f"{out_dir}/reports/demand_intervals.md", "Demand intervals", sections
    )
    return spark.read.schema(INTERVALS).parquet(f"{out_dir}/demand_intervals")


def demand_prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
    level: float = 0.95,
) -> DataFrame:
    """Train and serve the demand forecaster from the raw exports, then add a prediction interval to each forecast."""
    out_dir = out_dir or new_run_dir(spark, "demand_prediction_intervals")
    if serving.served_demand_forecast(spark, data_dir, out_dir, config_file).isEmpty():
        return spark.createDataFrame([], INTERVALS)
    return forecast_intervals(
        spark, out_dir, out_dir, f"{out_dir}/models/demand_forecaster", level
    )
