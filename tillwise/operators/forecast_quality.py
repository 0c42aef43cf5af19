"""Forecast evaluation against actual sales: accuracy metrics, quality gate, diagnostics and drift detection.

The diagnostics accept any DataFrame with ``sales`` and ``forecast`` columns. The jobs in this module run them on the
daily ledger, and the demand models run them on their own predictions. All percentiles are exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.order_statistics import exact_percentiles, add_global_row_number
from tillwise.operators.sales import filter_bookings
from tillwise.sources.schemas import DAILY_LEDGER_SCHEMA

AMOUNT_COLUMNS = ["sales", "forecast"]

# A forecast passes the quality gate if its total absolute error is at most this fraction of sales.
MAX_WMAPE = 0.10

LINEAR_BINS = 40
LOG_BINS = 59
SMALLEST_LOG_EDGE = 0.001

# Rational approximations of the standard normal quantile (Wichura 1988, algorithm AS 241), accurate to 1e-16.
# Each is a (numerator, denominator) pair, with coefficients in ascending order of degree.
NORMAL_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
NORMAL_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
NORMAL_FAR_TAIL_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def _bin_number(value: Column, edges: Sequence[float], on_edge_goes_up: bool) -> Column:
    """Return the zero-based bin index for ascending edges. Bins are right-closed unless ``on_edge_goes_up`` is set."""
    bin_expr = F.when(value.isNull(), None)
    for index, edge in enumerate(edges):
        bin_expr = bin_expr.when(
            value < edge if on_edge_goes_up else value <= edge, index
        )
    return bin_expr.otherwise(len(edges))


# Accuracy metrics


def compute_accuracy_metrics(pairs: DataFrame) -> DataFrame:
    """Return a single row of accuracy metrics, with a quality grade based on R-squared."""
    sales = F.col("sales")
    abs_error = F.abs(F.col("sales") - F.col("forecast"))
    raw_r2 = 1 - F.try_divide(F.avg(abs_error * abs_error), F.var_pop(sales))
    metrics = pairs.agg(
        F.count("*").alias("samples"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        (100 * F.avg(abs_error / F.greatest(sales, F.lit(1e-6)))).alias("mape"),
        F.try_divide(F.sum(abs_error), F.sum(F.abs(sales))).alias("wmape"),
        F.when(F.min(sales) == F.max(sales), 0.0).otherwise(raw_r2).alias("r2"),
    )
    r2 = F.col("r2")
    grade = (
        F.when(r2 > 0.8, "excellent")
        .when(r2 > 0.6, "good")
        .when(r2 > 0.4, "moderate")
        .when(r2 <= 0.4, "poor")
    )
    return metrics.withColumn("quality", grade)


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Compute accuracy metrics and a quality grade for the planning system's forecasts."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return compute_accuracy_metrics(
        filter_bookings(ledger, AMOUNT_COLUMNS, start, end, categories)
    )


def category_forecast_gate(
    spark: SparkSession, data_dir: str, max_wmape: float = MAX_WMAPE
) -> DataFrame:
    """Check each category's WMAPE against ``max_wmape`` to show where forecasts are reliable."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    abs_error = F.abs(F.col("sales") - F.col("forecast"))
    return (
        filter_bookings(ledger, AMOUNT_COLUMNS)
        .filter(F.col("categoryid").isNotNull())
        .groupBy("categoryid")
        .agg(
            F.count("*").alias("samples"),
            F.avg(abs_error).alias("mae"),
            F.try_divide(F.sum(abs_error), F.sum(F.abs("sales"))).alias("wmape"),
        )
        .withColumn("passed", F.coalesce(F.col("wmape") <= max_wmape, F.lit(False)))
    )


def compare_by_day(bookings: DataFrame) -> DataFrame:
    """Sum sales and forecasts by date, overall and per category. Null and non-finite values count as zero."""
    finite_sums = [
        F.sum(F.when(F.abs(name) < np.inf, F.col(name)).otherwise(0.0)).alias(name)
        for name in AMOUNT_COLUMNS
    ]
    daily_category_totals = bookings.groupBy("categoryid", "date").agg(*finite_sums)
    scopes = F.array_compact(F.array(F.lit("all"), F.col("categoryid").cast("string")))
    return (
        daily_category_totals.withColumn("scope", F.explode(scopes))
        .groupBy("scope", "date")
        .agg(*[F.sum(name).alias(name) for name in AMOUNT_COLUMNS])
    )


def actual_vs_forecast_daily(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Return daily actual and forecast revenue by ``scope``, which is either 'all' or a category ID."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return compare_by_day(filter_bookings(ledger, [], start, end, categories))


# Diagnostics


def sample_pairs(pairs: DataFrame, size: int = 500, seed: int = 42) -> DataFrame:
    """Sample rows uniformly without replacement. The result is deterministic and independent of row order.

    Each row gets a pseudorandom sort key (``waiting_time``) from a hash of its values, and the smallest keys are
    selected. Duplicate rows would share a hash, so they are grouped and their keys are generated in ascending order:
    each increment is exponentially distributed, with a rate equal to the number of remaining duplicates. Only the first
    ``size`` keys per group are needed, which bounds the cost of heavily duplicated rows without biasing the sample.
    """
    columns = ["itemid", "date", *AMOUNT_COLUMNS]
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*columns, "drawn_before", F.lit(seed)), 11) + 1
    ) / 2.0**53
    increment = -F.log(uniform) / (F.col("copies") - F.col("drawn_before"))

    # Only the ``size`` groups with the smallest first keys can contribute to the sample.
    candidates = (
        pairs.groupBy(*columns)
        .agg(
            F.count("*").alias("copies"), F.lit(0).cast("bigint").alias("drawn_before")
        )
        .orderBy(increment, *columns)
        .limit(size)
    )
    return (
        candidates.withColumn(
            "drawn_before",
            F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1)),
        )
        .withColumn(
            "waiting_time",
            F.sum(increment).over(Window.partitionBy(*columns).orderBy("drawn_before")),
        )
        .orderBy("waiting_time", *columns)
        .limit(size)
        .select(*columns)
    )


def forecast_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 500
) -> DataFrame:
    """Return a reproducible random sample of actual and forecast pairs for the scatter plot."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return sample_pairs(filter_bookings(ledger, AMOUNT_COLUMNS), size)


def size_class_confusion(pairs: DataFrame) -> DataFrame:
    """Build confusion matrices of binned sales and forecasts for two binning schemes.

    'tertile' bins each column by its own tertiles, which shows how well the forecast ranks the rows. 'quartile'
    bins both columns by the sales quartiles, which also reveals bias.
    """
    min_and_tertile_probs = [Fraction(0), Fraction(1, 3), Fraction(2, 3)]
    quartile_probs = [Fraction(1, 4), Fraction(1, 2), Fraction(3, 4)]
    sales_edges = exact_percentiles(
        pairs, "sales", min_and_tertile_probs + quartile_probs
    )
    forecast_edges = exact_percentiles(pairs, "forecast", min_and_tertile_probs)

    def assign_tertile(name: str, percentiles: list[float]) -> Column:
        # Drop duplicate edges and edges equal to the minimum to avoid empty bins.
        return _bin_number(
            F.col(name), sorted(set(percentiles[:3]))[1:], on_edge_goes_up=False
        )

    schemes = {
        "tertile": [
            assign_tertile("sales", sales_edges),
            assign_tertile("forecast", forecast_edges),
        ],
        "quartile": [
            _bin_number(F.col(name), sales_edges[3:], on_edge_goes_up=True)
            for name in AMOUNT_COLUMNS
        ],
    }
    cells = [
        F.struct(
            F.lit(scheme).alias("scheme"),
            actual.alias("actual_bin"),
            forecast.alias("forecast_bin"),
        )
        for scheme, (actual, forecast) in schemes.items()
    ]
    return (
        pairs.select(F.inline(F.array(*cells)))
        .groupBy("scheme", "actual_bin", "forecast_bin")
        .agg(F.count("*").alias("samples"))
    )


def forecast_quantile_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's tertile and quartile confusion matrices of actual versus forecast sales."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return size_class_confusion(filter_bookings(ledger, AMOUNT_COLUMNS))


def mape_by_quintile(pairs: DataFrame) -> DataFrame:
    """Compute MAPE per forecast quintile over the rows with nonzero sales."""
    edges = exact_percentiles(pairs, "forecast", [Fraction(i, 5) for i in range(1, 5)])
    relative_error = F.try_divide(
        F.abs(F.col("sales") - F.col("forecast")), F.abs("sales")
    )
    return (
        pairs.groupBy(
            _bin_number(F.col("forecast"), edges, on_edge_goes_up=True).alias(
                "quintile"
            )
        )
        .agg(
            F.count("*").alias("samples"),
            F.count(relative_error).alias("nonzero_samples"),
            (100 * F.avg(relative_error)).alias("mape"),
        )
        .filter((F.col("samples") >= 2) & (F.col("nonzero_samples") > 0))
    )


def mape_by_forecast_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's MAPE for each forecast quintile."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return mape_by_quintile(filter_bookings(ledger, AMOUNT_COLUMNS))


def histograms_of_errors(pairs: DataFrame) -> DataFrame:
    """Count absolute errors in 40 linear and 59 logarithmic bins, including empty bins, and add the median error."""
    errors = pairs.select(F.abs(F.col("sales") - F.col("forecast")).alias("error"))
    schema = "axis string, bin int, lower_edge double, upper_edge double"
    percentiles = exact_percentiles(
        errors, "error", [Fraction(0), Fraction(1, 2), Fraction(1)]
    )
    if not percentiles:
        return pairs.sparkSession.createDataFrame(
            [], f"{schema}, samples bigint, median_error double"
        )

    min_error, median_error, max_error = percentiles
    margin = 0.5 if min_error == max_error else 0.0
    edges = {
        "linear": np.linspace(
            min_error - margin, max_error + margin, LINEAR_BINS + 1
        ).tolist(),
        "log": np.geomspace(SMALLEST_LOG_EDGE, max_error + 1, LOG_BINS + 1).tolist(),
    }
    all_bins = pa.Table.from_pylist(
        [
            {"axis": axis, "bin": index, "lower_edge": lower, "upper_edge": upper}
            for axis in edges
            for index, (lower, upper) in enumerate(zip(edges[axis], edges[axis][1:]))
        ]
    )
    # Use only the lower edges so the maximum error falls in the last bin. Errors below the first edge get bin -1.
    bins = [
        (_bin_number(F.col("error"), edges[axis][:-1], on_edge_goes_up=True) - 1).alias(
            axis
        )
        for axis in edges
    ]
    counts = (
        errors.select(*bins)
        .unpivot([], list(edges), "axis", "bin")
        .groupBy("axis", "bin")
        .count()
    )
    return (
        pairs.sparkSession.createDataFrame(all_bins, schema)
        .join(counts, ["axis", "bin"], "left")
        .withColumns(
            {
                "samples": F.coalesce("count", F.lit(0)),
                "median_error": F.lit(median_error),
            }
        )
        .drop("count")
    )


def forecast_error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear and log-scale histograms of the ledger's absolute forecast errors."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return histograms_of_errors(filter_bookings(ledger, AMOUNT_COLUMNS))


def with_z_score(df: DataFrame) -> DataFrame:
    """Add ``distance``, the absolute z-score for the standard normal tail probability ``tail`` (at most 0.5)."""

    def eval_rational(
        x: Column, coeffs: tuple[Sequence[float], Sequence[float]]
    ) -> Column:
        numerator, denominator = F.lit(0.0), F.lit(0.0)
        for num_coeff, den_coeff in reversed(list(zip(*coeffs))):
            numerator = numerator * x + num_coeff
            denominator = denominator * x + den_coeff
        return numerator / denominator

    # Project these as columns so they are evaluated once per row rather than once per polynomial term.
    df = df.withColumns(
        {"off_centre": F.abs(0.5 - F.col("tail")), "depth": F.sqrt(-F.log("tail"))}
    )
    abs_q, r = F.col("off_centre"), F.col("depth")  # |q| and r in AS 241
    z_score = (
        F.when(
            abs_q <= 0.425,
            abs_q * eval_rational(0.180625 - abs_q * abs_q, NORMAL_CENTRAL_COEFFS),
        )
        .when(r <= 5, eval_rational(r - 1.6, NORMAL_TAIL_COEFFS))
        .otherwise(eval_rational(r - 5, NORMAL_FAR_TAIL_COEFFS))
    )
    return df.withColumn("distance", z_score)


def normal_quantile_points(pairs: DataFrame) -> DataFrame:
    """Rank residuals and pair each with the standard normal quantile of its order statistic median (Filliben 1975)."""
    # Salting spreads a frequent residual across tasks to avoid skew. The input is read directly from files with a
    # fixed row order, so the salt is deterministic across task retries.
    residuals = pairs.select(
        (F.col("sales") - F.col("forecast")).alias("residual"),
        F.monotonically_increasing_id().alias("salt"),
    )
    ranked = add_global_row_number(residuals, ["residual", "salt"], "residual_rank")
    row_count = ranked.count()

    # Use the rank from the nearer end so the quantiles are exactly symmetric.
    rank = F.col("residual_rank")
    tail_rank = F.least(rank, row_count + 1 - rank)
    min_tail_prob = -np.expm1(np.log(0.5) / max(row_count, 1))
    tail_prob = F.when(tail_rank == 1, min_tail_prob).otherwise(
        (tail_rank - 0.3175) / (row_count + 0.365)
    )
    quantile = F.signum(2 * rank - (row_count + 1)) * F.col("distance")
    points = with_z_score(ranked.withColumn("tail", tail_prob))
    return points.select(rank, "residual", quantile.alias("normal_quantile"))


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Q-Q plot points for the ledger's residuals. They lie on a line if the errors are normally distributed."""
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    return normal_quantile_points(filter_bookings(ledger, AMOUNT_COLUMNS))


# Drift detection


def sales_drift(spark: SparkSession, data_dir: str, recent_days: int = 30) -> DataFrame:
    """Compute the population stability index (PSI) of recent sales and forecasts, with earlier dates as the baseline.

    Bin edges are the baseline deciles. By convention, a PSI below 0.1 is stable and one above 0.25 indicates drift.
    """
    ledger = spark.read.schema(DAILY_LEDGER_SCHEMA).parquet(
        f"{data_dir}/daily_ledger.parquet"
    )
    pairs = filter_bookings(ledger, AMOUNT_COLUMNS)
    baseline_end_date = pairs.agg(F.date_sub(F.max("date"), recent_days)).first()[0]
    is_baseline = F.col("date") <= F.lit(baseline_end_date)

    decile_probs = [Fraction(i, 10) for i in range(1, 10)]
    edges = {
        name: exact_percentiles(pairs.filter(is_baseline), name, decile_probs)
        for name in AMOUNT_COLUMNS
    }
    bins = [
        _bin_number(F.col(name), edges[name], on_edge_goes_up=False).alias(name)
        for name in AMOUNT_COLUMNS
    ]
    counts = (
        pairs.select("date", *bins)
        .unpivot("date", AMOUNT_COLUMNS, "measure", "bin")
        .groupBy("measure", "bin")
        .agg(
            F.count_if(is_baseline).alias("base_rows"),
            F.count_if(~is_baseline).alias("recent_rows"),
        )
    )
    # An empty baseline has no bin edges, so the result is empty.
    all_bins = spark.range(0, 10 if edges["sales"] else 0, numPartitions=1).select(
        F.explode(F.lit(AMOUNT_COLUMNS)).alias("measure"),
        F.col("id").cast("int").alias("bin"),
    )

    measure_window = Window.partitionBy("measure")
    baseline_share, recent_share = [
        F.greatest(F.col(name) / F.sum(name).over(measure_window), F.lit(1e-6))
        for name in ("base_rows", "recent_rows")
    ]
    return (
        all_bins.join(counts, ["measure", "bin"], "left")
        .fillna(0)
        .withColumn(
            "shift",
            (recent_share - baseline_share) * F.log(recent_share / baseline_share),
        )
        .select(
            "measure",
            "bin",
            "base_rows",
            "recent_rows",
            F.sum("shift").over(measure_window).alias("psi"),
        )
    )
