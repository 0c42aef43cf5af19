"""Demand models that predict an item's daily sales seven days ahead.

Models are trained on ``forecast_features``, by default on rows with a positive target, weighted by recent sales.
Generalized linear models provide losses suited to count data: Poisson for the baseline, and Tweedie on the log target
for the tuned model. Tree ensembles capture feature interactions and provide gain-based feature importance. Every model
is saved as an MLlib ``PipelineModel`` and can be applied with ``score_demand_model``. Jobs that start from the raw
exports build the features themselves, unless ``features_dir`` points to the output directory of an earlier run.
"""

from __future__ import annotations

import json
import logging
import math
import random
import statistics
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.boosting import ROUND_LOG, BoostedTrees, Booster, LeafSum
from tillwise.operators.features import (
    COUNT_COLUMNS,
    HORIZON_DAYS,
    forecast_features,
    aggregate_item_days,
)
from tillwise.operators.forecast_quality import (
    MAX_WMAPE,
    histograms_of_errors,
    mape_by_quintile,
    compute_accuracy_metrics,
    normal_quantile_points,
    size_class_confusion,
)
from tillwise.operators.poisson import fit_poisson_regression
from tillwise.settings import DemandSettings, Settings, load_settings
from tillwise.sources.cleaning import valid_events
from tillwise.sources.schemas import RAW_EVENTS_SCHEMA
from tillwise.sources.storage import (
    ensure_checkpoint_dir,
    glob_paths,
    new_run_dir,
    read_text_file,
    clone_session,
    write_report,
    write_text_file,
)

log = logging.getLogger(__name__)

NOT_INPUTS = ["itemid", "date", *COUNT_COLUMNS, "target_next7"]

# Cyclical calendar features and their periods.
YEARLY_INPUTS = {"weekofyear": 53, "month": 12, "day_of_year": 366}

# Knots of the piecewise-linear spline on log recent sales, used by the linear models.
BENDS = {f"bend_{knot}": knot for knot in range(1, 12)}

# Lower bounds on the sample weight, which is the item's total sales over its last seven rows.
BASELINE_MIN_WEIGHT = 0.1
TUNED_MIN_WEIGHT = 0.5

# Tuning uses five folds and oversamples training rows with a target of five or less by a factor of three.
FOLDS = 5
LOW_SELLER_TARGET = 5
LOW_SELLER_COPIES = 3

TOP_FEATURES = 20

FIRST_ROWS = 2000
MAX_COMPILED_METHOD_BYTES = 8000

# Default Tweedie hyperparameters, used when no tuning results are available.
UNTUNED_PARAMS = {"variance_power": 1.5, "ridge": 0.03}

# A linear model has converged once no coefficient changes by more than this in one iteration.
TOLERANCE = 1e-4

# Keeps predictions finite for inputs far outside the training range. Reports include the number of predictions
# clipped to this value.
MAX_PREDICTION = 1e12
# Lower bound on Poisson predictions, matching MLlib.
MIN_POISSON_MEAN = 1e-16

# Maps the target and prediction columns to the names that the forecast diagnostics expect.
AS_FORECAST_PAIRS = {"target_next7": "sales", "prediction": "forecast"}
ERROR_HISTOGRAM = {"error_histogram": histograms_of_errors}
RESIDUAL_DIAGNOSTICS = {
    "quantile_confusion": size_class_confusion,
    "residual_qq_points": normal_quantile_points,
    "mape_by_quintile": mape_by_quintile,
}

SCORES = "itemid bigint, date date, target_next7 bigint, prediction double"
VALIDATED_SCORES = f"{SCORES}, mae double, wmape double, passed boolean"
IMPORTANCES = "feature_rank int, feature string, importance double"
TRIALS = (
    "trial int, fold int, variance_power double, params string, train_rows bigint, valid_rows bigint, "
    "wmape double, cv_wmape double, is_best boolean"
)
TREE_TRIALS = (
    "trial int, fold int, variance_power double, learning_rate double, max_leaves int, min_leaf_rows int, "
    "feature_fraction double, row_fraction double, train_rows bigint, valid_rows bigint, wmape double, "
    "cv_wmape double, is_best boolean"
)


# Sample preparation


def _build_samples_from_events(events: DataFrame) -> DataFrame:
    """Return item-days with sales one week later, keeping only the columns needed for splitting and weighting."""
    item_window = Window.partitionBy("itemid").orderBy("day_no")
    return (
        aggregate_item_days(events)
        .withColumn("day_no", F.unix_date("date"))
        .select(
            "itemid",
            "date",
            F.sum("sales").over(item_window.rowsBetween(-6, 0)).alias("sales_sum_7d"),
            F.sum("sales")
            .over(item_window.rangeBetween(HORIZON_DAYS, HORIZON_DAYS))
            .alias("target_next7"),
        )
        .where(F.col("target_next7") > 0)
    )


def split_by_time(samples: DataFrame, validation_days: int) -> DataFrame:
    """Split samples by date and weight the training rows. Validation starts at max date minus ``validation_days``."""
    cutoff_date = samples.agg(F.date_sub(F.max("date"), validation_days)).scalar()
    weight = F.greatest("sales_sum_7d", F.lit(BASELINE_MIN_WEIGHT))
    return samples.withColumn(
        "split", F.when(F.col("date") < cutoff_date, "train").otherwise("validation")
    ).withColumn("weight", F.when(F.col("split") == "train", weight))


def demand_holdout_split(
    spark: SparkSession,
    data_dir: str,
    validation_days: int = DemandSettings.validation_days,
) -> DataFrame:
    """Split the baseline model's samples by time into weighted training rows and the last week for validation."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    return split_by_time(_build_samples_from_events(events), validation_days).drop(
        "sales_sum_7d"
    )


def assign_time_blocks(samples: DataFrame) -> DataFrame:
    """Assign the latest sample dates to five equal-sized blocks, numbered 1 to 5, and earlier dates to block 0.

    Fold k validates on block k and trains on all earlier blocks. Returns no rows if there are fewer than six dates.
    """
    # At most one row per calendar day, so an unpartitioned window and a broadcast join are safe.
    date_desc_window = Window.orderBy(F.desc("date"))
    full_window = date_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_later_blocks = F.floor(F.col("later_dates") / F.col("block_size"))
    date_blocks = (
        samples.select("date")
        .distinct()
        .withColumns(
            {
                "later_dates": F.row_number().over(date_desc_window) - 1,
                "block_size": F.floor(F.count("*").over(full_window) / (FOLDS + 1)),
            }
        )
        .where(F.col("block_size") > 0)
        .select("date", F.greatest(FOLDS - num_later_blocks, F.lit(0)).alias("block"))
    )
    num_copies = F.when(
        F.col("target_next7") <= LOW_SELLER_TARGET, LOW_SELLER_COPIES
    ).otherwise(1)
    return samples.join(F.broadcast(date_blocks), "date").withColumn(
        "copies", num_copies
    )


def demand_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window folds for tuning, with oversampled low sellers, sample weights and a log target."""
    events = valid_events(
        spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir}/raw_events.parquet")
    ).distinct()
    is_train = F.col("block") < F.col("fold")
    return (
        assign_time_blocks(_build_samples_from_events(events))
        .withColumn(
            "fold",
            F.explode(
                F.sequence(F.greatest("block", F.lit(1)).cast("int"), F.lit(FOLDS))
            ),
        )
        .withColumn(
            "copy_no",
            F.explode(
                F.sequence(F.lit(1), F.when(is_train, F.col("copies")).otherwise(1))
            ),
        )
        .select(
            "fold",
            "itemid",
            "date",
            "copy_no",
            F.when(is_train, "train").otherwise("validation").alias("role"),
            "target_next7",
            F.log1p("target_next7").alias("log_target"),
            F.when(is_train, F.greatest("sales_sum_7d", F.lit(TUNED_MIN_WEIGHT))).alias(
                "weight"
            ),
        )
    )


# Shared model utilities


def read_all_features(spark: SparkSession, features_dir: str) -> DataFrame:
    """Read the saved feature table for a job that computes model inputs for every row.

    Whole-stage codegen would fuse the many input expressions into one method that exceeds the JIT size limit and runs
    interpreted. The table is read in a cloned session with a lower ``hugeMethodLimit``, so Spark emits small methods.
    """
    session = clone_session(
        spark, {"spark.sql.codegen.hugeMethodLimit": str(MAX_COMPILED_METHOD_BYTES)}
    )
    return session.read.parquet(f"{features_dir}/forecast_features")


def with_model_inputs(features: DataFrame) -> DataFrame:
    """Add an ``input_<name>`` column for each feature, scaled for a linear model with a log link.

    Counts span orders of magnitude, so they get a signed log transform, with zero for missing or infinite values.
    Calendar features are cosine-encoded, so that January is close to December and not far outside the training range.
    The spline terms give each sales volume range its own slope; without them, heavily weighted best-sellers would also
    dominate the fit for the long tail. ``first_guess`` is a naive forecast: log1p of mean daily sales, floored at one.
    """
    inputs = {}
    for name in features.drop(*NOT_INPUTS).columns:
        value = F.col(name).cast("double")
        if name in YEARLY_INPUTS:
            inputs[f"input_{name}"] = F.cos(value * (2 * math.pi / YEARLY_INPUTS[name]))
        else:
            magnitude = F.abs(value)
            inputs[f"input_{name}"] = F.when(
                magnitude < math.inf, F.signum(value) * F.log1p(magnitude)
            ).otherwise(0.0)
    spline_terms = {
        name: F.greatest(F.log1p("sales_sum_7d") - knot, F.lit(0.0))
        for name, knot in BENDS.items()
    }
    naive_forecast = F.log1p(F.greatest(F.col("sales_sum_7d") / 7, F.lit(1.0)))
    return features.withColumns(
        {**inputs, **spline_terms, "first_guess": naive_forecast}
    )


def _get_input_columns(samples: DataFrame) -> list[str]:
    return [name for name in samples.columns if name.startswith("input_")]


def _build_nonconstant_assembler(samples: DataFrame) -> VectorAssembler:
    """Build a linear model's assembler, excluding constant inputs, which would make the normal equations singular."""
    input_cols = [*_get_input_columns(samples), *BENDS]
    # Nearly all columns vary within the first rows, so only the remaining few need a full scan.
    constant_cols = input_cols
    for df in (samples.limit(FIRST_ROWS), samples):
        if constant_cols:
            variation_flags = df.agg(
                *[F.min(name) < F.max(name) for name in constant_cols]
            ).first()
            constant_cols = [
                name
                for name, varies in zip(constant_cols, variation_flags)
                if not varies
            ]
    return VectorAssembler(
        inputCols=[name for name in input_cols if name not in constant_cols],
        outputCol="features",
    )


def predict_demand(
    model: PipelineModel, rows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Apply a demand model to rows containing its inputs and return finite, non-negative predictions in units sold."""
    units_sold = (
        F.expm1("prediction")
        if model.stages[-1].getLabelCol() == "log_target"
        else F.col("prediction")
    )
    clipped = F.least(F.greatest(units_sold, F.lit(0.0)), F.lit(MAX_PREDICTION))
    return _apply_model(model, rows).select(
        "itemid", "date", *extra_cols, "target_next7", clipped.alias("prediction")
    )


def _apply_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column. Poisson models are evaluated as a SQL expression to avoid a vector per row."""
    assembler, *_, regressor = model.stages
    is_poisson = (
        isinstance(regressor, GeneralizedLinearRegressionModel)
        and regressor.getFamily() == "poisson"
    )
    if not (
        is_poisson
        and len(model.stages) == 2
        and regressor.isSet("link")
        and regressor.getLink() == "log"
    ):
        return model.transform(rows)
    # Scientific notation makes Spark SQL parse the literals as doubles.
    terms = [
        f"`{name}` * {coef:.17e}"
        for name, coef in zip(assembler.getInputCols(), regressor.coefficients)
    ]
    mean = F.exp(F.expr(" + ".join([*terms, f"{regressor.intercept:.17e}"])))
    return rows.withColumn("prediction", F.greatest(mean, F.lit(MIN_POISSON_MEAN)))


def count_overflows(scores: DataFrame, column: str = "prediction") -> int:
    """Count the predictions clipped because of overflow or NaN, and log a warning if there are any."""
    overflow_count = scores.where(F.col(column) >= MAX_PREDICTION).count()
    if overflow_count:
        log.warning(
            "%d predictions overflowed and were set to %g.",
            overflow_count,
            MAX_PREDICTION,
        )
    return overflow_count


def load_demand_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    if not glob_paths(spark, f"{model_dir}/metadata"):
        saved = [
            path.split("/")[-2]
            for path in glob_paths(spark, f"{model_dir.rpartition('/')[0]}/*/stages")
        ]
        raise FileNotFoundError(
            f"There is no saved demand model at {model_dir}. Train one, or choose among {saved}."
        )
    return PipelineModel.load(model_dir)


def rank_features(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Return the top 20 features by importance, normalized by the total importance of all features.

    For trees, importance is the gain of the splits on a feature. For a linear model it is the standard deviation of
    the feature's contribution to the linear predictor.
    """
    assembler, regression, *_ = model.stages
    feature_cols = _get_input_columns(samples)
    if isinstance(regression, GeneralizedLinearRegressionModel):
        effects = dict.fromkeys(feature_cols, F.lit(0.0))
        for name, coefficient in zip(assembler.getInputCols(), regression.coefficients):
            effects["input_sales_sum_7d" if name in BENDS else name] += F.col(
                name
            ) * float(coefficient)
        importances = np.array(
            samples.agg(*[F.stddev_pop(effect) for effect in effects.values()]).first()
        )
    else:
        ensembles = [
            stage for stage in model.stages[1:] if not isinstance(stage, LeafSum)
        ]
        importances = sum(
            ensemble.featureImportances.toArray() for ensemble in ensembles
        )

    top_indices = np.argsort(-importances, kind="stable")[:TOP_FEATURES]
    ranking = {
        "feature_rank": np.arange(len(top_indices)) + 1,
        "feature": [
            feature_cols[index].removeprefix("input_") for index in top_indices
        ],
        "importance": importances[top_indices] / (importances.sum() or 1.0),
    }
    return samples.sparkSession.createDataFrame(pa.table(ranking), IMPORTANCES)


def _run_diagnostics(
    pairs: DataFrame, diagnostics: Mapping[str, Callable], report_dir: str
) -> None:
    """Write one table per diagnostic. They run concurrently, as each one's short jobs underutilize the cluster."""

    def run(name: str) -> None:
        diagnostics[name](pairs).write.mode("overwrite").parquet(f"{report_dir}/{name}")

    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(pairs.sparkSession)(run), name)
            for name in diagnostics
        ]:
            future.result()


def _save_and_report(
    model: PipelineModel,
    name: str,
    train: DataFrame,
    test: DataFrame,
    out_dir: str,
    details: Mapping[str, object],
    diagnostics: Mapping[str, Callable] = ERROR_HISTOGRAM,
) -> DataFrame:
    """Save a model, evaluate it on the test set, and write its report, diagnostics and feature importances.

    Returns the test predictions, with the overall error metrics and the quality gate result on every row.
    """
    spark = train.sparkSession
    model.write().overwrite().save(f"{out_dir}/models/{name}")

    predict_demand(model, test).write.mode("overwrite").parquet(
        f"{out_dir}/reports/{name}/predictions"
    )
    predictions = spark.read.schema(SCORES).parquet(
        f"{out_dir}/reports/{name}/predictions"
    )
    pairs = predictions.withColumnsRenamed(AS_FORECAST_PAIRS)
    _run_diagnostics(pairs, diagnostics, f"{out_dir}/reports/{name}")
    top_features = rank_features(model, train)
    top_features.write.mode("overwrite").parquet(
        f"{out_dir}/reports/{name}/feature_importance"
    )

    metrics = compute_accuracy_metrics(pairs).first()
    evaluation = {
        "mae": metrics.mae,
        "wmape": metrics.wmape,
        "passed": metrics.wmape <= MAX_WMAPE,
    }
    sections = {
        "Model": {**details, "overflowed_predictions": count_overflows(predictions)},
        "Accuracy": {
            "samples": metrics.samples,
            "gate": f"wmape <= {MAX_WMAPE}",
            **evaluation,
        },
        "Most important features": top_features.collect(),
    }
    write_report(
        spark,
        f"{out_dir}/reports/{name}.md",
        name.replace("_", " ").capitalize(),
        sections,
    )
    return predictions.withColumns(
        {column: F.lit(value) for column, value in evaluation.items()}
    )


# Holdout training


def _prepare_train_validation(
    features: DataFrame, settings: DemandSettings
) -> tuple[DataFrame, DataFrame]:
    """Build time-based training and validation sets with model inputs, a log target and sample weights.

    Training reads the samples many times, so they are checkpointed to avoid rescanning the much larger feature table.
    """
    ensure_checkpoint_dir(features.sparkSession)
    filtered = with_model_inputs(features).where(
        (F.col("target_next7") > 0) | F.lit(not settings.drop_zero_target)
    )
    weight = (
        F.coalesce("weight", F.lit(1.0)) if settings.use_sample_weight else F.lit(1.0)
    )
    samples = (
        split_by_time(filtered, settings.validation_days)
        .withColumns({"log_target": F.log1p("target_next7"), "weight": weight})
        .checkpoint()
    )
    return samples.where(F.col("split") == "train"), samples.where(
        F.col("split") == "validation"
    )


def fit_poisson(
    samples: DataFrame, settings: DemandSettings
) -> tuple[PipelineModel, bool]:
    """Fit a Poisson regression to the samples' ``target_next7``. Returns the model and whether it converged."""
    assembler = _build_nonconstant_assembler(samples)
    regression, converged = fit_poisson_regression(
        samples,
        assembler.getInputCols(),
        "target_next7",
        settings.ridge,
        settings.max_iterations,
        TOLERANCE,
    )
    return PipelineModel([assembler, regression]), converged


def fit_demand_baseline(
    spark: SparkSession, features_dir: str, out_dir: str, config_file: str | None = None
) -> DataFrame:
    """Train the Poisson model on the saved feature table, validate it on the last week and apply the quality gate.

    Saves ``models/demand_baseline`` with a report and residual diagnostics, and returns the validation predictions.
    A failed gate is reported rather than raised. Training is skipped if there are no samples before the last week.
    """
    settings = load_settings(config_file).demand
    train, validation = _prepare_train_validation(
        spark.read.parquet(f"{features_dir}/forecast_features"), settings
    )
    train_rows = train.count()
    if train.where(F.col("target_next7") > 0).isEmpty():
        write_report(
            spark,
            f"{out_dir}/reports/demand_baseline.md",
            "Demand baseline",
            {"Model": {"train_rows": 0}},
        )
        return spark.createDataFrame([], VALIDATED_SCORES)

    model, converged = fit_poisson(train, settings)
    details = {
        "family": "poisson",
        "ridge": settings.ridge,
        "train_rows": train_rows,
        "converged": converged,
    }
    diagnostics = ERROR_HISTOGRAM | RESIDUAL_DIAGNOSTICS
    return _save_and_report(
        model, "demand_baseline", train, validation, out_dir, details, diagnostics
    )


def fit_demand_forecaster(
    spark: SparkSession, features_dir: str, model_dir: str, settings: DemandSettings
) -> bool:
    """Train and save the Poisson model used to serve forecasts. Returns whether there were any sales to train on.

    The last week has no target yet and the week before is held out, so only earlier rows are used for training.
    """
    features = read_all_features(spark, features_dir)
    weight = (
        F.greatest("sales_sum_7d", F.lit(BASELINE_MIN_WEIGHT))
        if settings.use_sample_weight
        else F.lit(1.0)
    )
    train = (
        with_model_inputs(features)
        .where(
            F.col("date")
            < features.agg(F.date_sub(F.max("date"), 2 * HORIZON_DAYS)).scalar()
        )
        .where((F.col("target_next7") > 0) | F.lit(not settings.drop_zero_target))
        .withColumn("weight", weight)
    )
    if train.where(F.col("target_next7") > 0).isEmpty():
        return False
    fit_poisson(train, settings)[0].write().overwrite().save(model_dir)
    return True


def train_demand_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Build the feature table from the raw exports, then train and validate the baseline model on it."""
    out_dir = out_dir or new_run_dir(spark, "train_demand_baseline")
    forecast_features(spark, data_dir, out_dir, config_file)
    return fit_demand_baseline(spark, out_dir, out_dir, config_file)


def fit_trees(
    train: DataFrame, validation: DataFrame, settings: Settings
) -> BoostedTrees:
    """Fit boosted trees to ``target_next7`` (Poisson loss by default), with early stopping on the validation set."""
    samples = train.withColumn("held_out", F.lit(False)).unionByName(
        validation.withColumn("held_out", F.lit(True))
    )
    return Booster(samples, _get_input_columns(train), "target_next7").fit(
        settings.boosting, settings.demand.seed
    )


def train_demand_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Train gradient-boosted trees with Poisson loss, as a challenger to the baseline on the same split.

    The last week is used for early stopping. Saves ``models/demand_trees``, writes per-round metrics to
    ``reports/demand_trees/rounds`` and returns the validation predictions.
    """
    settings = load_settings(config_file)
    out_dir = out_dir or new_run_dir(spark, "train_demand_trees")
    if features_dir is None:
        forecast_features(spark, data_dir, out_dir, config_file)
    features = spark.read.parquet(f"{features_dir or out_dir}/forecast_features")

    train, validation = _prepare_train_validation(features, settings.demand)
    if train.where(F.col("target_next7") > 0).isEmpty():
        return spark.createDataFrame([], VALIDATED_SCORES)

    trees = fit_trees(train, validation, settings)
    rounds = spark.createDataFrame(pa.Table.from_pylist(trees.log), ROUND_LOG)
    rounds = rounds.withColumn("is_best", F.col("round") == trees.best_round)
    rounds.coalesce(1).write.mode("overwrite").parquet(
        f"{out_dir}/reports/demand_trees/rounds"
    )
    details = {
        "trees_kept": trees.log[trees.best_round]["trees"],
        "trees_grown": trees.log[-1]["trees"],
        "wmape_without_trees": trees.log[0]["valid_wmape"],
        **asdict(settings.boosting),
    }
    return _save_and_report(
        trees.model, "demand_trees", train, validation, out_dir, details
    )


def demand_boosting_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Train the boosted challenger and return its loss and validation error per round, starting from zero trees."""
    out_dir = out_dir or new_run_dir(spark, "demand_boosting_curve")
    if train_demand_trees(
        spark, data_dir, out_dir, config_file, features_dir
    ).isEmpty():
        return spark.createDataFrame([], f"{ROUND_LOG}, is_best boolean")
    return spark.read.parquet(f"{out_dir}/reports/demand_trees/rounds")


def demand_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Rank the top 20 features by split gain in a random forest trained on the log target.

    The rolling sums are highly correlated. A boosted or linear model attributes importance to an arbitrary one of them,
    while a random forest subsamples features at each split and so spreads the importance across all of them.
    """
    settings = load_settings(config_file).demand
    out_dir = out_dir or new_run_dir(spark, "demand_feature_importance")
    if features_dir is None:
        forecast_features(spark, data_dir, out_dir, config_file)
    features = spark.read.parquet(f"{features_dir or out_dir}/forecast_features")

    samples = _prepare_weighted_samples(features, settings)
    if samples.where(F.col("target_next7") > 0).isEmpty():
        return spark.createDataFrame([], IMPORTANCES)
    assembler = VectorAssembler(
        inputCols=_get_input_columns(samples), outputCol="features"
    )
    forest = RandomForestRegressor(
        labelCol="log_target",
        weightCol="weight",
        numTrees=60,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
    )
    model = Pipeline(stages=[assembler, forest]).fit(samples)

    model.write().overwrite().save(f"{out_dir}/models/demand_forest")
    return rank_features(model, samples)


# Hyperparameter tuning


def _prepare_weighted_samples(
    features: DataFrame, settings: DemandSettings
) -> DataFrame:
    """Return all samples with model inputs, a log target and sample weights, for training without a holdout set."""
    ensure_checkpoint_dir(features.sparkSession)
    weight = (
        F.greatest("sales_sum_7d", F.lit(TUNED_MIN_WEIGHT))
        if settings.use_sample_weight
        else F.lit(1.0)
    )
    samples = with_model_inputs(features).where(
        (F.col("target_next7") > 0) | F.lit(not settings.drop_zero_target)
    )
    return samples.withColumns(
        {"log_target": F.log1p("target_next7"), "weight": weight}
    ).checkpoint()


def fit_tweedie(
    samples: DataFrame, params: Mapping[str, float], max_iterations: int
) -> PipelineModel:
    """Fit a Tweedie regression with a log link to the samples' ``log_target``."""
    tweedie = GeneralizedLinearRegression(
        family="tweedie",
        linkPower=0.0,
        variancePower=params["variance_power"],
        regParam=params["ridge"],
        labelCol="log_target",
        weightCol="weight",
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    return Pipeline(stages=[_build_nonconstant_assembler(samples), tweedie]).fit(
        samples
    )


def cross_validate_tweedie(
    blocks: DataFrame, trials: Sequence[Mapping[str, float]], max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the ``fit_tweedie`` model for every fold and trial. Returns summed validation errors and convergence flags.

    The models are fitted by iteratively reweighted least squares (IRLS). Fitting 125 models separately would scan the
    samples about a thousand times. Here each pass aggregates the normal equations of all models at once, so the whole
    search takes about ten passes. The aggregates have a fixed size, quadratic in the number of inputs.
    """
    input_cols = [*_get_input_columns(blocks), *BENDS]
    n_terms = len(input_cols) + 1
    powers = [trial["variance_power"] for trial in trials]
    # The intercept is the last term and the only one that is not regularized.
    penalties = np.array(
        [np.diag([trial["ridge"]] * len(input_cols) + [0.0]) for trial in trials]
    )
    # For a linear model, oversampling a row is equivalent to multiplying its weight by the number of copies.
    df = blocks.select(
        "block",
        "log_target",
        (F.col("weight") * F.col("copies")).alias("weight"),
        *input_cols,
    ).persist()

    def sum_equations(
        batches: Iterator[pd.DataFrame], coefficients: np.ndarray | None
    ) -> Iterator[pd.DataFrame]:
        # One weighted Gram matrix per model, augmented with the working response as an extra row and column.
        gram = np.zeros((FOLDS, len(powers), n_terms + 1, n_terms + 1))
        errors = np.zeros((FOLDS, len(powers)))
        for batch in batches:
            design = np.column_stack([batch[input_cols], np.ones(len(batch))])
            block, target, weight = (
                batch[name].to_numpy() for name in ("block", "log_target", "weight")
            )
            for fold in range(FOLDS):
                train_mask = block <= fold
                valid_mask = block == fold + 1
                x, y = design[train_mask], target[train_mask]
                for trial, power in enumerate(powers):
                    log_mean = (
                        np.log(np.maximum(y, 0.1))
                        if coefficients is None
                        else x @ coefficients[fold, trial]
                    )
                    mean = np.exp(log_mean)
                    scaled = np.column_stack([x, log_mean + y / mean - 1])
                    scaled *= np.sqrt(weight[train_mask] * mean ** (2 - power))[:, None]
                    gram[fold, trial] += scaled.T @ scaled
                if coefficients is not None:
                    with np.errstate(over="ignore"):
                        y_pred = np.expm1(
                            np.exp(coefficients[fold] @ design[valid_mask].T)
                        ).clip(max=MAX_PREDICTION)
                    errors[fold] += np.abs(y_pred - np.expm1(target[valid_mask])).sum(
                        axis=1
                    )
        flat_gram = list(gram.reshape(errors.size, -1))
        yield pd.DataFrame(
            {
                "model": range(errors.size),
                "products": flat_gram,
                "error": errors.ravel(),
            }
        )

    coefficients = None
    for _ in range(max_iterations + 1):
        aggregate_partition = partial(sum_equations, coefficients=coefficients)
        totals = (
            df.mapInPandas(
                aggregate_partition,
                "model bigint, products array<double>, error double",
            )
            .groupBy("model")
            .agg(
                Summarizer.sum(array_to_vector("products")).alias("products"),
                F.sum("error").alias("error"),
            )
            .collect()
        )
        totals.sort(key=lambda row: row.model)
        gram = np.reshape(
            [row.products.toArray() for row in totals],
            (FOLDS, len(trials), n_terms + 1, n_terms + 1),
        )
        lhs = gram[..., :n_terms, :n_terms]
        rhs = gram[..., :n_terms, n_terms:]
        # As in MLlib, the penalty is scaled by the total weight, which is the intercept's diagonal entry.
        new_coefs = np.linalg.solve(lhs + lhs[..., -1:, -1:] * penalties, rhs)[..., 0]
        converged = (
            np.abs(new_coefs - (np.inf if coefficients is None else coefficients)).max(
                axis=-1
            )
            < TOLERANCE
        )
        if converged.all():
            break
        coefficients = new_coefs
    df.unpersist()
    if not converged.all():
        log.warning(
            "%d fits did not converge in %d iterations.",
            (~converged).sum(),
            max_iterations,
        )
    return np.reshape([row.error for row in totals], (FOLDS, len(trials))), converged


def search_demand_model(
    spark: SparkSession, features_dir: str, out_dir: str, config_file: str | None = None
) -> DataFrame:
    """Tune the Tweedie model by random search, using time-series cross-validation on the saved feature table.

    Returns one row per trial and fold. Saves the best hyperparameters to ``models/demand_tuned.json`` for later runs,
    and the model refitted with them on all samples to ``models/demand_tuned``.
    """
    settings = load_settings(config_file).demand
    samples = _prepare_weighted_samples(
        spark.read.parquet(f"{features_dir}/forecast_features"), settings
    )

    blocks = assign_time_blocks(samples)
    block_stats = sorted(
        blocks.groupBy("block")
        .agg(
            F.count("*").alias("rows"),
            F.sum("copies").alias("copies"),
            F.sum("target_next7").alias("sold"),
        )
        .collect()
    )
    # A block without sales leaves a fold with an undefined wMAPE or no positive targets to train on.
    if not block_stats or not all(block.sold for block in block_stats):
        return spark.createDataFrame([], TRIALS)

    rng = random.Random(settings.seed)
    trials = [
        {
            "variance_power": round(rng.uniform(1.1, 1.9), 6),
            "ridge": round(10 ** rng.uniform(-3, 0), 8),
        }
        for _ in range(settings.trials)
    ]
    errors, converged = cross_validate_tweedie(blocks, trials, settings.max_iterations)
    wmapes = errors / [[block.sold] for block in block_stats[1:]]
    cv_wmapes = wmapes.mean(axis=0)
    best_trial = int(cv_wmapes.argmin())

    results = [
        {
            "trial": trial,
            "fold": fold,
            "variance_power": params["variance_power"],
            "params": json.dumps(params),
            "train_rows": sum(block.copies for block in block_stats[:fold]),
            "valid_rows": block_stats[fold].rows,
            "wmape": wmapes[fold - 1, trial],
            "cv_wmape": cv_wmapes[trial],
            "is_best": trial == best_trial,
        }
        for trial, params in enumerate(trials)
        for fold in range(1, FOLDS + 1)
    ]
    results_df = spark.createDataFrame(pa.Table.from_pylist(results), TRIALS)
    results_df.write.mode("overwrite").parquet(f"{out_dir}/reports/demand_tuned/trials")
    write_text_file(
        spark, f"{out_dir}/models/demand_tuned.json", json.dumps(trials[best_trial])
    )

    model = fit_tweedie(samples, trials[best_trial], settings.max_iterations)
    details = {
        "best_trial": best_trial,
        **trials[best_trial],
        "cv_wmape": cv_wmapes[best_trial],
        "cv_passed": bool(cv_wmapes[best_trial] <= MAX_WMAPE),
        "unconverged_fits": int((~converged).sum()),
        "accuracy_measured_on": "training rows",
    }
    _save_and_report(model, "demand_tuned", samples, samples, out_dir, details)
    return results_df


def tune_demand_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Build the feature table from the raw exports, then tune the Tweedie model's hyperparameters on it."""
    out_dir = out_dir or new_run_dir(spark, "tune_demand_model")
    forecast_features(spark, data_dir, out_dir, config_file)
    return search_demand_model(spark, out_dir, out_dir, config_file)


def _sample_tree_params(rng: random.Random) -> dict[str, float]:
    def sample_log_uniform(low: float, high: float) -> float:
        return low * (high / low) ** rng.random()

    return {
        "variance_power": round(rng.uniform(1.1, 1.9), 4),
        "learning_rate": round(sample_log_uniform(0.001, 0.25), 5),
        "max_leaves": 2 ** rng.randint(4, 8),
        "min_leaf_rows": round(sample_log_uniform(5, 200)),
        "feature_fraction": round(rng.uniform(0.4, 1), 2),
        "row_fraction": round(rng.uniform(0.5, 1), 2),
        "l1": sample_log_uniform(1e-8, 10),
        "l2": sample_log_uniform(1e-8, 10),
    }


def search_demand_trees(
    spark: SparkSession, features_dir: str, out_dir: str, config_file: str | None = None
) -> DataFrame:
    """Tune Tweedie boosted trees by random search, using time-series cross-validation on the saved feature table.

    Each fold is prepared once for all trials, and its validation rows are used for early stopping. After each fold,
    trials whose mean wMAPE is above the median are pruned. Returns one row per trial and fold; pruned trials have a
    null ``cv_wmape``, and a null ``wmape`` for the folds they skipped. The table written to the reports also includes
    the L1 and L2 penalties and the tree count. Saves the best hyperparameters to ``models/demand_trees_tuned.json``,
    and the model refitted on all samples, with the mean tree count across folds, to ``models/demand_trees_tuned``.
    """
    all_settings = load_settings(config_file)
    settings = all_settings.demand
    deadline = time.monotonic() + 60 * settings.search_minutes
    samples = _prepare_weighted_samples(
        spark.read.parquet(f"{features_dir}/forecast_features"), settings
    )
    blocks = assign_time_blocks(samples).checkpoint()
    input_cols = _get_input_columns(samples)
    block_stats = sorted(
        blocks.groupBy("block")
        .agg(
            F.count("*").alias("rows"),
            F.sum("copies").alias("copies"),
            F.sum("target_next7").alias("sold"),
        )
        .collect()
    )
    if not block_stats or not all(block.sold for block in block_stats):
        return spark.createDataFrame([], TREE_TRIALS)

    rng = random.Random(settings.seed)
    trials = [_sample_tree_params(rng) for _ in range(settings.trials)]

    def run_trial(booster: Booster, trial: int) -> dict:
        trees = booster.fit(
            replace(all_settings.boosting, **trials[trial]), settings.seed, deadline
        )
        return {
            **trees.log[trees.best_round],
            "without_trees": trees.log[0]["valid_wmape"],
        }

    def average_metric(trial: int, metric: str = "valid_wmape") -> float:
        return statistics.fmean(
            metrics[metric] for metrics in fold_metrics[trial].values()
        )

    fold_metrics, active = {trial: {} for trial in range(len(trials))}, range(
        len(trials)
    )
    for fold in range(1, FOLDS + 1):
        held_out = F.col("block") == fold
        copy_no = F.explode(
            F.sequence(F.lit(1), F.when(held_out, 1).otherwise(F.col("copies")))
        )
        fold_df = blocks.where(F.col("block") <= fold).withColumns(
            {"held_out": held_out, "copy_no": copy_no}
        )
        booster = Booster(fold_df, input_cols, "log_target")
        with ThreadPoolExecutor(settings.parallel_trials) as pool:
            runs = {
                trial: pool.submit(
                    inheritable_thread_target(spark)(run_trial), booster, trial
                )
                for trial in active
            }
        for trial, run in runs.items():
            fold_metrics[trial][fold] = run.result()
        cv_wmapes = {trial: average_metric(trial) for trial in active}
        active = [
            trial
            for trial in active
            if cv_wmapes[trial] <= statistics.median(cv_wmapes.values())
        ]
    best_trial = min(cv_wmapes, key=cv_wmapes.get)
    timed_out = time.monotonic() >= deadline

    results = [
        {
            "trial": trial,
            "fold": fold,
            **params,
            "train_rows": sum(block.copies for block in block_stats[:fold]),
            "valid_rows": block_stats[fold].rows,
            "wmape": fold_metrics[trial].get(fold, {}).get("valid_wmape"),
            "cv_wmape": cv_wmapes.get(trial),
            "is_best": trial == best_trial,
            "trees": fold_metrics[trial].get(fold, {}).get("trees"),
        }
        for trial, params in enumerate(trials)
        for fold in range(1, FOLDS + 1)
    ]
    schema = StructType.fromDDL(f"{TREE_TRIALS}, l1 double, l2 double, trees int")
    results_df = spark.createDataFrame(
        pa.Table.from_pylist(results).select(schema.names), schema
    )
    results_df.write.mode("overwrite").parquet(
        f"{out_dir}/reports/demand_trees_tuned/trials"
    )
    best_params = {
        **trials[best_trial],
        "max_trees": round(average_metric(best_trial, "trees")),
    }
    write_text_file(
        spark, f"{out_dir}/models/demand_trees_tuned.json", json.dumps(best_params)
    )

    booster = Booster(
        blocks.withColumn("held_out", F.lit(False)), input_cols, "log_target"
    )
    model = booster.fit(
        replace(all_settings.boosting, **best_params), settings.seed
    ).model
    details = {
        "best_trial": best_trial,
        **best_params,
        "cv_wmape": cv_wmapes[best_trial],
        "cv_wmape_without_trees": average_metric(best_trial, "without_trees"),
        "cv_passed": cv_wmapes[best_trial] <= MAX_WMAPE,
        "ran_out_of_time": timed_out,
        "accuracy_measured_on": "training rows",
    }
    _save_and_report(model, "demand_trees_tuned", blocks, blocks, out_dir, details)
    return results_df.drop("l1", "l2", "trees")


def tune_demand_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Build the feature table from the raw exports, then tune the boosted trees' hyperparameters on it."""
    out_dir = out_dir or new_run_dir(spark, "tune_demand_trees")
    forecast_features(spark, data_dir, out_dir, config_file)
    return search_demand_trees(spark, out_dir, out_dir, config_file)


# Scoring


def score_demand_model(
    spark: SparkSession, features_dir: str, out_dir: str, model_dir: str
) -> DataFrame:
    """Score the full feature table with a saved model, and write ``demand_scores`` and residual diagnostics."""
    model = load_demand_model(spark, model_dir)
    features = spark.read.parquet(f"{features_dir}/forecast_features")

    scores = predict_demand(model, with_model_inputs(features))
    scores = scores.withColumn("residual", F.col("target_next7") - F.col("prediction"))
    scores.write.mode("overwrite").parquet(f"{out_dir}/demand_scores")
    scores = spark.read.schema(scores.schema).parquet(f"{out_dir}/demand_scores")
    count_overflows(scores)

    pairs = scores.withColumnsRenamed(AS_FORECAST_PAIRS)
    _run_diagnostics(pairs, RESIDUAL_DIAGNOSTICS, f"{out_dir}/reports/demand_scores")
    return scores


def score_saved_demand_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Retrain the Tweedie model on fresh features, save it, and score every feature row with the saved model.

    Uses the tuned hyperparameters in the output directory, if present.
    """
    settings = load_settings(config_file).demand
    out_dir = out_dir or new_run_dir(spark, "score_saved_demand_model")
    if features_dir is None:
        forecast_features(spark, data_dir, out_dir, config_file)
    features = spark.read.parquet(f"{features_dir or out_dir}/forecast_features")

    samples = _prepare_weighted_samples(features, settings)
    if samples.where(F.col("target_next7") > 0).isEmpty():
        return spark.createDataFrame([], f"{SCORES}, residual double")
    tuned_params = read_text_file(spark, f"{out_dir}/models/demand_tuned.json")
    model = fit_tweedie(
        samples,
        json.loads(tuned_params) if tuned_params else UNTUNED_PARAMS,
        settings.max_iterations,
    )
    model.write().overwrite().save(f"{out_dir}/models/demand_current")

    return score_demand_model(
        spark, features_dir or out_dir, out_dir, f"{out_dir}/models/demand_current"
    )


def compare_demand_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Evaluate the Poisson, Tweedie and boosted tree models and two naive baselines on the same holdout week.

    The tuned model's own report uses in-sample metrics, so it is not comparable with the Poisson baseline's report.
    Here the Tweedie model is refitted without the last week, using previously tuned hyperparameters if available.
    """
    settings = load_settings(config_file).demand
    out_dir = out_dir or new_run_dir(spark, "compare_demand_models")
    if features_dir is None:
        forecast_features(spark, data_dir, out_dir, config_file)
    features = spark.read.parquet(f"{features_dir or out_dir}/forecast_features")

    train, validation = _prepare_train_validation(features, settings)
    if train.where(F.col("target_next7") > 0).isEmpty():
        return spark.createDataFrame(
            [], "model string, samples bigint, mae double, wmape double, passed boolean"
        )

    tuned_params = read_text_file(spark, f"{out_dir}/models/demand_tuned.json")
    tweedie = fit_tweedie(
        train,
        json.loads(tuned_params) if tuned_params else UNTUNED_PARAMS,
        settings.max_iterations,
    )
    poisson = fit_poisson(train, settings)[0]
    trees = fit_trees(train, validation, load_settings(config_file)).model
    naive_baselines = validation.withColumns(
        {
            "training_mean": train.agg(F.avg("target_next7")).scalar(),
            "recent_daily_mean": F.col("sales_sum_7d") / 7,
        }
    ).unpivot(
        ["itemid", "date", "target_next7"],
        ["training_mean", "recent_daily_mean"],
        "model",
        "prediction",
    )

    abs_error = F.abs(F.col("target_next7") - F.col("prediction"))
    return (
        naive_baselines.unionByName(
            predict_demand(poisson, validation).withColumn("model", F.lit("poisson"))
        )
        .unionByName(
            predict_demand(tweedie, validation).withColumn("model", F.lit("tweedie"))
        )
        .unionByName(
            predict_demand(trees, validation).withColumn("model", F.lit("trees"))
        )
        .groupBy("model")
        .agg(
            F.count("*").alias("samples"),
            F.avg(abs_error).alias("mae"),
            (F.sum(abs_error) / F.sum("target_next7")).alias("wmape"),
        )
        .withColumn("passed", F.col("wmape") <= MAX_WMAPE)
    )
