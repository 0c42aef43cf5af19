import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.odd_rows import INVALID_EVENTS
from tests.support import assert_same_rows, millis, run_sql, write_inputs
from tillwise.operators import demand, duckdb_sql
from tillwise.operators.features import forecast_features

JOBS = [
    demand.train_demand_baseline,
    demand.train_demand_trees,
    demand.demand_feature_importance,
    demand.tune_demand_model,
    demand.score_saved_demand_model,
    demand.compare_demand_models,
    demand.tune_demand_trees,
]


@pytest.fixture(scope="module")
def features_dir(spark, medium_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    forecast_features(spark, medium_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def steady_shop(tmp_path_factory):
    """Write synthetic events where item n sells about n units a day, so recent sales predict the target."""
    rng = np.random.default_rng(3)
    rows = [
        (millis(day_offset, ms=unit), item, "transaction", item, None)
        for item in range(1, 21)
        for day_offset in range(60)
        for unit in range(rng.poisson(item))
    ]
    return write_inputs(
        tmp_path_factory.mktemp("steady"), raw_events=rows + rows[::10] + INVALID_EVENTS
    )


def test_baseline_outperforms_training_mean_on_holdout(
    spark, medium_dir, features_dir, tmp_path
):
    split = run_sql(duckdb_sql.DEMAND_HOLDOUT_SPLIT, medium_dir).to_pandas()

    holdout_df = demand.fit_demand_baseline(spark, features_dir, str(tmp_path))

    query = f"SELECT itemid, date, target_next7 FROM ({duckdb_sql.DEMAND_HOLDOUT_SPLIT}) WHERE split = 'validation'"
    assert_same_rows(
        holdout_df.select("itemid", "date", "target_next7").toArrow(),
        run_sql(query, medium_dir),
    )
    pdf = holdout_df.toPandas()
    errors = (pdf.target_next7 - pdf.prediction).abs()
    assert (
        errors.sum()
        < (pdf.target_next7 - split[split.split == "train"].target_next7.mean())
        .abs()
        .sum()
    )
    assert np.allclose(pdf.mae, errors.mean())
    assert np.allclose(pdf.wmape, errors.sum() / pdf.target_next7.sum())
    assert (pdf.passed == (pdf.wmape <= 0.1)).all()

    assert (
        PipelineModel.load(f"{tmp_path}/models/demand_baseline").stages[-1].getFamily()
        == "poisson"
    )
    assert "| wmape |" in (tmp_path / "reports" / "demand_baseline.md").read_text()
    sizes = {
        "feature_importance": 20,
        "error_histogram": 99,
        "residual_qq_points": len(pdf),
        "mape_by_quintile": 5,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/reports/demand_baseline/{name}").count()
        for name in sizes
    } == sizes


def test_baseline_does_not_leak_validation_targets(spark, features_dir, tmp_path):
    original_df = demand.fit_demand_baseline(spark, features_dir, f"{tmp_path}/honest")
    is_holdout = F.col("date") >= original_df.agg(F.min("date")).first()[0]
    inflated_target = F.col("target_next7") * F.when(is_holdout, 50).otherwise(1)
    features_df = spark.read.parquet(f"{features_dir}/forecast_features").withColumn(
        "target_next7", inflated_target
    )
    features_df.write.parquet(f"{tmp_path}/forecast_features")

    perturbed_df = demand.fit_demand_baseline(
        spark, str(tmp_path), f"{tmp_path}/tampered"
    )

    assert_same_rows(
        *[
            df.select("itemid", "date", "prediction").toArrow()
            for df in (original_df, perturbed_df)
        ]
    )


@pytest.mark.parametrize("job", JOBS[:2], ids=lambda job: job.__name__)
def test_model_outperforms_mean_on_steady_demand(spark, steady_shop, job):
    pdf = job(spark, steady_shop).toPandas()

    assert pdf.mae[0] < 0.7 * (pdf.target_next7 - pdf.target_next7.mean()).abs().mean()


def test_comparison_evaluates_all_models_on_holdout(spark, steady_shop):
    split = run_sql(duckdb_sql.DEMAND_HOLDOUT_SPLIT, steady_shop).to_pandas()
    train, validation = (
        split.target_next7[split.split == name] for name in ("train", "validation")
    )

    scores = (
        demand.compare_demand_models(spark, steady_shop).toPandas().set_index("model")
    )

    assert (scores.samples == len(validation)).all()
    assert scores.mae["training_mean"] == pytest.approx(
        (validation - train.mean()).abs().mean()
    )
    assert (
        scores.wmape[["poisson", "tweedie", "trees"]]
        < 0.7 * scores.wmape["training_mean"]
    ).all()
    assert scores.wmape["recent_daily_mean"] < 0.7 * scores.wmape["training_mean"]


def test_feature_importance_ranks_predictive_features_first(spark, steady_shop):
    ranking = demand.demand_feature_importance(spark, steady_shop).toPandas()

    assert list(ranking.feature_rank) == list(range(1, 21))
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.feature[:3].str.startswith("sales_sum").all()


def test_batched_cross_validation_matches_mllib(spark, features_dir):
    features_df = spark.read.parquet(f"{features_dir}/forecast_features").where(
        F.col("target_next7") > 0
    )
    samples_df = demand.with_model_inputs(features_df).withColumns(
        {
            "log_target": F.log1p("target_next7"),
            "weight": F.greatest("sales_sum_7d", F.lit(0.5)),
        }
    )
    blocks_df = demand.assign_time_blocks(samples_df).repartition(3).checkpoint()
    trials = [
        {"variance_power": 1.2, "ridge": 0.3},
        {"variance_power": 1.8, "ridge": 0.002},
    ]

    errors, converged = demand.cross_validate_tweedie(
        blocks_df, trials, max_iterations=25
    )

    assert converged.all()
    assert not demand.cross_validate_tweedie(blocks_df, trials, max_iterations=1)[
        1
    ].any()
    for fold, trial in [(1, 0), (4, 1)]:
        train_df = blocks_df.where(F.col("block") < fold).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        model = demand.fit_tweedie(train_df, trials[trial], max_iterations=25)
        pdf = demand.predict_demand(
            model, blocks_df.where(F.col("block") == fold)
        ).toPandas()
        assert errors[fold - 1, trial] == pytest.approx(
            (pdf.target_next7 - pdf.prediction).abs().sum(), rel=1e-3
        )


def test_tuning_reports_all_folds_and_persists_best_params(spark, odd_dir, tmp_path):
    config_file = tmp_path / "config.toml"
    config_file.write_text("[demand]\ntrials = 4\n")

    study_df = demand.tune_demand_model(spark, odd_dir, str(tmp_path), str(config_file))

    fold_sizes_sql = f"""
        SELECT fold, count(*) FILTER (role = 'train') AS train_rows, count(*) FILTER (role <> 'train') AS valid_rows
        FROM ({duckdb_sql.DEMAND_TIME_FOLDS}) GROUP BY fold
    """
    folds_df = study_df.select("fold", "train_rows", "valid_rows").distinct()
    assert_same_rows(folds_df.toArrow(), run_sql(fold_sizes_sql, odd_dir))
    pdf = study_df.toPandas()
    assert (len(pdf), pdf.params.nunique()) == (20, 4)
    assert pdf.variance_power.between(1.1, 1.9).all()
    assert np.allclose(pdf.cv_wmape, pdf.groupby("trial").wmape.transform("mean"))
    assert (pdf.is_best == (pdf.cv_wmape == pdf.cv_wmape.min())).all()
    assert (
        f"| cv_passed | {pdf.cv_wmape.min() <= 0.1} |"
        in (tmp_path / "reports" / "demand_tuned.md").read_text()
    )

    demand.score_saved_demand_model(
        spark, f"{tmp_path}/no_exports", str(tmp_path), features_dir=str(tmp_path)
    )
    best_params = json.loads(pdf[pdf.is_best].params.iloc[0])
    for name in ("demand_tuned", "demand_current"):
        regression = PipelineModel.load(f"{tmp_path}/models/{name}").stages[-1]
        assert {
            "variance_power": regression.getVariancePower(),
            "ridge": regression.getRegParam(),
        } == best_params


def test_tree_search_prunes_trials_and_saves_best_model(
    spark, medium_dir, features_dir, tmp_path
):
    (tmp_path / "config.toml").write_text(
        "[demand]\ntrials = 2\n[boosting]\nmax_trees = 2\nwhole_items = false\n"
    )
    folds = run_sql(duckdb_sql.DEMAND_TIME_FOLDS, medium_dir).to_pandas()
    train, validation = (
        folds[folds.role == role].groupby("fold").target_next7
        for role in ("train", "validation")
    )

    study = demand.search_demand_trees(
        spark, features_dir, str(tmp_path), f"{tmp_path}/config.toml"
    ).toPandas()

    best_trial = study[study.is_best]
    pruned_trial = study[~study.is_best]
    assert list(best_trial.fold) == list(pruned_trial.fold) == [1, 2, 3, 4, 5]
    assert (list(best_trial.train_rows), list(best_trial.valid_rows)) == (
        list(train.size()),
        list(validation.size()),
    )
    assert best_trial.wmape.iloc[0] < pruned_trial.wmape.iloc[0]
    assert (
        pruned_trial.wmape.iloc[1:].isna().all() and pruned_trial.cv_wmape.isna().all()
    )
    assert np.allclose(best_trial.cv_wmape, best_trial.wmape.mean())
    baseline_wmapes = [
        (actual - train.mean()[fold]).abs().sum() / actual.sum()
        for fold, actual in validation
    ]
    assert best_trial.wmape.mean() < np.mean(baseline_wmapes)

    best_params = json.loads(
        (tmp_path / "models" / "demand_trees_tuned.json").read_text()
    )
    saved_trial = (
        spark.read.parquet(f"{tmp_path}/reports/demand_trees_tuned/trials")
        .where("is_best")
        .first()
        .asDict()
    )
    assert best_params.items() <= {**saved_trial, "max_trees": 2}.items()
    assert (
        "| cv_wmape_without_trees | 0."
        in (tmp_path / "reports" / "demand_trees_tuned.md").read_text()
    )
    model = PipelineModel.load(f"{tmp_path}/models/demand_trees_tuned")
    (ensemble,) = model.stages[1:-1]
    tree_params = (
        ensemble.getNumTrees,
        2 ** ensemble.getMaxDepth(),
        ensemble.getMinInstancesPerNode(),
    )
    assert tree_params == (2, best_params["max_leaves"], best_params["min_leaf_rows"])
    samples_df = spark.read.parquet(f"{features_dir}/forecast_features").where(
        F.col("target_next7") > 0
    )
    report_df = spark.read.parquet(f"{tmp_path}/reports/demand_trees_tuned/predictions")
    assert_same_rows(
        demand.predict_demand(model, demand.with_model_inputs(samples_df)).toArrow(),
        report_df.toArrow(),
    )
    assert (
        spark.read.parquet(
            f"{tmp_path}/reports/demand_trees_tuned/feature_importance"
        ).count()
        == 20
    )


def test_boosting_curve_best_iteration_matches_saved_model(
    spark, features_dir, tmp_path
):
    curve = demand.demand_boosting_curve(
        spark, "", str(tmp_path), features_dir=features_dir
    ).toPandas()

    (best_iteration,) = curve[curve.is_best].itertuples()
    assert (
        best_iteration.valid_loss
        == curve.valid_loss.min()
        < curve.valid_loss[curve.trees == 0].item()
    )
    pdf = spark.read.parquet(f"{tmp_path}/reports/demand_trees/predictions").toPandas()
    total_abs_error = (pdf.target_next7 - pdf.prediction).abs().sum()
    assert best_iteration.valid_wmape == pytest.approx(
        total_abs_error / pdf.target_next7.sum()
    )


def test_scoring_reuses_precomputed_features(spark, features_dir, tmp_path):
    scores = demand.score_saved_demand_model(
        spark, f"{tmp_path}/no_exports", str(tmp_path), features_dir=features_dir
    )

    assert (
        scores.count()
        == spark.read.parquet(f"{features_dir}/forecast_features").count()
    )


def test_predictions_are_unchanged_after_save_and_load(spark, features_dir, tmp_path):
    features_df = demand.with_model_inputs(
        spark.read.parquet(f"{features_dir}/forecast_features")
    )
    samples_df = features_df.where(F.col("target_next7") > 0).withColumns(
        {"log_target": F.log1p("target_next7"), "weight": F.lit(1.0)}
    )
    model = demand.fit_tweedie(samples_df, demand.UNTUNED_PARAMS, max_iterations=25)
    model.save(f"{tmp_path}/model")

    scores = demand.score_demand_model(
        spark, features_dir, str(tmp_path), f"{tmp_path}/model"
    )

    assert_same_rows(
        scores.drop("residual").toArrow(),
        demand.predict_demand(model, features_df).toArrow(),
    )
    pdf = scores.toPandas()
    nonzero = pdf[pdf.target_next7 > 0]
    assert np.allclose(pdf.residual, pdf.target_next7 - pdf.prediction)
    assert (
        nonzero.residual.abs().sum()
        < (nonzero.target_next7 - nonzero.target_next7.mean()).abs().sum()
    )
    report_names = sorted(
        path.name for path in (tmp_path / "reports" / "demand_scores").iterdir()
    )
    assert report_names == [
        "mape_by_quintile",
        "quantile_confusion",
        "residual_qq_points",
    ]


def test_missing_model_raises_file_not_found(spark, features_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved demand model"):
        demand.score_demand_model(
            spark, features_dir, str(tmp_path), f"{tmp_path}/nothing"
        )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_returns_empty_result_without_positive_targets(spark, tmp_path, job):
    data_dir = write_inputs(
        tmp_path,
        raw_events=[
            (millis(day_offset), 1, "view", 1, None) for day_offset in range(20)
        ],
    )

    assert job(spark, data_dir).count() == 0


@pytest.mark.parametrize(
    ("job", "rows"),
    list(zip(JOBS, [1, 1, 20, 0, 4, 5, 0])),
    ids=[job.__name__ for job in JOBS],
)
def test_handles_single_training_sample(spark, tmp_path, job, rows):
    events = [
        (millis(day_offset), 1, "transaction", 1, None) for day_offset in (0, 7, 20, 27)
    ]
    # Synthetic price that overflows a double.
    properties = [(millis(0), 1, "price", "9" * 400)]

    result = job(
        spark, write_inputs(tmp_path, raw_events=events, raw_properties=properties)
    ).toPandas()

    assert len(result) == rows
    assert np.isfinite(result.select_dtypes("float")).all(axis=None)


def test_assembler_keeps_feature_that_varies_only_in_later_rows(spark, monkeypatch):
    monkeypatch.setattr(demand, "FIRST_ROWS", 10)
    inputs = {
        "input_early": F.col("id") % 2,
        "input_late": (F.col("id") == 99).cast("int"),
        "input_never": F.lit(1),
    }
    samples_df = spark.range(0, 100, numPartitions=1).withColumns(
        inputs | dict.fromkeys(demand.BENDS, F.lit(0.0))
    )

    assert demand._build_nonconstant_assembler(samples_df).getInputCols() == [
        "input_early",
        "input_late",
    ]


def test_read_all_features_sets_huge_method_limit_in_separate_session(spark, tmp_path):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_limit = spark.conf.get(conf_key)
    spark.range(3).write.parquet(f"{tmp_path}/forecast_features")

    df = demand.read_all_features(spark, str(tmp_path))

    assert (
        df.count(),
        df.sparkSession.conf.get(conf_key),
        spark.conf.get(conf_key),
    ) == (3, "8000", original_limit)
