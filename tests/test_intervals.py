import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from tests.support import assert_same_rows
from tillwise.operators import demand, intervals


def test_intervals_reach_nominal_coverage_for_low_and_high_demand(spark):
    # Synthetic sales that are overdispersed relative to a Poisson distribution.
    rng = np.random.default_rng(2)
    forecast = np.exp(rng.uniform(-5, 6, 40_000))
    pdf = pd.DataFrame(
        {
            "forecast": forecast,
            "actual": rng.poisson(forecast * rng.gamma(10, 0.1, 40_000)),
        }
    )

    size_classes = intervals.learn_intervals(
        spark.createDataFrame(pdf[:30_000]), level=0.8
    )
    pdf = intervals.add_prediction_intervals(
        spark.createDataFrame(pdf[30_000:]), size_classes
    ).toPandas()

    covered = pdf.actual.between(pdf.lower, pdf.upper)
    assert covered[pdf.forecast > 30].mean() == pytest.approx(0.8, abs=0.03)
    assert covered.groupby(np.log(pdf.forecast) // 2).mean().min() > 0.76
    assert ((pdf.lower >= 0) & pdf.forecast.between(pdf.lower, pdf.upper)).all()


def test_intervals_outperform_fixed_interval_and_are_reused_without_refitting(
    spark, medium_dir, tmp_path, monkeypatch
):
    out_dir = str(tmp_path)
    first_run = intervals.demand_prediction_intervals(
        spark, medium_dir, out_dir
    ).toArrow()
    monkeypatch.delattr(intervals, "learn_intervals")
    rerun = intervals.forecast_intervals(
        spark, out_dir, out_dir, f"{out_dir}/models/demand_forecaster"
    ).toArrow()

    assert_same_rows(rerun, first_run)
    forecasts_df = spark.read.parquet(f"{out_dir}/demand_forecasts").drop("categoryid")
    assert_same_rows(first_run.select(forecasts_df.columns), forecasts_df.toArrow())
    pdf = first_run.to_pandas()
    val = pdf[pdf.period == "validation"]
    assert (pdf.covered.isna() == (pdf.period == "future")).all()
    assert (
        np.allclose(pdf.coverage, val.actual.between(val.lower, val.upper).mean())
        and pdf.coverage[0] >= 0.93
    )

    def winkler_score(lower, upper):
        return (
            upper - lower + 40 * (val.actual - val.actual.clip(lower, upper)).abs()
        ).sum()

    targets = (
        spark.read.parquet(f"{out_dir}/forecast_features")
        .select("target_next7")
        .toPandas()
    )
    assert winkler_score(val.lower, val.upper) < 0.8 * winkler_score(
        *np.percentile(targets, [2.5, 97.5])
    )


def test_returns_no_intervals_for_empty_input(spark, empty_dir):
    assert intervals.demand_prediction_intervals(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("first_cells", [[], [3], [9, 4, 3, -7, -20]])
def test_size_class_lookup_evaluates_log2_once(spark, first_cells):
    forecasts_df = spark.createDataFrame(
        pd.DataFrame({"forecast": [0.0, 1e12, *2 ** np.arange(-12, 6, 0.3)]})
    )

    df = forecasts_df.select(
        intervals._forecast_bin(), intervals._size_class(first_cells)
    )

    assert df.columns[1].count("LOG2") == 1
    assert all(
        size_class == sum(bin_id < edge for edge in first_cells[:-1])
        for bin_id, size_class in df.collect()
    )


def test_poisson_scoring_avoids_vector_udfs(spark, capsys):
    df = spark.range(40).selectExpr(
        "id AS itemid", "1 AS date", "id % 5 AS target_next7", "-(id % 10) AS x", "id"
    )
    regression = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="target_next7"
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["x", "id"], outputCol="features"),
            regression,
        ]
    ).fit(df)

    scores = demand.predict_demand(model, df)

    scores.explain()
    assert "UDF" not in capsys.readouterr().out
    assert_same_rows(
        scores.toArrow(), model.transform(df).select(scores.columns).toArrow()
    )
