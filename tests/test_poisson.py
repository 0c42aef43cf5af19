"""Check that Poisson regression fitted on stored matrices matches MLlib's row-based fit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression

from tillwise.operators import demand
from tillwise.settings import DemandSettings


@pytest.mark.parametrize("iterations", [2, 25])
def test_saved_model_coefficients_match_mllib(
    spark, spark_conf, tmp_path, monkeypatch, iterations
):
    spark_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.random((400, 3)) + 0.1, columns=["input_a", "input_b", "weight"]
    )
    pdf = pdf.assign(
        target_next7=rng.poisson(np.exp(2 * pdf.input_a - 2)),
        **dict.fromkeys(demand.BENDS, 0.0),
    )
    samples_df = spark.createDataFrame(pdf).coalesce(2)
    glr = GeneralizedLinearRegression(
        family="poisson", labelCol="target_next7", weightCol="weight", regParam=0.01
    )
    glr.setParams(maxIter=iterations, tol=demand.TOLERANCE)
    expected = glr.fit(
        demand._build_nonconstant_assembler(samples_df).transform(samples_df)
    )
    monkeypatch.setattr(GeneralizedLinearRegression, "fit", None)

    model, converged = demand.fit_poisson(
        samples_df, DemandSettings(max_iterations=iterations)
    )

    model.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model").stages[-1]
    assert [*loaded.coefficients, loaded.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], 1e-9
    )
    assert (loaded.getFamily(), loaded.getLabelCol(), converged) == (
        "poisson",
        "target_next7",
        iterations == 25,
    )
