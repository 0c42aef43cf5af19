"""Tests that a full refresh does not reshuffle data already partitioned by an earlier step."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import millis, write_inputs
from tillwise.plans import refresh
from tillwise.sources import cleaning


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


@pytest.mark.parametrize("by_date", [False, True])
def test_clean_events_sorts_and_deduplicates_in_one_shuffle(
    spark, tmp_path, written_plans, by_date
):
    data_dir = write_inputs(
        tmp_path / "in",
        raw_events=[(millis(i % 3), 1, "view", 5, None) for i in range(9)],
    )

    events_df = cleaning.clean_events(spark, data_dir, str(tmp_path), by_date=by_date)

    assert events_df.count() == 3 and written_plans[-1].count("Exchange") == 1
