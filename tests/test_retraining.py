import pytest
from tillwise.plans import retraining


def test_weekly_retrain_returns_empty_without_deliveries(spark, empty_dir):
    assert retraining.weekly_retrain(spark, empty_dir).isEmpty()
