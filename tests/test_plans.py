"""Check that physical plans contain the optimizations the jobs rely on to handle skewed keys."""

import re

import pytest

from tests.support import day, millis, write_inputs
from tillwise.operators import (
    catalog,
    features,
    related_items,
    sales,
    sequences,
    sessions,
)
from tillwise.settings import FeatureSettings

NUM_ROWS = 45_000


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write one day of skewed data where one visitor, one item and one category each have at least a third of rows."""
    events = [
        (
            millis(ms=row),
            0 if row % 3 == 0 else row // 3,
            "transaction",
            0 if row % 3 == 2 else row,
            None,
        )
        for row in range(NUM_ROWS)
    ]
    category_ids = [0 if item % 5 < 2 else item for item in range(NUM_ROWS)]
    return write_inputs(
        tmp_path_factory.mktemp("lopsided"),
        raw_events=events,
        raw_properties=[
            (millis(), item, "categoryid", str(category_ids[item]))
            for item in range(NUM_ROWS)
        ],
        daily_ledger=[
            (item, day(0), category_ids[item], 1.0, 1.0) for item in range(NUM_ROWS)
        ],
        product_mapping=[
            (category_ids[item], "name", item, "name") for item in range(NUM_ROWS)
        ],
    )


def get_executed_plan(df, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        sequences.next_item_prefix_pairs,
        sessions.session_sequences,
        related_items.cooccurrence_recs,
        related_items.diversified_recs,
        related_items.transition_recs,
        sales.top_products_by_category,
    ],
    ids=lambda job: job.__name__,
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out

    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == plan.count("Window [row_number()")
        > 0
    )


def test_asof_join_avoids_cross_join_and_pushes_down_property_filter(
    spark, spark_conf, small_dir, capsys
):
    spark_conf({"spark.sql.maxMetadataStringLength": "1000"})

    plan = get_executed_plan(catalog.events_asof_attributes(spark, small_dir), capsys)

    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Exchange SinglePartition", plan
    )
    assert "In(property, [categoryid,price])" in plan


def test_window_group_limit_is_applied_when_max_length_exceeds_threshold(
    spark, spark_conf, small_dir, capsys
):
    spark_conf({"spark.sql.optimizer.windowGroupLimitThreshold": "1000"})

    sessions.session_sequences(spark, small_dir, max_length=5000).explain()

    assert re.search(r"WindowGroupLimit .* 5000, Partial", capsys.readouterr().out)


def test_rolling_sums_avoid_sliding_window_frames(spark, capsys):
    counts = spark.createDataFrame(
        [(1, day(n), n, 0, 1) for n in range(5)],
        ["itemid", "date", *features.COUNT_COLUMNS],
    )

    history_df = features.add_item_history(counts, FeatureSettings())

    assert [row.views_sum_3d for row in sorted(history_df.collect())] == [0, 1, 3, 6, 9]
    assert not re.search(
        r"RowFrame, -\d+, currentrow", get_executed_plan(history_df, capsys)
    )
