"""Tests for journeys bucketed by visitor: shuffle-free reads, splitting of skewed visitors and bucket pruning."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, millis, run_sql, write_inputs
from tillwise.operators import duckdb_sql, journeys

CRAWLER_ID = 4


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Store synthetic journeys where a crawler has a third of the events, with timestamp ties that span journey legs."""
    events = [
        (millis(ms=row // 70), CRAWLER_ID, "view", row % 35, row % 70 // 35 or None)
        for row in range(1000)
    ]
    events += [
        (millis(0, row % 7), row % 300, "transaction", row, row) for row in range(2000)
    ]
    data_dir = write_inputs(
        tmp_path_factory.mktemp("crawled"), raw_events=events + events[::9]
    )
    store_dir = str(tmp_path_factory.mktemp("store"))
    journeys.visitor_journeys(spark, data_dir, store_dir, events_per_leg=50)
    return data_dir, store_dir


def test_reads_full_journeys_without_shuffle_and_splits_skewed_visitor(
    spark, spark_conf, shop, capsys
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir, store_dir = shop

    df = journeys.read_journeys(spark, store_dir)

    assert_same_rows(df.toArrow(), run_sql(duckdb_sql.VISITOR_JOURNEYS, data_dir))
    df.explain()
    plan = capsys.readouterr().out
    assert (
        "Window" in plan
        and "SortMergeJoin" in plan
        and not re.search(r"\bExchange", plan)
    )
    partition_counts = (
        df.filter(F.col("visitorid") == CRAWLER_ID)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] <= 300


@pytest.mark.parametrize(
    ("visitor", "buckets"), [(5, 1), (CRAWLER_ID, None), (-1, None)]
)
def test_looks_up_single_visitor_in_new_spark_session(
    spark, shop, capsys, visitor, buckets
):
    data_dir, store_dir = shop
    # A session without a metastore starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="journey_*"):
        spark.sql(f"DROP TABLE {table.name}")

    df = journeys.read_journeys(spark.newSession(), store_dir, visitor)

    expected = run_sql(
        f"FROM ({duckdb_sql.VISITOR_JOURNEYS}) WHERE visitorid = {visitor}", data_dir
    )
    assert_same_rows(df.toArrow(), expected)
    df.explain()
    assert not buckets or set(
        re.findall(r"SelectedBucketsCount: (\d+)", capsys.readouterr().out)
    ) == {str(buckets)}


def test_rerun_overwrites_both_tables(spark, small_dir, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete stored journeys"):
        journeys.read_journeys(spark, str(tmp_path))
    journeys.visitor_journeys(spark, small_dir, str(tmp_path)).count()

    df = journeys.visitor_journeys(spark, odd_dir, str(tmp_path), events_per_leg=3)

    assert_same_rows(df.toArrow(), run_sql(duckdb_sql.VISITOR_JOURNEYS, odd_dir))
