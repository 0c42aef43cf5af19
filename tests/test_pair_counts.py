"""Pairs are aggregated and truncated within each item's partition; hot items fall back to a ``groupBy``."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, millis, run_sql, write_inputs
from tillwise.functions import item_groups
from tillwise.operators import duckdb_sql, related_items, sequences


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write synthetic events with Zipf-distributed item popularity, where every fifth item has no category."""
    rng = np.random.default_rng(9)
    events = [
        (millis(ms=step), visitor, "view", int(item), None)
        for visitor in range(150)
        for step, item in enumerate(rng.zipf(1.3, rng.choice([1, 3, 8, 60])) % 200)
    ]
    properties = [
        (millis(), item, "categoryid", str(item % 2)) for item in range(200) if item % 5
    ]
    return write_inputs(
        tmp_path_factory.mktemp("shop"), raw_events=events, raw_properties=properties
    )


@pytest.mark.parametrize(
    "job", ["cooccurrence_matrix", "cooccurrence_recs", "diversified_recs"]
)
def test_weights_are_exact_for_hot_items_and_across_arrow_batches(
    spark, spark_conf, monkeypatch, shop_dir, job
):
    monkeypatch.setattr(item_groups, "ROWS_PER_ITEM", 30)
    spark_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    actual = getattr(related_items, job)(spark, shop_dir).toArrow()

    assert_same_rows(actual, run_sql(getattr(duckdb_sql, job.upper()), shop_dir))


def test_pairs_are_truncated_to_top_k_within_each_task(spark):
    sequences_df = spark.createDataFrame(pa.table({"item_seq": [list(range(50))]}))

    assert related_items.compute_cooccurrence_weights(sequences_df).count() == 50 * 50
    assert related_items.compute_cooccurrence_weights(sequences_df, 5).count() == 50 * 6


def test_varint_encoding_round_trips_full_int64_range(spark):
    id_lists = [
        [0, 127, 128, 2**14],
        [],
        None,
        [-1, -(2**63), 2**63 - 1, 2**56, 2**56 - 1],
        [5],
    ]
    df = spark.createDataFrame(pa.table({"item_seq": id_lists}))

    encoded = df.select(item_groups.encode_varint_ids("item_seq")).toArrow()[0]

    ids, row_idx = item_groups.decode_varint_ids(encoded)
    assert list(zip(row_idx.tolist(), ids.tolist())) == [
        (i, x) for i, seq in enumerate(id_lists) for x in seq or []
    ]
    assert len(encoded[0].as_py()) == 1 + 1 + 2 + 3


def test_sequences_deduplicate_events_without_extra_shuffle(spark, capsys):
    rows = [(step, 1, "view", step, None) for step in range(6)] * 4
    rows += [(5, 1, "transaction", 5, 7), (5, 1, "transaction", 5, 8)]
    events = spark.createDataFrame(
        rows,
        "timestamp long, visitorid long, event string, itemid long, transactionid int",
    )

    sequences_df = sequences.visitor_sequences(
        sequences.get_recent_distinct_events(events, 5), 5
    )

    sequences_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Partial" in plan.partition("Exchange")[2]
    assert sequences_df.collect() == [(1, [3, 4, 5, 5, 5])]


def test_partition_count_scales_with_input_to_bound_sort_size(spark, monkeypatch):
    monkeypatch.setattr(item_groups, "ROWS_PER_SORT", 100)

    def count_rows(batch):
        return pa.table({"size": [len(batch)]})

    df = spark.range(2000).toDF("itemid")
    sizes = item_groups.reduce_by_item(
        df, count_rows, "size bigint", lambda hot_df: hot_df.toDF("size")
    ).toPandas()

    assert sizes["size"].sum() == 2000 and sizes["size"].max() < 150
