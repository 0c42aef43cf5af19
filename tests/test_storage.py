from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import day
from tillwise.sources import storage
from tillwise.sources.storage import (
    MIN_VERSIONS_PER_SNAPSHOT,
    VersionedUpsertTable,
    append_missing_rows,
    checkpoint_with_size_hint,
    ensure_checkpoint_dir,
    find_missing_rows,
    new_run_dir,
    new_scratch_dir,
    read_matching_partitions,
    prefilter_by_keys,
)

SCHEMA = "id bigint, value bigint"


def test_run_dirs_are_unique_and_separate_from_checkpoints(spark):
    first_dir = new_run_dir(spark, "job")
    second_dir = new_run_dir(spark, "job")

    assert first_dir.startswith(spark.conf.get("spark.sql.warehouse.dir"))
    assert first_dir != second_dir
    assert new_scratch_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    ("rows", "operator"),
    [(0, "LocalTableScan"), (5, "BroadcastHashJoin"), (6, "SortMergeJoin")],
)
def test_checkpoint_is_broadcast_only_within_row_limit(
    spark, spark_conf, monkeypatch, capsys, rows, operator
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 5)
    ensure_checkpoint_dir(spark)

    spark.range(10).join(
        checkpoint_with_size_hint(spark.range(rows), for_join=True), "id"
    ).explain()

    assert operator in capsys.readouterr().out


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master, monkeypatch, tmp_path):
    monkeypatch.setenv("TILLWISE_LOCAL_DIR", str(tmp_path))
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(fake_spark)


def test_upserts_and_deletes_match_dict_semantics_across_snapshot(spark, tmp_path):
    table = VersionedUpsertTable(spark, str(tmp_path), SCHEMA, ["id"], F.col("id") % 3)
    expected = {}
    snapshot_version = MIN_VERSIONS_PER_SNAPSHOT
    for version in range(snapshot_version + 2):
        first_id = version * 3 % 10
        upserts_df = spark.range(first_id, first_id + 2, numPartitions=1)
        deletes_df = spark.range(first_id + 2, first_id + 3, numPartitions=1)

        table.upsert(
            upserts_df.withColumn("value", upserts_df.id * 0 + version),
            removed_rows=deletes_df,
        )

        expected |= {first_id: version, first_id + 1: version}
        expected.pop(first_id + 2, None)
        if version in (0, 1, snapshot_version, snapshot_version + 1):
            assert sorted(map(tuple, table.read().collect())) == sorted(
                expected.items()
            )
    scanned_dirs = {file.split("/")[-3] for file in table.read().inputFiles()}
    assert scanned_dirs == {
        f"snapshot={snapshot_version}",
        f"version={snapshot_version + 1}",
    }

    keys_df = spark.range(1, 2)
    assert table.read(parts=table.parts_of(keys_df), keys=keys_df).collect() == [
        (1, expected[1])
    ]
    assert {
        row.id % 3 for row in table.read(parts=table.parts_of(keys_df)).collect()
    } == {1}


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedUpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(spark.createDataFrame([(1, 10)], SCHEMA))
    table.upsert(spark.createDataFrame([(1, 11), (2, 20)], SCHEMA))
    (tmp_path / "version=1" / "_SUCCESS").unlink()

    assert table.read().collect() == [(1, 10)]
    table.upsert(spark.createDataFrame([(3, 30)], SCHEMA))
    assert sorted(table.read().collect()) == [(1, 10), (3, 30)]


def test_only_latest_version_can_be_rewritten(spark, tmp_path):
    table = VersionedUpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
    df = spark.createDataFrame([(1, 10)], SCHEMA)
    for version in (0, 1, 1):
        table.upsert(df, version)

    for version in (0, 3):
        with pytest.raises(ValueError, match="expects version 2"):
            table.upsert(df, version)


def test_append_uses_null_safe_keys_and_prunes_date_partitions(spark, tmp_path):
    schema = "id bigint, tag string, date date"
    append_missing_rows(
        spark.createDataFrame([(1, None, day(1)), (2, "b", day(2))], schema),
        str(tmp_path),
        ["id", "tag"],
    )
    batch_df = spark.createDataFrame([(1, None, day(1)), (1, "a", day(1))], schema)

    append_missing_rows(batch_df, str(tmp_path), ["id", "tag"])

    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert {
        file.split("/")[-2]
        for file in read_matching_partitions(batch_df, str(tmp_path)).inputFiles()
    } == {f"date={day(1)}"}


@pytest.mark.parametrize(
    ("blocks", "most_passing"), [(1_000_000, 0), (200, 0.02), (100, 0.12), (1, 1)]
)
def test_saturated_prefilter_has_false_positives_but_no_false_negatives(
    spark, spark_conf, monkeypatch, blocks, most_passing
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(storage, "FILTER_BLOCKS", blocks)
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", blocks)
    tag = F.when(F.col("id") % 3 > 0, "tagged")
    stored_df, batch_df = (
        spark.range(start, end).withColumn("tag", tag)
        for start, end in ((0, 54_000), (50_000, 55_000))
    )

    filtered_df = prefilter_by_keys(stored_df, batch_df, ["id", "tag"])

    ids = [row.id for row in filtered_df.collect()]
    assert sorted(ids)[-4_000:] == list(range(50_000, 54_000))
    assert len(ids) - 4_000 <= most_passing * 50_000
    assert (
        "Exchange hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(
        row.id
        for row in find_missing_rows(batch_df, stored_df, ["id", "tag"]).collect()
    ) == list(range(54_000, 55_000))
