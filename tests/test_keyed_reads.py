"""Tests for reading a subset of keys from an upsert table without shuffling the remaining rows."""

from tillwise.sources import storage
from tillwise.sources.storage import VersionedUpsertTable


def test_scan_is_prefiltered_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    table = VersionedUpsertTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"]
    )
    table.upsert(spark.range(100).selectExpr("id", "id AS value"))
    table.upsert(
        spark.range(2).selectExpr("id", "id + 500 AS value"),
        removed_rows=spark.range(2, 3),
    )
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 2)

    df = table.read(keys=spark.range(1, 5))

    assert "filter_block" in df._jdf.queryExecution().optimizedPlan().toString()
    assert dict(df.collect()) == {1: 501, 3: 3, 4: 4}
    assert sorted(row.id for row in table.changed_keys(2).collect()) == [0, 1, 2]


def test_unchanged_rows_are_copied_without_shuffle(
    spark, spark_conf, tmp_path, monkeypatch, capsys
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # A single-block Bloom filter gives many false positives; those unchanged rows must not be dropped.
    monkeypatch.setattr(storage, "FILTER_BLOCKS", 1)
    table = VersionedUpsertTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"]
    )
    table.upsert(spark.range(300).selectExpr("id", "id AS value"))
    table.upsert(
        spark.range(210, 310).selectExpr("id", "-id AS value"),
        removed_rows=spark.range(5),
    )

    df = table.read_in_place(2)

    df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("FileScan")[0]
    assert sorted(df.collect()) == [
        (key, key if key < 210 else -key) for key in range(5, 310)
    ]
