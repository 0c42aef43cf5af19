"""Reading an upsert table with a lookup matches a left join after the read, and shuffles stored rows only once."""

import re

from tillwise.sources.storage import VersionedUpsertTable

SCHEMA = "item bigint, day int, sold int"


def test_lookup_join_reuses_anti_join_shuffle(spark, spark_conf, tmp_path, capsys):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = VersionedUpsertTable(spark, str(tmp_path), SCHEMA, ["item", "day"])
    table.upsert(
        spark.createDataFrame(
            [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 4), (2, None, 5)], SCHEMA
        )
    )
    updates_df = spark.createDataFrame([(1, 2, 9), (3, 1, 7), (2, None, 6)], SCHEMA)
    table.upsert(updates_df, removed_rows=spark.createDataFrame([(1, 3, 3)], SCHEMA))
    prices_df = spark.createDataFrame(
        [(1, 10), (3, 30), (4, 40)], "item bigint, price int"
    )

    for version in range(3):
        actual = table.read(version, lookup=prices_df)
        expected = table.read(version).join(prices_df, "item", "left")
        assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)

    table.read(lookup=prices_df).explain()
    plan_between_joins = re.search(
        r"LeftOuter(.*?)LeftAnti", capsys.readouterr().out, re.DOTALL
    )[1]
    assert "Exchange" not in plan_between_joins
