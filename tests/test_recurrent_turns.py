"""Each RNN training iteration should run only the work that depends on the previous iteration."""

import numpy as np
import pyarrow as pa
from tillwise.sources import storage


def test_read_by_key_returns_latest_rows_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MIN_VERSIONS_PER_SNAPSHOT", 2)
    table = storage.VersionedUpsertTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], rebalance=False
    )
    for version in range(4):
        updates_df = spark.range(version, version + 3, numPartitions=1).selectExpr(
            "id", f"{version} AS value"
        )
        table.upsert(
            updates_df,
            removed_rows=spark.range(1, 2, numPartitions=1) if version == 3 else None,
        )

    assert (tmp_path / "snapshot=2").exists()
    assert dict(table.read_by_key().collect()) == {0: 0, 2: 2, 3: 3, 4: 3, 5: 3}
