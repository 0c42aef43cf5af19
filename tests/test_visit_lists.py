"""Tests that session sequences match on the single-shuffle path and the time-bucketed path for skewed visitors."""

import numpy as np
import pytest

from tests.support import assert_same_rows, millis, run_sql, write_inputs
from tillwise.operators import duckdb_sql, sessions


@pytest.mark.parametrize("events_per_visitor", [0, 100, 10_000])
def test_non_skewed_visitors_need_one_shuffle(
    spark, tmp_path, monkeypatch, capsys, events_per_visitor
):
    # Synthetic sessions with duplicates, timestamp ties, gaps at the 30-minute boundary and more events than the cap.
    rng = np.random.default_rng(5)
    gaps_ms = [0] * 30 + [45_000] * 30 + [1_800_000, 1_800_001]
    events = [
        (
            millis(ms=int(offset_ms)),
            visitor,
            "transaction",
            int(rng.integers(3)),
            [None, 1][rng.integers(2)],
        )
        for visitor, num_events in enumerate([1, 2, 40, 90, 400])
        for offset_ms in rng.choice(gaps_ms, num_events).cumsum()
    ]
    data_dir = write_inputs(tmp_path, raw_events=events)
    monkeypatch.setattr(sessions, "EVENTS_PER_VISITOR", events_per_visitor)

    sequences_df = sessions.session_sequences(spark, data_dir)

    sequences_df.explain()
    assert capsys.readouterr().out.partition("FileScan")[0].count("Exchange") == 1
    assert_same_rows(
        sequences_df.toArrow(), run_sql(duckdb_sql.SESSION_SEQUENCES, data_dir)
    )
