"""Aggregate item pairs from visitor sequences without shuffling the pairs.

Most pairs occur only once or twice, so map-side aggregation saves very little. It is far cheaper to shuffle the short
lists that contain each item by item ID, then generate, sum and prune that item's pairs within the partition.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.storage import checkpoint_with_size_hint, ensure_checkpoint_dir

# Pickle the NumPy helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum rows per item that a task holds in memory, regardless of dataset size.
ROWS_PER_ITEM = 100_000
# Approximate maximum rows sorted per task, so that larger datasets use more tasks instead of spilling.
ROWS_PER_SORT = 1_000_000


def reduce_by_item(
    rows: DataFrame,
    reduce_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    shuffle_columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Apply ``reduce_fn`` to Arrow tables that are sorted by ``itemid`` and contain all rows for their items.

    Skewed items (more than ``ROWS_PER_ITEM`` rows) are never collected in a single task. They go to ``aggregate_fn``
    instead, which must produce the same output columns with a groupBy. ``rows`` is scanned up to four times, so it
    should come from a stored table or a checkpoint. Only ``shuffle_columns`` are shuffled for ``reduce_fn``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    skewed_items = (
        rows.groupBy("itemid")
        .count()
        .filter(F.col("count") > ROWS_PER_ITEM)
        .select("itemid")
    )
    skewed_items = checkpoint_with_size_hint(skewed_items, for_join=True)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the last item of each batch, since its rows may continue in the next one.
        buffered = []
        for batch in batches:
            item_ids = batch["itemid"].to_numpy()
            if last_item_start := item_ids.searchsorted(item_ids[-1]):
                yield from reduce_fn(
                    pa.Table.from_batches([*buffered, batch[:last_item_start]])
                ).to_batches()
                buffered = []
            buffered.append(batch[last_item_start:])
        if buffered:
            yield from reduce_fn(pa.Table.from_batches(buffered)).to_batches()

    non_skewed_df = rows.join(skewed_items, "itemid", "left_anti").select(
        *shuffle_columns
    )
    num_partitions = max(
        math.ceil(rows.count() / ROWS_PER_SORT),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    non_skewed_df = non_skewed_df.repartition(
        num_partitions, "itemid"
    ).sortWithinPartitions("itemid")
    return non_skewed_df.mapInArrow(reduce_partition, schema).unionByName(
        aggregate_fn(rows.join(skewed_items, "itemid", "left_semi"))
    )


def flatten_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the source row index of each. Null lists are treated as empty."""
    lists = lists.combine_chunks()
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def encode_varint_ids(column_name: str) -> Column:
    """Encode an array column of IDs as varints with seven bits per byte, so that smaller IDs take fewer bytes.

    The high bit of each byte is the continuation bit, set when the ID continues in the next byte.
    """

    @F.arrow_udf("binary")
    def encode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("uint64")
        byte_lengths = 1 + np.searchsorted(
            128 ** np.arange(1, 10, dtype="uint64"), ids, "right"
        )
        id_offsets = np.r_[0, byte_lengths.cumsum()]
        encoded = np.empty(id_offsets[-1], "uint8")
        for byte_pos in range(byte_lengths.max(initial=0)):
            indices = np.flatnonzero(byte_lengths > byte_pos)
            encoded[id_offsets[indices] + byte_pos] = (
                ids[indices] >> np.uint64(7 * byte_pos)
            ).astype("uint8") | 128
        encoded[id_offsets[1:] - 1] &= 127
        row_offsets = pa.array(
            id_offsets[
                np.r_[0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()]
            ],
            pa.int32(),
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(id_lists),
            [None, row_offsets.buffers()[1], pa.py_buffer(encoded)],
        )

    return encode(column_name)


def decode_varint_ids(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varint_ids`` into flattened IDs and the source row index of each."""
    encoded_rows = encoded.to_numpy()
    encoded = np.frombuffer(b"".join(encoded_rows), "uint8")
    last_byte_pos = np.flatnonzero(encoded < 128)
    byte_lengths = np.diff(last_byte_pos, prepend=-1)
    ids = encoded[last_byte_pos].astype("int64")
    for offset in range(1, byte_lengths.max(initial=0)):
        ids = np.where(
            byte_lengths > offset, ids << 7 | encoded[last_byte_pos - offset] & 127, ids
        )
    row_ends = last_byte_pos.searchsorted(
        np.fromiter(map(len, encoded_rows), "int64").cumsum()
    )
    return ids, np.repeat(np.arange(len(encoded_rows)), np.diff(row_ends, prepend=0))


def mark_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def rows_before(*keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of consecutive rows with equal keys."""
    row_indices = np.arange(len(keys[0]))
    return row_indices - np.maximum.accumulate(row_indices * mark_group_starts(*keys))
