"""Storage utilities beyond plain DataFrame I/O: run directories, Markdown reports and restart-safe table updates.

All I/O uses the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store.
Nothing in this module deletes files.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Minimum number of versions before compacting into a snapshot, and the cost of opening a version in equivalent bytes.
MIN_VERSIONS_PER_SNAPSHOT = 16
VERSION_COST_BYTES = 4 * 2**20

# Target rows per task and broadcast threshold for narrow tables (a few numeric columns).
NARROW_ROWS_PER_TASK = 200_000
MAX_BROADCAST_ROWS = 1_000_000

# Size of the Bloom filter over a batch's keys: maximum number of blocks, and 64-bit words per block.
FILTER_BLOCKS = 1_000_000
FILTER_WORDS = 4


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir`` and make sure ``checkpoint()`` has one to use.

    A single-machine session that leaves the setting out may name a folder in ``TILLWISE_LOCAL_DIR`` instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    checkpoint_dir = checkpoint_dir or _get_local_fallback_dir(spark, "checkpoints")
    if not checkpoint_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, job: str) -> str:
    """Return a unique path in the checkpoint directory for files needed only until the job's output is written."""
    return f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return a unique warehouse path for the tables and models of a job with no explicit output directory."""
    ensure_checkpoint_dir(spark)
    base_dir = spark.conf.get("spark.sql.warehouse.dir")
    # Spark's default warehouse is under the driver's working directory, which cluster executors cannot access.
    if base_dir.endswith("/spark-warehouse"):
        if base_dir.startswith("file:") and not _is_local_mode(spark):
            return new_scratch_dir(spark, job)
        base_dir = _get_local_fallback_dir(spark, "output") or base_dir
    return f"{base_dir.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def _get_local_fallback_dir(spark: SparkSession, name: str) -> str | None:
    """Return a local fallback for shared storage, or None on a cluster or if ``TILLWISE_LOCAL_DIR`` is unset."""
    base_dir = os.environ.get("TILLWISE_LOCAL_DIR")
    return f"{base_dir}/{name}" if base_dir and _is_local_mode(spark) else None


def _is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with the given config overrides, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def checkpoint_with_size_hint(rows: DataFrame, for_join: bool = False) -> DataFrame:
    """Checkpoint a narrow DataFrame and use its observed row count to optimize the downstream plan.

    The optimizer has no size statistics for a checkpoint. An empty result is marked as empty so that downstream
    operations are optimized away, and a small one is coalesced into few partitions. With ``for_join``, up to a million
    rows are broadcast; a larger result gets its own shuffle, which lets adaptive execution split skewed join keys.
    """
    observation = Observation()
    rows = rows.observe(observation, F.count("*").alias("rows")).checkpoint()
    row_count = observation.get["rows"]
    if row_count == 0:
        return rows.limit(0)
    rows = rows.coalesce(math.ceil(row_count / NARROW_ROWS_PER_TASK))
    return F.broadcast(rows) if for_join and row_count <= MAX_BROADCAST_ROWS else rows


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories matching a path or glob, or an empty list if there are none."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def compute_files_fingerprint(spark: SparkSession, path: str) -> int:
    """Return a hash that changes when a file under the path or glob is added, removed or rewritten."""
    # The binaryFile source only lists files when the content column is not selected.
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_text_file(spark: SparkSession, file: str) -> str | None:
    """Return the content of a small text file, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, file)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, file: str, text: str) -> None:
    """Write a single file at the given path, unlike ``DataFrame.write.text``, which writes a directory of parts."""
    file_system, path = _resolve_hadoop_path(spark, file)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json_record(spark: SparkSession, file: str):
    """Return the value written by ``write_json_record``, or None if the file is missing or partially written."""
    text = read_text_file(spark, file) or ""
    return json.loads(text) if text.endswith("\n") else None


def write_json_record(spark: SparkSession, file: str, value: object) -> None:
    """Write a small value as one line of JSON. The trailing newline marks the write as complete."""
    write_text_file(spark, file, json.dumps(value) + "\n")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def write_report(
    spark: SparkSession,
    file: str,
    title: str,
    sections: Mapping[str, Mapping[str, object] | Sequence[Row]],
) -> None:
    """Write a Markdown report. A section is either a mapping of metrics to values or the rows of a small table."""
    lines = [f"# {title}"]
    for heading, content in sections.items():
        lines += ["", f"## {heading}", ""]
        if not content:
            lines.append("No rows.")
            continue
        if isinstance(content, Mapping):
            header = ["Metric", "Value"]
            rows = content.items()
        else:
            header, rows = list(content[0].asDict()), content
        for row in [header, ["---"] * len(header), *rows]:
            cells = [
                f"{cell:.6g}" if isinstance(cell, float) else str(cell) for cell in row
            ]
            lines.append(f"| {' | '.join(cells)} |")
    write_text_file(spark, file, "\n".join(lines) + "\n")


def read_matching_partitions(rows: DataFrame, table_dir: str) -> DataFrame:
    """Read only the ``date`` partitions that occur in ``rows``, without listing files in other partitions.

    The table must have the same schema as ``rows``. A missing table is treated as empty.
    """
    # Collects at most one value per calendar day.
    dates = (
        rows.select("date").distinct().collect()
        if glob_paths(rows.sparkSession, f"{table_dir}/date=*")
        else []
    )
    return read_date_partitions(
        rows.sparkSession, table_dir, rows.schema, [row.date for row in dates]
    )


def read_date_partitions(
    spark: SparkSession,
    table_dir: str,
    schema: StructType | str,
    dates: Iterable[dt.date],
) -> DataFrame:
    """Read the given ``date`` partitions of a table, without listing files in other partitions."""
    dir_names = {f"date={date}" for date in dates}
    partitions = [
        path
        for path in glob_paths(spark, f"{table_dir}/date=*")
        if path.rsplit("/", 1)[1] in dir_names
    ]
    if not partitions:
        # limit(0) tells the optimizer that the relation is empty, so joins against it are optimized away.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*partitions)


def find_missing_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using null-safe equality.

    An anti join cannot broadcast its left side, so ``existing``, which may be far larger than ``rows``, is prefiltered
    to avoid shuffling the whole table.
    """
    existing = prefilter_by_keys(existing, rows, keys)
    return rows.join(
        existing, [rows[key].eqNullSafe(existing[key]) for key in keys], "left_anti"
    )


def prefilter_by_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep every existing row whose key is in the batch, and drop nearly all others at scan time, without a shuffle.

    Uses a blocked Bloom filter (Putze, Sanders and Singler 2007) over the batch's keys: a key's hash selects a block
    and one bit in each of its words. The filter has one row per non-empty block, so it can be broadcast regardless of
    batch size. The false positive rate is about 1% at 25 million keys and 9% at 50 million. The key columns must have
    the same types on both sides.
    """
    return existing.join(*_build_bloom_filter(batch, keys), "left_semi")


def _build_bloom_filter(
    batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the Bloom filter blocks and the join conditions that match rows whose key may be in the batch."""
    ensure_checkpoint_dir(batch.sparkSession)
    key_hash = F.xxhash64(*keys)
    block_id = F.pmod(key_hash, F.lit(FILTER_BLOCKS))
    offsets = [
        F.shiftrightunsigned(key_hash, 58 - 6 * word).bitwiseAND(63).cast("int")
        for word in range(FILTER_WORDS)
    ]
    bit_masks = {
        f"filter_word_{word}": F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), offset
        )
        for word, offset in enumerate(offsets)
    }

    words = [F.bit_or(mask).alias(name) for name, mask in bit_masks.items()]
    blocks = checkpoint_with_size_hint(
        batch.groupBy(block_id.alias("filter_block")).agg(*words), for_join=True
    )
    bit_conditions = [
        F.col(name).bitwiseAND(mask) != 0 for name, mask in bit_masks.items()
    ]
    return blocks, [block_id == F.col("filter_block"), *bit_conditions]


def append_missing_rows(rows: DataFrame, table_dir: str, keys: Sequence[str]) -> None:
    """Append rows to a table partitioned by ``date``, skipping keys that already exist.

    Keys must be unique within ``rows`` and must determine the date. Existing files are never modified, and retrying
    after a partial write appends only the remaining rows.
    """
    if glob_paths(rows.sparkSession, f"{table_dir}/date=*"):
        ensure_checkpoint_dir(rows.sparkSession)
        rows = checkpoint_with_size_hint(rows)
        rows = find_missing_rows(rows, read_matching_partitions(rows, table_dir), keys)
    # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
    rows.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(
        table_dir
    )


@dataclass(frozen=True)
class VersionedUpsertTable:
    """A merge-on-read Parquet table that stores each upsert as a ``version=N`` delta directory of changed rows.

    Upsert cost scales with the delta, not the table, and earlier versions are never rewritten. A version is committed
    once Spark writes its ``_SUCCESS`` marker, so an interrupted write is invisible and is overwritten on retry. Every
    directory is partitioned by ``part``, the value of the integer expression ``partition``. Once the deltas cost as
    much to read as the base snapshot, they are compacted into ``snapshot=N``, so compaction cost is bounded by the
    cost of the deltas.

    With ``rebalance`` disabled, rows are written without a shuffle, which suits data that is already well distributed.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    partition: Column | int = 0
    rebalance: bool = True

    def next_version(self) -> int:
        return max(self._finished("version"), default=-1) + 1

    def parts_of(self, rows: DataFrame) -> Column:
        """Return a filter matching the partitions that these rows belong to."""
        return F.col("part").isin(
            [row[0] for row in rows.select(F.lit(self.partition)).distinct().collect()]
        )

    def read(
        self,
        before: int | None = None,
        parts: Column | bool = True,
        keys: DataFrame | None = None,
        lookup: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, or the rows as they were before the given version.

        ``parts`` is a partition pruning filter. If ``keys``, a DataFrame of some or all key columns, is given,
        non-matching rows are dropped at scan time, before any shuffle.

        ``lookup`` is left-joined on the first key column, reusing the shuffle that drops superseded rows. This suits
        tables with a bounded number of rows per value of that column, such as one row per item and day.
        """
        first_key = self.keys[0]

        def join_lookup(rows: DataFrame) -> DataFrame:
            return rows if lookup is None else rows.join(lookup, first_key, "left")

        end_version = self.next_version() if before is None else before
        if end_version == 0:
            # limit(0) tells the optimizer that the relation is empty, so joins against it are optimized away.
            return join_lookup(self.spark.createDataFrame([], self.schema).limit(0))
        if keys is not None:
            ensure_checkpoint_dir(self.spark)
            keys = checkpoint_with_size_hint(keys.distinct(), for_join=True)
        # Without a prefilter, joining on too many keys to broadcast would shuffle the whole table.
        needs_prefilter = keys is not None and keys.count() > MAX_BROADCAST_ROWS

        def scan(paths: list[str]) -> DataFrame:
            rows = self._scan(paths).filter(F.lit(parts))
            if needs_prefilter and all(
                dict(rows.dtypes)[name] == dtype for name, dtype in keys.dtypes
            ):
                rows = prefilter_by_keys(rows, keys, keys.columns)
            return rows if keys is None else rows.join(keys, keys.columns, "left_semi")

        columns = StructType.fromDDL(self.schema).fieldNames()
        base, *deltas = self._folders(end_version)
        if not deltas:
            return join_lookup(scan([base]).select(*columns))
        changes = scan(deltas)
        if lookup is None:
            unchanged = scan([base]).join(
                changes.select(*self.keys), self.keys, "left_anti"
            )
        else:
            key = F.struct(*self.keys)
            replaced = changes.dropna(subset=self.keys).groupBy(
                F.col(first_key).alias("replaced_in")
            )
            is_replaced = (F.col(first_key) == F.col("replaced_in")) & F.array_contains(
                "replaced", key
            )
            unchanged = scan([base]).join(
                replaced.agg(F.collect_set(key).alias("replaced")),
                is_replaced,
                "left_anti",
            )
        latest = self._latest(changes)
        return join_lookup(unchanged.select(*columns)).unionByName(
            join_lookup(latest.select(*columns))
        )

    def read_in_place(self, before: int) -> DataFrame:
        """Return the same rows as ``read``, shuffling only those that may be superseded. Use to copy large tables."""
        base, *deltas = self._folders(before)
        if not deltas:
            return self.read(before)
        columns = StructType.fromDDL(self.schema).fieldNames()
        base_rows = self._scan([base]).select(*columns)
        changes = self._scan(deltas)
        bloom = _build_bloom_filter(changes, self.keys)
        false_positives = base_rows.join(*bloom, "left_semi").join(
            changes.select(*self.keys), self.keys, "left_anti"
        )
        unchanged = base_rows.join(*bloom, "left_anti").unionByName(false_positives)
        return unchanged.unionByName(self._latest(changes).select(*columns))

    def read_by_key(self) -> DataFrame:
        """Return the current rows using a single shuffle that a join on the keys can reuse. Keys must be non-null."""
        columns = StructType.fromDDL(self.schema).fieldNames()
        base, *deltas = self._folders(self.next_version())
        rows = self._scan([base]).select(
            *columns, F.lit(False).alias("removed"), F.lit(-1).alias("version")
        )
        if deltas:
            rows = rows.union(self._scan(deltas).select(*rows.columns))
        return self._latest(rows.repartition(*self.keys)).select(*columns)

    def changed_keys(self, before: int) -> DataFrame:
        """Return the keys upserted or deleted in versions 1 to ``before - 1``. ``before`` must be at least 2."""
        return (
            self._scan([f"{self.path}/version={v}" for v in range(1, before)])
            .select(self.keys)
            .distinct()
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        removed_rows: DataFrame | None = None,
    ) -> None:
        """Delete ``removed_rows``, then upsert ``rows``, which must be unique by key.

        A row that moves to another partition must also be in ``removed_rows``. Streaming jobs pass their batch ID as
        the version, so a replayed batch overwrites its previous attempt.
        """
        expected = self.next_version()
        version = expected if version is None else version
        if version not in (expected - 1, expected):
            raise ValueError(
                f"{self.path} expects version {expected}, not {version}. Was the stream's progress lost?"
            )

        changes = rows.withColumn("removed", F.lit(False))
        # Version 0 has nothing to delete and serves as the initial snapshot.
        if removed_rows is not None and version > 0:
            changes = changes.unionByName(
                removed_rows.withColumn("removed", F.lit(True)),
                allowMissingColumns=True,
            )
        writes = {f"version={version}": changes}
        base, *deltas = self._folders(version)
        if len(deltas) >= MIN_VERSIONS_PER_SNAPSHOT and sum(
            map(self._read_cost, deltas)
        ) >= self._read_cost(base):
            writes[f"snapshot={version - 1}"] = self.read(before=version)

        for dir_name, df in writes.items():
            df = df.withColumn("part", F.lit(self.partition))
            (
                (df.hint("rebalance", "part") if self.rebalance else df)
                .sortWithinPartitions("part", *self.keys)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("part")
                .parquet(f"{self.path}/{dir_name}")
            )

    def _latest(self, changes: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc("version"), "removed"
        )
        latest = changes.withColumn("age", F.row_number().over(newest_first)).filter(
            F.col("age") == 1
        )
        return latest.filter(~F.col("removed"))

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, removed boolean, version int, part int"
        )
        return reader.option("basePath", self.path).parquet(*paths)

    def _finished(self, kind: str) -> list[int]:
        markers = glob_paths(self.spark, f"{self.path}/{kind}=*/_SUCCESS")
        return [int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers]

    def _folders(self, before: int) -> list[str]:
        """Return the path of the latest snapshot before the given version, followed by the subsequent delta paths."""
        latest = max(
            (version for version in self._finished("snapshot") if version < before),
            default=0,
        )
        base = f"{self.path}/snapshot={latest}" if latest else f"{self.path}/version=0"
        return [
            base,
            *[
                f"{self.path}/version={version}"
                for version in range(latest + 1, before)
            ],
        ]

    def _read_cost(self, folder: str) -> int:
        file_system, path = _resolve_hadoop_path(self.spark, folder)
        return file_system.getContentSummary(path).getLength() + VERSION_COST_BYTES
