"""Document deduplication: exact duplicates with stateful streaming, near-duplicates with SetSketch and LSH."""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.sources.storage import (
    checkpoint_with_size_hint,
    ensure_checkpoint_dir,
    glob_paths,
    new_scratch_dir,
)

# Locators include a file path, so their broadcast limit is in bytes. Broadcasting them avoids shuffling the texts.
MAX_BROADCAST_LOCATOR_BYTES = 32 * 2**20
# Files are hashed into this many buckets, and only buckets that contain a hit are re-read.
FILE_GROUPS = 2**16

# Each executor hosts many state stores, so they share one memory budget and do not preallocate disk space.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
CHECKED_SCHEMA = "doc_id long, text_sha256 string, first_id long, colliding_text string"

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each document to the exact duplicate to keep. Reuse ``out_dir`` to process new files incrementally."""
    out_dir = out_dir or new_scratch_dir(spark, "exact_duplicates")
    return stream_exact_duplicates(spark, f"{data_dir}/documents.parquet", out_dir)


def stream_exact_duplicates(
    spark: SparkSession,
    documents_path: str,
    out_dir: str,
    files_per_batch: int = 10_000,
    key_length: int = 64,
) -> DataFrame:
    """Stream unprocessed Parquet files and group exact duplicates across all documents seen so far.

    Texts are duplicates if they are identical after lowercasing A-Z. State is stored in RocksDB with no watermark, so
    it never expires. It is keyed by the first ``key_length`` hex digits of a text's SHA-256 and stores the id and
    location of the first document with that key, never the text itself. A document that matches an existing key is
    compared byte by byte with that first document, so source files must not be moved or deleted. If the bytes differ,
    it is grouped by its full text instead: a hash collision costs space but cannot merge different texts. Duplicates
    are partially aggregated before the shuffle, so a hot key reaches the state store only once per task.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row streamed so far; the largest id is kept.
    Null text is treated as empty, duplicate rows are each counted and returned, rows with a null id are dropped and
    extra columns are not read. Texts are never truncated, and an empty table produces no rows. Writes are idempotent:
    a replayed batch overwrites its own output, so an interrupted run is safe to retry.
    """
    ensure_checkpoint_dir(spark)
    schema = (
        spark.read.parquet(documents_path, recursiveFileLookup=True)
        .select("doc_id", "text")
        .schema
    )
    locator = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    text = F.coalesce("text", F.lit(""))
    # lower() is much faster than translate(), and equivalent on pure ASCII.
    normalized = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))

    # The file source requires a directory or a glob. Braces turn the path, which may be a single file, into a glob.
    parent, _, name = documents_path.rstrip("/").rpartition("/")
    doc_stream = (
        spark.readStream.schema(schema)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .parquet(f"{parent or '.'}/{{{name}}}")
        .filter(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("long"),
            F.sha2(normalized, 256).alias("text_sha256"),
            locator.alias("locator"),
        )
        .withColumns(
            {
                "key": F.substring("text_sha256", 1, key_length),
                "arrived": F.current_timestamp(),
            }
        )
    )
    state = doc_stream.groupBy("key").agg(
        F.min(F.struct("arrived", "doc_id", "locator")).alias("first")
    )

    def verify_batch(batch: DataFrame, batch_id: int) -> None:
        """Join a micro-batch's documents to their state entries, verify hash hits byte by byte and write the result."""
        # Adaptive query execution (AQE) is disabled in a stateful stream's session. Reading the batch back through
        # the caller's session lets the joins below split the skewed partition of a heavily duplicated text.
        batch_dir = new_scratch_dir(spark, "arrivals")
        batch.write.parquet(batch_dir)
        batch = spark.read.schema(batch.schema).parquet(batch_dir)
        state_entries = batch.filter(F.col("first").isNotNull()).select(
            "key",
            F.col("first.doc_id").alias("first_id"),
            F.col("first.locator").alias("first_locator"),
        )
        batch_docs = checkpoint_with_size_hint(
            batch.filter(F.col("first").isNull())
            .join(state_entries, "key")
            .select("doc_id", "text_sha256", "locator", "first_id", "first_locator")
        )
        is_hit = F.col("locator") != F.col("first_locator")
        hits = batch_docs.filter(is_hit)

        hit_locators = hits.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        ).distinct()
        n_locators, locator_bytes, file_buckets = hit_locators.agg(
            F.count("*"),
            F.coalesce(F.sum(F.octet_length("locator.file") + 32), F.lit(0)),
            F.collect_set(_file_bucket("locator.file")),
        ).first()
        if locator_bytes <= MAX_BROADCAST_LOCATOR_BYTES:
            hit_locators = F.broadcast(hit_locators)
        contents = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(documents_path)
            .filter(_file_bucket("_metadata.file_path").isin(file_buckets))
            .select(locator.alias("locator"), "text")
            .join(hit_locators, "locator", "left_semi")
            .select("locator", normalized.alias("content"))
            .checkpoint()
        )
        if contents.count() < n_locators:
            raise FileNotFoundError(
                f"Documents that the state points to are gone from {documents_path}."
            )

        compared_hits = (
            hits.join(contents, "locator")
            .join(contents.toDF("first_locator", "first_content"), "first_locator")
            .withColumn(
                "colliding_text",
                F.when(F.col("content") != F.col("first_content"), F.col("content")),
            )
        )
        (
            batch_docs.filter(~is_hit)
            .unionByName(compared_hits, allowMissingColumns=True)
            .select("doc_id", "text_sha256", "first_id", "colliding_text")
            .write.mode("overwrite")
            .parquet(f"{out_dir}/checked/batch={batch_id}")
        )

    # A streaming query copies the session config when it starts, so the original values can be restored afterwards.
    original_conf = {key: spark.conf.get(key, None) for key in STATE_STORE_SETTINGS}
    try:
        for key, value in STATE_STORE_SETTINGS.items():
            spark.conf.set(key, value)
        (
            doc_stream.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .foreachBatch(verify_batch)
            .option("checkpointLocation", f"{out_dir}/progress")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    verified = spark.read.schema(CHECKED_SCHEMA).parquet(
        *glob_paths(spark, f"{out_dir}/checked/batch=*")
    )
    verified = verified.select(
        "doc_id", F.struct("text_sha256", "first_id", "colliding_text").alias("copies")
    )
    groups = verified.groupBy("copies").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # The rebalance hint adds a separate shuffle for the groups, so that AQE can split skewed partitions in the join.
    return verified.join(groups.hint("rebalance"), "copies").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "copies.text_sha256",
    )


def _file_bucket(path_col: str) -> Column:
    """Hash a file path to a bucket. Filtering on it prunes files like a path filter, but with a bounded IN list."""
    return F.pmod(F.xxhash64(path_col), F.lit(FILE_GROUPS))


@dataclass(frozen=True)
class SetSketch:
    """Near-duplicate criteria and the sketch used to find candidates (Ertl, "SetSketch", VLDB 2021).

    Text is tokenized on ASCII whitespace after lowercasing A-Z, and represented as its set of shingles of
    ``shingle_words`` words; a shorter text is a single shingle. The number of LSH bands of ``band_size`` registers is
    chosen so that a pair at the ``threshold`` shares no band with probability at most ``miss_probability``; more
    similar pairs are missed far less often. A ``base`` close to 1 prevents bucket collisions between unrelated texts,
    even with billions of documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 6
    miss_probability: float = 1e-7
    base: float = 1.001
    rate: float = 20.0

    @cached_property
    def bands(self) -> int:
        match_prob = (
            math.log(1 + self.threshold * (self.base - 1), self.base) ** self.band_size
        )
        return (
            1
            if match_prob >= 1
            else math.ceil(math.log(self.miss_probability) / math.log1p(-match_prob))
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                2**32, size=self.bands * self.band_size, dtype=np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the text's shingles as distinct 64-bit hashes."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * np.uint64(0x9E3779B97F4A7C15) + words[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """Hash each element to an exponential variate per register, and store each minimum as a truncated logarithm.

        Each register is a 16-bit value, ``floor(1 - log_base(minimum))``. The sketch of a union is the element-wise
        maximum of the individual sketches, and the sketch of the empty set is all zeros.
        """
        if not len(hashes):
            return np.zeros(len(self._multipliers), np.uint16)
        elements = (hashes >> 32).astype(np.uint32) | 1
        minima = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(elements), 512):
            minima = np.minimum(
                minima,
                (elements[start : start + 512, None] * self._multipliers).min(axis=0),
            )
        exponential = -np.log1p(-(minima / 2**32)) / self.rate
        return np.clip(
            np.floor(1 - np.log(exponential) / math.log(self.base)), 0, 2**16 - 1
        ).astype(np.uint16)

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the Jaccard similarity of sketch pairs, one pair per row, by joint maximum likelihood.

        The counts of larger, smaller and equal registers are multinomial, given both set sizes and the similarity.
        Also returns whether each pair may reach the threshold: a pair is rejected only if every similarity at or above
        the threshold is less than ``miss_probability`` times as likely as the estimate.
        """
        grid = np.union1d(
            np.linspace(0, self.threshold, 41), np.linspace(self.threshold, 1, 21)
        )
        left_fraction = (left_size / (left_size + right_size))[:, None]
        similarity = np.minimum(
            grid,
            (np.minimum(left_size, right_size) / np.maximum(left_size, right_size))[
                :, None
            ],
        )
        p_larger, p_smaller = (
            -np.log1p(-(fraction - (1 - fraction) * similarity) * (1 - 1 / self.base))
            / math.log(self.base)
            for fraction in (left_fraction, 1 - left_fraction)
        )
        outcomes = [
            (left > right, p_larger),
            (left < right, p_smaller),
            (left == right, 1 - p_larger - p_smaller),
        ]
        log_likelihood = sum(
            mask.sum(axis=1)[:, None] * np.log(np.maximum(prob, 1e-12))
            for mask, prob in outcomes
        )
        log_ratio = log_likelihood[:, grid >= self.threshold].max(
            axis=1
        ) - log_likelihood.max(axis=1)
        estimates = similarity[np.arange(len(left)), log_likelihood.argmax(axis=1)]
        return estimates, log_ratio >= math.log(self.miss_probability)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(documents, SetSketch(threshold))


def group_near_duplicates(
    documents: DataFrame, sketch: SetSketch = SetSketch(), crowded_above: int = 16
) -> DataFrame:
    """Link documents whose shingle sets reach the sketch's Jaccard threshold, and label the connected components.

    Documents that match on a band of registers share an LSH bucket. Instead of expanding a bucket into all pairs, its
    members are compared with one leader, which resolves a typical duplicate cluster in linear time. If a bucket still
    spans several components, only cross-component pairs are checked. If it also has more than ``crowded_above``
    members, as when many documents quote the same passage, they are first rebucketed by their rarest shingles (prefix
    filtering), which loses no links. This setting affects performance only, not the result. Every candidate pair is
    prefiltered with a likelihood test on the sketches, then verified on the full shingle sets.

    Returns ``doc_id, n_shingles, component_id, kept`` per row; the smallest id in a component is its label and is kept.
    Texts that are null or have no words are never linked. Duplicate rows are each returned, rows with a null id are
    dropped and extra columns are ignored. Texts are never truncated, and an empty table produces no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, registers = [], [], []
            for text in (value.as_py() for value in batch["text"]):
                hashes = sketch.shingle_hashes(text)
                digests.append(hashlib.sha256(text.lower()).digest())
                sizes.append(len(hashes))
                registers.append(sketch.registers(hashes).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "size": sizes,
                    "registers": registers,
                }
            )

    sketches = documents.mapInArrow(
        compute_sketches, "doc_id long, digest binary, size long, registers binary"
    )
    sketches = sketches.checkpoint()
    # Collapse exact duplicates into one node, identified by their smallest id.
    nodes = (
        sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size", "registers")
        .agg(F.min("doc_id").alias("node"))
        .checkpoint()
    )

    band_keys = [
        F.xxhash64(
            F.lit(band),
            F.substring(
                "registers", 2 * band * sketch.band_size + 1, 2 * sketch.band_size
            ),
        )
        for band in range(sketch.bands)
    ]
    node_buckets = nodes.select(
        F.explode(F.array(*band_keys)).alias("bucket"), "node", "size"
    )
    leaders = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    leaders = checkpoint_with_size_hint(
        leaders.filter(F.col("members") > 1).drop("members"), for_join=True
    )
    members = checkpoint_with_size_hint(node_buckets.join(leaders, "bucket"))

    # Only nodes that share a bucket with another node are candidates.
    node_ids = checkpoint_with_size_hint(
        members.select("node").distinct(), for_join=True
    )
    texts = (
        documents.toDF("node", "text").join(node_ids, "node", "left_semi").checkpoint()
    )
    registers = checkpoint_with_size_hint(
        nodes.select("node", "size", "registers").join(node_ids, "node", "left_semi")
    )

    leader_pairs = members.filter(F.col("node") != F.col("leader")).select(
        "node", F.col("leader").alias("other")
    )
    components = connected_components(
        _verify_pairs(leader_pairs, registers, texts, sketch)
    )
    unresolved = _filter_unresolved_buckets(
        members.withColumn("position", F.lit(0)), components
    )

    is_oversized = F.col("members") > crowded_above
    ids_to_rebucket = checkpoint_with_size_hint(
        unresolved.filter(is_oversized).select("node").distinct(), for_join=True
    )
    rebucketed = _build_prefix_filter_buckets(
        texts.join(ids_to_rebucket, "node", "left_semi"), sketch
    )
    unresolved = unresolved.filter(~is_oversized).unionByName(
        rebucketed, allowMissingColumns=True
    )

    for generate_pairs in (_generate_leader_pairs, _generate_cross_group_pairs):
        unresolved = _filter_unresolved_buckets(unresolved, components)
        links = _verify_pairs(
            generate_pairs(unresolved, sketch.threshold), registers, texts, sketch
        )
        if not links.isEmpty():
            components = connected_components(links.union(components))

    component_id = F.coalesce("component", "doc_id")
    groups = nodes.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    return sketches.join(groups, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def _verify_pairs(
    pairs: DataFrame, registers: DataFrame, texts: DataFrame, sketch: SetSketch
) -> DataFrame:
    """Return the near-duplicate ``node, other`` pairs. Texts are joined only to pairs passing the sketch prefilter."""
    threshold = Fraction(str(sketch.threshold))

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch[name].to_pylist()), np.uint16).reshape(
                    len(batch), -1
                )
                for name in ("registers", "other_registers")
            )
            _, is_candidate = sketch.estimate(
                left, right, batch["size"].to_numpy(), batch["other_size"].to_numpy()
            )
            yield batch.select(["node", "other"]).filter(pa.array(is_candidate))

    def filter_by_exact_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Pairs with the same leader are adjacent, so its shingle set is built only once.
        get_shingles = lru_cache(maxsize=2)(sketch.shingles)
        for batch in batches:
            is_match = []
            for text, other_text in zip(batch["text"], batch["other_text"]):
                right = get_shingles(other_text.as_py())
                left = get_shingles(text.as_py())
                overlap = len(left & right)
                is_match.append(
                    overlap > 0
                    and overlap >= threshold * (len(left) + len(right) - overlap)
                )
            yield batch.select(["node", "other"]).filter(pa.array(is_match))

    pairs = pairs.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ).distinct()
    candidates = (
        registers.join(checkpoint_with_size_hint(pairs, for_join=True), "node")
        .join(registers.toDF("other", "other_size", "other_registers"), "other")
        .mapInArrow(filter_by_sketch, "node long, other long")
    )
    return checkpoint_with_size_hint(
        texts.join(checkpoint_with_size_hint(candidates, for_join=True), "node")
        .join(texts.toDF("other", "other_text"), "other")
        .mapInArrow(filter_by_exact_jaccard, "node long, other long")
    )


def _filter_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets spanning several components, with each bucket's size, leader and largest component."""
    members = members.join(components, "node", "left").select(
        "bucket",
        "node",
        "size",
        "position",
        F.coalesce(components["component"], "node").alias("group"),
    )
    buckets = (
        members.groupBy("bucket", "group")
        .agg(
            F.count("*").alias("members"),
            F.min(F.struct("position", "size", "node")).alias("leader"),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.sum("members").alias("members"),
            F.min("leader").alias("leader"),
            F.max(F.struct("members", "group"))["group"].alias("largest_group"),
        )
        .filter(F.col("groups") > 1)
    )
    return checkpoint_with_size_hint(
        members.join(checkpoint_with_size_hint(buckets, for_join=True), "bucket")
    )


def _build_prefix_filter_buckets(texts: DataFrame, sketch: SetSketch) -> DataFrame:
    """Assign each text to one bucket per prefix shingle, recording the shingle's ``position`` in rarest-first order.

    Two sets that reach the threshold share a shingle among the rarest ``1 - threshold`` of each (prefix filtering;
    Xiao et al., WWW 2008). Texts that only quote the same passage have prefixes made up of their own unique shingles.
    """

    def compute_shingle_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, 500) for start in range(0, len(batch), 500)
            ):
                hashes = [
                    sketch.shingle_hashes(text.as_py()).view(np.int64)
                    for text in chunk["text"]
                ]
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "shingles": pa.array(hashes, pa.list_(pa.int64())),
                    }
                )

    shingles = (
        texts.mapInArrow(compute_shingle_hashes, "node long, shingles array<long>")
        .withColumn("size", F.size("shingles").cast("long"))
        .select("node", "size", F.explode("shingles").alias("bucket"))
    )
    shared_shingles = (
        shingles.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    # Shingles unique to one text sort first and produce no pairs, so count positions back from the most frequent.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    return checkpoint_with_size_hint(
        shingles.join(
            checkpoint_with_size_hint(shared_shingles, for_join=True), "bucket"
        )
        .withColumn("position", F.col("size") - F.row_number().over(frequency_window))
        .filter(
            F.col("size") - F.col("position") >= sketch.threshold * F.col("size") - 1e-6
        )
        .select("bucket", "node", "size", "position")
    )


def _can_reach_threshold(other: Column, threshold: float) -> Column:
    """Check whether a pair could reach the threshold if all shingles from ``position`` on match (positional filter)."""
    max_overlap = F.least(
        F.col("size") - F.col("position"), other["size"] - other["position"]
    )
    return (
        max_overlap >= threshold * (F.col("size") + other["size"] - max_overlap) - 1e-6
    )


def _generate_leader_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each bucket's leader (the member with the fewest rarer shingles) with members outside its largest group."""
    return (
        members.filter(
            (F.col("group") != F.col("largest_group"))
            & (F.col("node") != F.col("leader.node"))
        )
        .filter(_can_reach_threshold(F.col("leader"), threshold))
        .select("node", F.col("leader.node").alias("other"))
    )


def _generate_cross_group_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return every pair in a bucket that could still merge two components.

    Each such pair has a member outside the bucket's largest component. That member is first joined to the bucket's
    distinct (size, position) profiles, whose count does not grow with the corpus, and is then paired only with members
    whose profile passes the positional filter.
    """
    others = members.select(
        "bucket",
        F.struct("size", "position").alias("profile"),
        F.col("node").alias("other"),
        F.col("group").alias("other_group"),
    )
    return (
        members.filter(F.col("group") != F.col("largest_group"))
        .join(others.select("bucket", "profile").distinct(), "bucket")
        .filter(_can_reach_threshold(F.col("profile"), threshold))
        .join(others, ["bucket", "profile"])
        .filter(F.col("group") != F.col("other_group"))
        .select("node", "other")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as ``node, component``. Links must have ``node > other``.

    The smallest node of a component has no row of its own. Each iteration combines the small-star and large-star steps
    of Kiveris et al. (SoCC 2014), until every component is a star. Path lengths halve with every iteration, and a
    node's adjacency list is never collected.
    """
    while True:
        parents = links.groupBy("node").agg(F.min("other").alias("component"))
        parents = checkpoint_with_size_hint(parents, for_join=True)
        other_parents = parents.toDF("other", "onward")
        edges = links.join(parents, "node").join(other_parents, "other", "left")
        if edges.filter(
            (F.col("other") != F.col("component")) | F.col("onward").isNotNull()
        ).isEmpty():
            return parents

        # Each node keeps the link to its parent (its smallest neighbour) and moves its other links to that parent.
        # Every link's target then advances to its own parent, if it has one (pointer jumping).
        target = F.coalesce("onward", "other")
        source = F.when(F.col("other") == F.col("component"), F.col("node")).otherwise(
            F.col("component")
        )
        links = checkpoint_with_size_hint(
            edges.filter(source != target)
            .select(
                F.greatest(source, target).alias("node"),
                F.least(source, target).alias("other"),
            )
            .distinct()
        )
