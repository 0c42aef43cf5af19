"""Benchmark decontamination: find documents that contain benchmark items, to keep test data out of training data.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

import logging
import math
from functools import reduce
from itertools import combinations, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Narrow numeric tables are broadcast up to this many rows; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000

# A window spans up to six strides. Strides are measured in words and are powers of two.
STRIDES = (1, 2, 4, 8, 16)
MAX_STRIDES = 6
# Language-independent stop word heuristic: the most frequent words are at most this many bytes long.
SHORT_WORD_BYTES = 3
# Long documents are fingerprinted in overlapping segments to bound per-row memory.
SEGMENT_WORDS = 4096


def benchmark_leaks(
    spark: SparkSession, data_dir: str, exhaustive: bool = False
) -> DataFrame:
    """Return the documents that contain a benchmark item, verbatim or lightly edited."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return (find_leaks_exhaustively if exhaustive else find_benchmark_leaks)(
        documents, benchmark
    )


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int = 11,
    min_similarity: float = 0.5,
    shingle_words: int = 3,
    index_rows_per_pass: int = 8_000_000,
) -> DataFrame:
    """Find documents that contain a benchmark item using SimHash over sliding windows, and verify each match.

    The window size is chosen per item: the longest window that any copy of the item must cover when windows start at
    multiples of a stride. That is at least three fifths of the item, capped at 96 words. All of the item's windows of
    that size are indexed, so a verbatim copy is always found. Fingerprints are split into four 16-bit blocks. Two
    fingerprints within Hamming distance ``radius`` differ in at most ``radius // 4`` bits of some block, and the index
    contains all such variants, so no fingerprint within the radius is missed (multi-index hashing; Norouzi et al.,
    CVPR 2012). Edits can push all windows of a copy beyond the radius; ``find_leaks_exhaustively`` has no such misses.

    Around every hit, all passages with the same word count as the item are scored. A passage is a leak if the weighted
    Jaccard similarity of its word shingles and the item's is at least ``min_similarity``. Shingles are IDF-weighted
    over the benchmark, so instructions shared by many items contribute little.

    The corpus has roughly one window per word, far too many to shuffle, so the index is broadcast instead. It is split
    into shards of about ``index_rows_per_pass`` eight-byte entries, and the documents are scanned once per shard. This
    setting affects performance only, not the result.

    Returns the highest-scoring passage per document and item, with ties going to the earliest: ``doc_id, item_id,
    first_word, n_words, similarity``. Words are case-insensitive runs of letters and digits, indexed from 0, and texts
    are never truncated. Clean documents, null or empty texts, documents with a null id and an empty table on either
    side produce no rows. Items shorter than one shingle would match anywhere, so they are skipped and counted in a
    warning. Duplicate rows count once and extra columns are ignored.
    """
    if shingle_words < 2:
        raise ValueError(
            "A fingerprint needs two words, so shingle_words must be at least 2."
        )
    items = _Benchmark(benchmark, min_similarity, shingle_words)
    documents = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return _verify_candidates(
        documents,
        _find_simhash_candidates(documents, items, radius, index_rows_per_pass),
        items,
    )


def find_leaks_exhaustively(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_similarity: float = 0.5,
    shingle_words: int = 3,
    index_rows_per_pass: int = 2_000_000,
) -> DataFrame:
    """Like ``find_benchmark_leaks``, but look up every shingle of the corpus, so that no similar passage is missed."""
    items = _Benchmark(benchmark, min_similarity, shingle_words)
    documents = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return _verify_candidates(
        documents,
        _find_shingle_candidates(documents, items, index_rows_per_pass),
        items,
    )


def _tokenize_text() -> Column:
    return F.array_remove(
        F.split(F.lower(F.coalesce("text", F.lit(""))), r"\P{javaLetterOrDigit}+"), ""
    )


class _Benchmark:
    """Searchable ``items`` and their distinct ``shingles``, with item frequency (``holders``) and IDF ``weight``."""

    def __init__(self, benchmark: DataFrame, min_similarity: float, shingle_words: int):
        ensure_checkpoint_dir(benchmark.sparkSession)
        self.min_similarity = min_similarity
        self.shingle_words = shingle_words
        n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
        self.phrases = F.arrays_zip(
            *[F.slice("words", i + 1, n_shingles) for i in range(shingle_words)]
        )

        items = (
            benchmark.select("item_id", _tokenize_text().alias("words"))
            .distinct()
            .withColumns(
                {"item": F.xxhash64("item_id", "words"), "n_words": F.size("words")}
            )
            .checkpoint()
        )
        is_searchable = F.col("n_words") >= shingle_words
        n_searchable, n_skipped = items.agg(
            F.count_if(is_searchable), F.count_if(~is_searchable)
        ).first()
        if n_skipped:
            log.warning(
                "%d benchmark items have fewer than %d words and are not searched.",
                n_skipped,
                shingle_words,
            )
        self.items = items.filter(is_searchable)

        shingles = self.items.withColumn("phrase", F.explode(self.phrases))
        shingles = shingles.select(
            "item", "item_id", "n_words", F.xxhash64("phrase").alias("shingle")
        ).distinct()
        shingle_freqs = shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
        # A shingle that is not in the benchmark gets the same weight as one that occurs in a single item.
        self.weight = F.log1p(n_searchable / F.coalesce("holders", F.lit(1)))
        shingles = shingles.join(shingle_freqs.hint("rebalance"), "shingle").withColumn(
            "weight", self.weight
        )
        self.shingles = shingles.checkpoint()


# Candidate generation. Both strategies return spans as rows of ``doc_id, item, n_words, offset``. For an item of n
# words, a span is the 2n words starting at the offset, and covers all passages that start in its first half.


def _simhash_features() -> Column:
    """Hash each of ``words`` except the last, hashing short words as a bigram with the next word.

    As unigrams, a few very frequent short words would dominate the SimHash and make unrelated windows look similar.
    """
    next_words = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))

    def hash_feature(word: Column, next_word: Column) -> Column:
        # xxhash64 ignores null inputs.
        return F.xxhash64(
            word, F.when(F.octet_length(word) <= SHORT_WORD_BYTES, next_word)
        )

    return F.slice(
        F.zip_with("words", next_words, hash_feature),
        1,
        F.greatest(F.size("words") - 1, F.lit(0)),
    )


def _find_simhash_candidates(
    documents: DataFrame, benchmark: _Benchmark, radius: int, rows_per_pass: int
) -> DataFrame:
    n_words = F.col("n_words")
    n_features = F.col("n_words") - 1
    stride = F.coalesce(
        *[F.when(n_words >= 4 * size, size) for size in reversed(STRIDES)], F.lit(1)
    )
    strides = F.least(F.floor(n_words / stride) - 1, F.lit(MAX_STRIDES)).cast("int")
    items = benchmark.items.withColumns(
        {"words": _simhash_features(), "item_stride": stride, "item_strides": strides}
    )
    shapes = sorted(
        map(tuple, items.select("item_stride", "item_strides").distinct().collect())
    ) or [(1, 1)]

    window_words = F.col("item_stride") * F.col("item_strides")
    item_windows = items.withColumn(
        "in_item", F.explode(F.sequence(F.lit(0), n_features - window_words))
    )
    item_windows = item_windows.withColumn(
        "words", F.slice("words", F.col("in_item") + 1, window_words)
    )
    item_fingerprints = (
        _fingerprint_windows(item_windows, shapes)
        .filter(
            (F.col("stride") == F.col("item_stride"))
            & (F.col("strides") == F.col("item_strides"))
        )
        .select("stride", "strides", "fingerprint", "item", "n_words", "in_item")
        .checkpoint()
    )

    # Pack window shape, block index and block value into one small join key, so the hash join can use a dense array.
    shape_id = F.bit_count(F.col("stride") - 1) * MAX_STRIDES + F.col("strides")
    blocks = [
        F.shiftright("fingerprint", 16 * block).bitwiseAND(0xFFFF) for block in range(4)
    ]
    block_keys = F.array(
        *[F.shiftleft(shape_id * 4 + i, 16) + block for i, block in enumerate(blocks)]
    )
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius // 4 + 1)
        for bits in combinations(range(16), n)
    ]
    n_shards = max(
        math.ceil(
            item_fingerprints.count() * len(blocks) * len(flip_masks) / rows_per_pass
        ),
        1,
    )

    def build_index_shard(shard_id: int) -> DataFrame:
        return (
            item_fingerprints.filter(
                F.pmod(F.xxhash64("fingerprint"), n_shards) == shard_id
            )
            .withColumn("key", F.explode(block_keys))
            .withColumn("flip", F.explode(F.lit(flip_masks)))
            .groupBy(F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
            .agg(F.collect_set("fingerprint").alias("listed"))
        )

    starts = F.sequence(F.lit(0), F.size("words"), F.lit(SEGMENT_WORDS))
    segments = F.transform(
        starts,
        lambda start: F.slice(
            "words", start + 1, SEGMENT_WORDS + STRIDES[-1] * MAX_STRIDES
        ),
    )
    segments = (
        documents.withColumn("words", _tokenize_text())
        .select("doc_id", _simhash_features().alias("words"))
        .select("doc_id", F.posexplode(segments).alias("segment", "words"))
    )
    probes = _fingerprint_windows(segments, shapes).withColumn(
        "key", F.explode(block_keys)
    )
    position = F.col("segment") * SEGMENT_WORDS + F.col("start")
    # Checkpoint each pass before starting the next, so executors need only one index shard at a time.
    shard_hits = [
        probes.join(F.broadcast(build_index_shard(shard_id)), "key")
        .withColumn("listed", F.explode("listed"))
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("listed"))) <= radius)
        .select(
            "doc_id",
            position.alias("position"),
            "stride",
            "strides",
            F.col("listed").alias("fingerprint"),
        )
        .checkpoint()
        for shard_id in range(n_shards)
    ]
    # Insertions and deletions shift a copy's start, so the span allows half an item length on either side of it.
    offset = F.greatest(
        F.col("position") - F.col("in_item") - F.shiftright(n_words, 1), F.lit(0)
    )
    return (
        reduce(DataFrame.unionByName, shard_hits)
        .join(item_fingerprints, ["stride", "strides", "fingerprint"])
        .select("doc_id", "item", "n_words", offset.alias("offset"))
        .distinct()
        .checkpoint()
    )


def _fingerprint_windows(rows: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """Explode the hashes in ``words`` into one ``stride, strides, start, fingerprint`` row per window of each shape.

    A fingerprint bit is set if it is set in at least half of the window's word hashes. Per-bit counts are precomputed
    for runs of 2, 4, 8 and 16 words, each from the previous size, so a window costs a few additions regardless of its
    length. Windows that extend past the end of the text are dropped.
    """
    passthrough_cols = [name for name in rows.columns if name != "words"]
    digit_names = [f"digit{i}" for i in range(len(STRIDES))]

    # Counts are scaled to the longest stride, so that the expressions below work for every stride.
    def scale_counts(counts: list[Column]) -> Column:
        padded = [F.lit(0).cast("long")] * (len(digit_names) - len(counts)) + counts
        return F.struct(
            *[digit.alias(name) for digit, name in zip(padded, digit_names)]
        )

    rows = rows.withColumns(
        {
            "length": F.size("words"),
            "votes1": F.transform("words", lambda x: scale_counts([x])),
        }
    )
    for stride in STRIDES[:-1]:

        def merge_runs(left: Column, right: Column) -> Column:
            used_digits = digit_names[-stride.bit_length() :]
            return scale_counts(
                _add_bit_sliced_counters(
                    *[
                        [run[name] for name in used_digits] if stride > 1 else [run]
                        for run in (left, right)
                    ]
                )
            )

        runs_col = f"votes{stride}" if stride > 1 else "words"
        even_runs = F.filter(runs_col, lambda _, position: position.bitwiseAND(1) == 0)
        odd_runs = F.filter(runs_col, lambda _, position: position.bitwiseAND(1) == 1)
        rows = rows.withColumn(
            f"votes{2 * stride}", F.zip_with(even_runs, odd_runs, merge_runs)
        )

    stride_levels = [
        F.struct(
            F.lit(stride).alias("stride"),
            F.lit([strides for size, strides in shapes if size == stride]).alias(
                "choices"
            ),
            F.col(f"votes{stride}").alias("votes"),
        )
        for stride in sorted({size for size, _ in shapes})
    ]
    window_runs = F.arrays_zip(
        F.sequence(F.lit(0), F.col("length"), F.col("stride")).alias("start"),
        *[
            F.slice("votes", n + 1, F.size("votes")).alias(f"run{n}")
            for n in range(MAX_STRIDES)
        ],
    )
    starts = rows.select(
        *passthrough_cols, "length", F.inline(F.array(*stride_levels))
    ).select(*passthrough_cols, "length", "stride", "choices", F.inline(window_runs))

    stride_counts = {strides for _, strides in shapes}
    total, fingerprints = [], [F.lit(None)]
    for strides in range(1, max(stride_counts) + 1):
        run = {
            f"run{strides}_{name}": F.coalesce(f"run{strides - 1}.{name}", F.lit(0))
            for name in digit_names
        }
        sums = _add_bit_sliced_counters(total, [F.col(name) for name in run])[
            : (strides * STRIDES[-1]).bit_length()
        ]
        sums = {f"total{strides}_{i}": digit for i, digit in enumerate(sums)}
        starts = starts.withColumns(run).withColumns(sums)
        total = [F.col(name) for name in sums]

        # Compare all 64 counters with the majority threshold, least significant bit first.
        min_count = strides * STRIDES[-1] // 2
        majority = F.lit(-1)
        for i, digit in enumerate(total):
            majority = (
                majority.bitwiseAND(digit)
                if min_count >> i & 1
                else majority.bitwiseOR(digit)
            )
        valid = F.array_contains("choices", strides) & (
            F.col("start") + F.col("stride") * strides <= F.col("length")
        )
        fingerprints.append(
            F.when(valid, majority) if strides in stride_counts else F.lit(None)
        )
    windows = starts.select(
        *passthrough_cols, "stride", "start", F.posexplode(F.array(*fingerprints))
    )
    windows = windows.withColumnsRenamed({"pos": "strides", "col": "fingerprint"})
    return windows.filter(F.col("fingerprint").isNotNull())


def _add_bit_sliced_counters(left: list[Column], right: list[Column]) -> list[Column]:
    """Add 64 pairs of counters in parallel. Each long holds one bit of all 64 counters, least significant first."""
    (a, b), *higher_bits = zip_longest(left, right, fillvalue=F.lit(0))
    total, carry = [a.bitwiseXOR(b)], a.bitwiseAND(b)
    for a, b in higher_bits:
        total.append(a.bitwiseXOR(b).bitwiseXOR(carry))
        carry = a.bitwiseAND(b).bitwiseOR(a.bitwiseXOR(b).bitwiseAND(carry))
    return [*total, carry]


def _find_shingle_candidates(
    documents: DataFrame, benchmark: _Benchmark, rows_per_pass: int
) -> DataFrame:
    """Return spans whose shingle hits can reach ``min_similarity`` of an item's weight, the minimum for a leak."""
    n_words = F.col("n_words")
    position = F.col("position")
    # A shingle shared by many items would make all of them candidates. An item's most frequent shingles are excluded
    # from the index as long as they cannot reach the threshold alone, and are assumed to match in every passage.
    # The 1e-9 tolerance keeps passages that reach the threshold only after rounding.
    item_window = Window.partitionBy("item")
    min_leak_weight = (benchmark.min_similarity - 1e-9) * F.sum("weight").over(
        item_window
    )
    cumulative_weight = F.sum("weight").over(
        item_window.orderBy(F.desc("holders"), "shingle")
    )
    excluded_weight = F.sum(
        F.when(F.col("credited"), F.col("weight")).otherwise(0.0)
    ).over(item_window)
    index = (
        benchmark.shingles.withColumn(
            "credited", (F.col("holders") > 1) & (cumulative_weight < min_leak_weight)
        )
        .withColumn("needed_weight", min_leak_weight - excluded_weight)
        .filter(~F.col("credited"))
        .select("shingle", "item", "n_words", "weight", "needed_weight")
        .checkpoint()
    )
    n_shards = max(math.ceil(index.count() / rows_per_pass), 1)

    # A span starts at every multiple of the item length, so each hit counts towards the two spans that contain it.
    probes = (
        documents.select("doc_id", _tokenize_text().alias("words"))
        .select("doc_id", F.posexplode(benchmark.phrases).alias("position", "phrase"))
        .select("doc_id", "position", F.xxhash64("phrase").alias("shingle"))
    )
    last_offset = position - position % n_words
    shard_candidates = [
        probes.join(
            F.broadcast(index.filter(F.pmod("item", F.lit(n_shards)) == shard_id)),
            "shingle",
        )
        .withColumn("offset", F.explode(F.array(last_offset - n_words, last_offset)))
        .filter(F.col("offset") >= 0)
        .groupBy("doc_id", "item", "n_words", "offset", "needed_weight")
        .agg(F.sum("weight").alias("hit_weight"))
        .filter(F.col("hit_weight") >= F.col("needed_weight"))
        .select("doc_id", "item", "n_words", "offset")
        .checkpoint()
        for shard_id in range(n_shards)
    ]
    return reduce(DataFrame.unionByName, shard_candidates)


# Verification


def _verify_candidates(
    documents: DataFrame, candidates: DataFrame, benchmark: _Benchmark
) -> DataFrame:
    """Compute the exact similarity of every candidate passage and return the best leak per document and item."""
    min_similarity = benchmark.min_similarity
    shingle_words = benchmark.shingle_words
    weight = benchmark.weight
    n_words = F.col("n_words")
    position = F.col("position")

    freqs = benchmark.shingles.select("shingle", "holders").distinct()
    item_shingles = benchmark.shingles.select(
        "item", "shingle", F.lit(True).alias("in_item")
    )
    item_weights = benchmark.shingles.groupBy("item", "item_id").agg(
        F.sum("weight").alias("item_weight")
    )
    min_overlaps = benchmark.shingles.groupBy("item").agg(
        F.collect_list("shingle").alias("own"),
        (min_similarity * F.sum("weight") / F.max("weight")).alias("fewest"),
    )
    if benchmark.shingles.count() <= MAX_BROADCAST_ROWS:
        freqs = F.broadcast(freqs)
        item_shingles = F.broadcast(item_shingles)
        item_weights = F.broadcast(item_weights)
        min_overlaps = F.broadcast(min_overlaps)

    candidates_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("item", "n_words", "offset")).alias("candidates")
    )
    if candidates.count() <= MAX_BROADCAST_ROWS:
        candidates_by_doc = F.broadcast(candidates_by_doc)
    # Most false positives share too few shingles with their item to be a leak, so filter them out before the shuffle.
    # The digest distinguishes different texts that have the same id.
    span_keys = ["doc_id", "item", "n_words", "offset", "digest"]
    spans = (
        documents.join(candidates_by_doc, "doc_id")
        .select("doc_id", _tokenize_text().alias("words"), "candidates")
        .select("doc_id", "words", F.inline("candidates"))
        .withColumn("words", F.slice("words", F.col("offset") + 1, 2 * n_words))
        .join(min_overlaps, "item")
        .withColumn(
            "shingles",
            F.transform(benchmark.phrases, lambda phrase: F.xxhash64(phrase)),
        )
        .filter(F.size(F.array_intersect("shingles", "own")) >= F.col("fewest") - 1e-6)
        .select(
            "doc_id",
            "item",
            "n_words",
            "offset",
            F.xxhash64("shingles").alias("digest"),
            "shingles",
        )
        .repartition(*span_keys)
        .distinct()
    )

    # Sweep line over passage starts: a shingle's weight is added at the first start whose passage includes it but not
    # its previous occurrence, and subtracted once the start moves past it. Running sums score all passages in one pass.
    prev_position = F.lag("position", default=-1).over(
        Window.partitionBy(*span_keys, "shingle").orderBy("position")
    )
    enter_event = F.struct(F.col("counts_from").alias("start"), weight.alias("change"))
    exit_event = F.struct((position + 1).alias("start"), (-weight).alias("change"))
    cumulative_window = Window.partitionBy(*span_keys).orderBy("start")
    passages = (
        spans.select(*span_keys, F.posexplode("shingles").alias("position", "shingle"))
        .withColumn(
            "counts_from",
            F.greatest(position + shingle_words - n_words, prev_position + 1),
        )
        .join(freqs, "shingle", "left")
        .join(item_shingles, ["item", "shingle"], "left")
        .select(*span_keys, "in_item", F.inline(F.array(enter_event, exit_event)))
        .filter(F.col("start") < n_words)
        .groupBy(*span_keys, "start")
        .agg(
            F.sum(F.when(F.col("in_item"), F.col("change")).otherwise(0.0)).alias(
                "shared_change"
            ),
            F.sum(F.when(F.col("in_item"), 0.0).otherwise(F.col("change"))).alias(
                "extra_change"
            ),
        )
        .select(
            "doc_id",
            "item",
            (F.col("offset") + F.col("start")).alias("first_word"),
            "n_words",
            F.sum("shared_change").over(cumulative_window).alias("shared_weight"),
            F.sum("extra_change").over(cumulative_window).alias("extra_weight"),
        )
    )
    return (
        passages.join(item_weights, "item")
        .withColumn(
            "similarity",
            F.round(
                F.col("shared_weight") / (F.col("item_weight") + F.col("extra_weight")),
                9,
            ),
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(
                F.struct(-F.col("similarity"), "first_word", "n_words", "similarity")
            ).alias("best")
        )
        .select(
            "doc_id", "item_id", "best.first_word", "best.n_words", "best.similarity"
        )
    )
