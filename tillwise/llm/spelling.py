"""Map rare spellings in a corpus to more frequent words at edit distance 1."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.storage import checkpoint_with_size_hint, ensure_checkpoint_dir

# A word is a sequence of ASCII letters and characters in U+00C0-U+00FF, which covers the Latin-1 accented letters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Approximate maximum letters per bundle of blocks sent to Python, and words per matrix multiplication batch.
LETTERS_PER_BUNDLE = 1_000_000
BATCH_WORDS = 128

NEAR_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary, mapping each likely misspelling to its more frequent form."""
    return group_spelling_variants(
        split_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )


def split_words(documents: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Tokenize the full ``text`` into one ``doc_id, word`` row per occurrence, lowercasing only A-Z.

    Null or empty texts produce no rows. Duplicate rows and rows with a null ID are tokenized like any other.
    """
    token = F.col("run")
    # lower() is much faster than translate() and is equivalent on pure ASCII.
    lowercased = F.when(
        F.octet_length(token) == F.length(token), F.lower(token)
    ).otherwise(F.translate(token, string.ascii_uppercase, string.ascii_lowercase))
    tokens = documents.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    return tokens.select("doc_id", lowercased.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    block_words: int = 2048,
) -> DataFrame:
    """Count the occurrences of each ``word`` and map spelling variants to their more frequent form.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Two words are
    neighbours if they differ by exactly one code point insertion, deletion or substitution. A word's ``form`` is its
    most frequent neighbour (ties broken by code point order), provided that neighbour occurs at least ``min_ratio``
    times as often. Its ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Returns ``word, form, root, n, n_near, form_n``, one row per word; ``form`` and ``form_n`` may be null. Word length
    is unbounded. Null words and extra columns are ignored, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"min_ratio must exceed 1, or two words could be each other's form; it is {min_ratio}."
        )
    ensure_checkpoint_dir(occurrences.sparkSession)
    word_counts = (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
        .checkpoint()
    )

    symmetric_pairs = F.array(
        F.struct(
            F.col("word"),
            (-F.col("other_n")).alias("rarity"),
            F.col("other").alias("near"),
        ),
        F.struct(
            F.col("other").alias("word"),
            (-F.col("n")).alias("rarity"),
            F.col("word").alias("near"),
        ),
    )
    neighbours = (
        find_near_word_pairs(word_counts, block_words)
        .select(F.inline(symmetric_pairs))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct("rarity", "near")).alias("commonest"),
        )
    )
    is_variant = -F.col("commonest.rarity") >= min_ratio * F.col("n")
    forms = word_counts.join(neighbours, "word", "left").select(
        "word",
        F.when(is_variant, F.col("commonest.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, -F.col("commonest.rarity")).alias("form_n"),
    )
    forms = forms.checkpoint()

    roots = _resolve_roots(
        forms.filter(F.col("form").isNotNull()).select(
            "word", F.col("form").alias("root")
        )
    )
    return forms.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_near_word_pairs(word_counts: DataFrame, block_words: int = 2048) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word, n, other, other_n``, given distinct ``word, n`` rows.

    A single edit moves a word's letter count vector by a squared distance of at most 2. Words of adjacent lengths are
    grouped into blocks, pairwise distances are computed from the Gram matrix of each block's letter counts, and
    candidates within that threshold are verified letter by letter. ``block_words`` limits the block size; it affects
    performance but not the result.
    """
    total_letters = word_counts.agg(F.sum(F.length("word"))).first()[0] or 0
    # Each word is replicated about four times: two lengths, and usually two blocks per length.
    n_bundles = max(math.ceil(4 * total_letters / LETTERS_PER_BUNDLE), 1)
    return (
        _assign_blocks(word_counts, block_words)
        .withColumn("bundle", F.pmod("block", F.lit(n_bundles)))
        .groupBy("length", "bundle")
        .applyInArrow(_find_pairs_in_bundle, NEAR_PAIRS_SCHEMA)
    )


def _assign_blocks(word_counts: DataFrame, block_words: int) -> DataFrame:
    """Assign words to blocks of bounded size so that each pair at edit distance 1 belongs to exactly one block.

    A block holds words of ``length`` and ``length + 1`` and covers the pairs whose first mismatch is at a position from
    ``first`` to ``last``, initially the full range. An oversized block is split by halving that range and partitioning
    each half by the prefix and suffix outside it, which a matching pair must share. This avoids an all-pairs comparison
    of words with a long common stem. The size of a single-position block is bounded by the alphabet size.
    """
    length = F.col("length")
    first = F.col("first")
    last = F.col("last")
    word_length = F.length("word")
    rows = word_counts.select(
        "word", "n", F.explode(F.array(word_length - 1, word_length)).alias("length")
    )
    rows = rows.filter(length >= 0).withColumns({"first": F.lit(0), "last": length})

    block_key = F.xxhash64(
        length, first, last, F.left("word", first), F.right("word", length - last - 1)
    )
    middle = F.shiftright(first + last, 1)
    halves = F.array(
        F.struct(first, middle.alias("last")),
        F.struct((middle + 1).alias("first"), last),
    )
    assigned_dfs = []
    while True:
        rows = rows.withColumn("block", block_key)
        sizes = rows.filter(first < last).groupBy("block").count()
        oversized = checkpoint_with_size_hint(
            sizes.filter(F.col("count") > block_words).select("block"), for_join=True
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, rows)
        assigned_dfs.append(rows.join(oversized, "block", "left_anti"))
        rows = rows.join(oversized, "block", "left_semi").select(
            "word", "n", "length", F.inline(halves)
        )


def _find_pairs_in_bundle(bundle: pa.Table) -> pa.Table:
    bundle = bundle.sort_by("block")
    length = bundle["length"][0].as_py()
    words = bundle["word"].to_pylist()
    block, first, last = (
        bundle[name].to_numpy() for name in ("block", "first", "last")
    )
    is_long = np.fromiter(map(len, words), np.int64) > length
    letters = np.array(words, f"U{length + 1}").view(np.uint32).reshape(len(words), -1)

    matches = [np.zeros((2, 0), np.int64)]
    for left, right in _find_letter_count_candidates(letters, block, is_long):
        position, is_match = _check_single_edits(
            letters[left], letters[right], is_long[right]
        )
        is_match &= (first[left] <= position) & (position <= last[left])
        matches.append(np.stack([left[is_match], right[is_match]]))
    left, right = (
        bundle.select(["word", "n"]).take(indices) for indices in np.hstack(matches)
    )
    return pa.table(
        [*left.columns, *right.columns], names=["word", "n", "other", "other_n"]
    )


def _find_letter_count_candidates(
    letters: np.ndarray, block: np.ndarray, is_long: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs from the same block whose letter counts have a squared distance of at most 2.

    Rows must be sorted by block. The left word of a pair is always a short one; pairs of long words are handled by the
    blocks for the next length.
    """
    n_words, width = letters.shape
    alphabet, letter_ids = np.unique(letters, return_inverse=True)
    flat_indices = np.arange(n_words)[:, None] * len(alphabet) + letter_ids.reshape(
        n_words, width
    )
    is_letter = np.arange(width) < (width - 1 + is_long)[:, None]
    counts = np.bincount(
        flat_indices[is_letter], minlength=n_words * len(alphabet)
    ).reshape(n_words, -1)
    # Single precision is exact for integers up to 2^24.
    counts = counts.astype(np.float32 if 2 * width**2 < 2**24 else np.float64)
    sq_norms = np.einsum("ij,ij->i", counts, counts)

    short_rows = np.flatnonzero(~is_long)
    for rows in (
        short_rows[start : start + BATCH_WORDS]
        for start in range(0, len(short_rows), BATCH_WORDS)
    ):
        span = slice(
            block.searchsorted(block[rows[0]]),
            block.searchsorted(block[rows[-1]], "right"),
        )
        sq_distances = (
            sq_norms[rows, None] + sq_norms[span] - 2 * counts[rows] @ counts[span].T
        )
        left, right = np.divmod(
            np.flatnonzero(sq_distances <= 2), sq_distances.shape[1]
        )
        left, right = rows[left], right + span.start
        pairs = np.stack([left, right])[
            :, (block[left] == block[right]) & (is_long[right] | (left < right))
        ]
        yield from np.array_split(
            pairs, 1 + pairs.shape[1] * width // LETTERS_PER_BUNDLE, axis=1
        )


def _check_single_edits(
    left: np.ndarray, right: np.ndarray, is_insertion: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first mismatch position of each padded pair of distinct words, and whether they are one edit apart."""
    mismatches = left != right
    mismatches[:, -1] = True
    position = mismatches.argmax(axis=1)
    indices = np.arange(left.shape[1] - 1)
    substitution_diffs = mismatches[:, :-1] & (indices > position[:, None])
    insertion_diffs = (left[:, :-1] != right[:, 1:]) & (indices >= position[:, None])
    return position, ~np.where(
        is_insertion[:, None], insertion_diffs, substitution_diffs
    ).any(axis=1)


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each word's final ``root`` by pointer jumping. Each iteration doubles the path length covered."""
    while True:
        jump_metrics = Observation()
        edges = (
            edges.join(edges.toDF("root", "onward"), "root", "left")
            .observe(jump_metrics, F.count("onward").alias("made"))
            .select("word", F.coalesce("onward", "root").alias("root"))
            .checkpoint()
        )
        if not jump_metrics.get["made"]:
            return edges
