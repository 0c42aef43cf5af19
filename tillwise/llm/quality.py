"""Score document quality from a small labelled set by co-training a text classifier and a metadata classifier."""

from __future__ import annotations

import logging
import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.storage import new_scratch_dir

log = logging.getLogger(__name__)

VIEWS = ("text", "metadata")
# Each view has a few dense features and a set of hashed tokens: words for text, source and language for metadata.
TOKEN_BUCKETS = 2**18
FEATURES_SCHEMA = (
    "doc_id long, blank boolean, text_measures array<float>, text_tokens array<int>, "
    "metadata_measures array<float>, metadata_tokens array<int>"
)
# Process rows in batches to bound the size of temporary arrays.
BATCH_ROWS = 1000
CALIBRATION_FOLDS = 5
L2_PENALTY = 0.02
# Minimum ratio of a class's predicted odds to its prior odds for a prediction to become a pseudo-label.
MIN_LIFT = 3

# Each ASCII punctuation mark is its own character class. Unclassified bytes, such as non-Latin text, are not counted.
CHARACTER_CLASSES = [string.ascii_uppercase, string.digits, *string.punctuation]
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for members in CHARACTER_CLASSES] for byte in range(256)],
    np.float64,
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality scores and a ``kept`` flag for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(documents, labels)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    exchanges: int = 3,
    labels_per_exchange: int = 1000,
    min_confidence: float = 0.9,
    min_score: float = 0.5,
) -> DataFrame:
    """Co-train two logistic models (Blum and Mitchell, 1998) on ``labels`` (``doc_id, quality``) and score all rows.

    The text model uses word, character, layout and repetition features from ``text``. The metadata model uses only
    ``source``, ``lang`` and ``n_chars``. Both are first trained on a deterministic sample of at most ``max_labelled``
    labelled documents. In each of the ``exchanges`` rounds, each model scores all unlabelled documents and its most
    confident predictions become pseudo-labels for the other. The pseudo-label quota is stratified by class and grows
    by ``labels_per_exchange`` per round, up to the number of true labels. Confidence is calibrated on out-of-fold
    predictions for the true labels and must exceed the class prior by ``MIN_LIFT`` in odds, so an uninformative view
    produces no pseudo-labels. Finally, both views are recalibrated and blended to minimize log loss on the true labels.

    Returns ``doc_id, text_score, metadata_score, score, kept`` for each input row. Texts are never truncated, and null
    or blank texts score 0. If either class is missing from the labels (e.g. the table is empty), training is skipped
    and all non-blank texts score 1. Null metadata is treated as its own category, null labels are ignored, and
    conflicting labels resolve to the maximum. Rows are not filtered or deduplicated, empty input gives empty output,
    and extra columns are ignored.
    """
    spark = documents.sparkSession
    features_dir = new_scratch_dir(spark, "quality_features")
    metadata_tokens = [
        F.pmod(F.hash(F.lit(name), name), F.lit(TOKEN_BUCKETS))
        for name in ("source", "lang")
    ]
    documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.array(F.log1p(F.greatest("n_chars", F.lit(0))) / 10)
        .cast("array<float>")
        .alias("metadata_measures"),
        F.array(*metadata_tokens).alias("metadata_tokens"),
    ).mapInArrow(_extract_features, FEATURES_SCHEMA).write.parquet(features_dir)
    features = spark.read.schema(FEATURES_SCHEMA).parquet(features_dir)

    labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
    )
    non_blank = features.filter(~F.col("blank"))
    sample = (
        non_blank.select("doc_id")
        .join(labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    # Avoid copying the sample on the driver: sort it before collecting, and hold out folds with zero sample weights.
    labelled = (
        non_blank.join(F.broadcast(sample), "doc_id")
        .dropDuplicates(["doc_id"])
        .orderBy("doc_id")
        .toArrow()
    )
    y_true = labelled["label"].to_numpy().astype(float)
    if len(set(y_true)) < 2:
        score = (~F.col("blank")).cast("double")
        scores = {name: score for name in ("text_score", "metadata_score", "score")}
        return features.withColumns(scores).select(
            "doc_id", *scores, (score >= min_score).alias("kept")
        )

    pseudo_labelled, weights = dict.fromkeys(VIEWS, labelled[:0]), dict.fromkeys(VIEWS)

    def fit(view: str, train_mask: np.ndarray | bool = True) -> np.ndarray:
        rows = pa.concat_tables(
            [
                labelled,
                pseudo_labelled[view]
                .select(labelled.column_names)
                .cast(labelled.schema),
            ]
        )
        sample_weight = np.ones(len(rows))
        sample_weight[: len(labelled)] = train_mask
        # Arrow's memory pool would otherwise retain the memory used by earlier rounds' pseudo-labels.
        pa.default_memory_pool().release_unused()
        return fit_logistic(
            DesignMatrix.of(rows, view),
            rows["label"].to_numpy(),
            weights[view],
            sample_weight,
        )

    # Platt scaling smooths the targets away from 0 and 1, which keeps the calibration finite for separable classes.
    targets = np.where(
        y_true == 1,
        (y_true.sum() + 1) / (y_true.sum() + 2),
        1 / ((1 - y_true).sum() + 2),
    )
    folds = np.argsort(np.argsort(y_true, kind="stable")) % CALIBRATION_FOLDS

    def calibrate(view: str) -> tuple[Column, np.ndarray]:
        """Return the view's calibrated log-odds as a column, plus the out-of-fold values for the labelled sample."""
        margin = np.zeros(len(y_true))
        for fold in np.unique(folds):
            margin[folds == fold] = DesignMatrix.of(labelled, view).times(
                fit(view, folds != fold)
            )[folds == fold]
        slope, intercept = fit_logistic(DesignMatrix.dense(margin[:, None]), targets)[
            :2
        ].tolist()
        if slope <= 0:
            slope, intercept = 0.0, prior_log_odds
        return (slope * F.col(view) + intercept).alias(view), slope * margin + intercept

    prior_log_odds, min_margin = (
        math.log(prob / (1 - prob)) for prob in (y_true.mean(), min_confidence)
    )
    weights = {view: fit(view) for view in VIEWS}
    confidences = [calibrate(view)[0] for view in VIEWS]
    for exchange in range(1, exchanges + 1):
        margins = (
            _compute_margins(non_blank, weights)
            .select("doc_id", *confidences)
            .checkpoint()
        )
        margins = margins.join(labels, "doc_id", "left_anti")
        quota = exchange * min(labels_per_exchange, len(y_true) // exchanges)
        confident_dfs = [
            margins.filter(
                sign * F.col(teacher)
                >= max(min_margin, sign * prior_log_odds + math.log(MIN_LIFT))
            )
            .orderBy((sign * F.col(teacher)).desc(), "doc_id")
            .limit(math.ceil(quota * np.mean(y_true == label)))
            .select(
                "doc_id", F.lit(teacher).alias("teacher"), F.lit(label).alias("label")
            )
            for teacher in VIEWS
            for label, sign in ((0, -1), (1, 1))
        ]
        pseudo_labels = (
            non_blank.join(
                F.broadcast(reduce(DataFrame.unionByName, confident_dfs)), "doc_id"
            )
            .dropDuplicates(["doc_id", "teacher"])
            .toArrow()
            .sort_by("doc_id")
        )
        pseudo_labelled = {
            view: pseudo_labels.filter(pseudo_labels["teacher"].to_numpy() != view)
            for view in VIEWS
        }
        weights = {view: fit(view) for view in VIEWS}
    log.info(
        "The text view was taught %d pseudo-labels and the metadata view %d.",
        *map(len, pseudo_labelled.values()),
    )

    calibrated, out_of_fold = zip(*map(calibrate, VIEWS))
    # Use a weighted mean of the log-odds, since an unconstrained regression could give a view a negative weight.
    # Allow a weight of zero, since an uninformative view would only bias every score toward the majority class.
    weight_grid = np.linspace(0, 1, 11)
    blends = np.outer(weight_grid, out_of_fold[0]) + np.outer(
        1 - weight_grid, out_of_fold[1]
    )
    text_weight = float(
        weight_grid[(np.logaddexp(0, blends) - targets * blends).sum(axis=1).argmin()]
    )

    log_odds = {
        "text_score": calibrated[0],
        "metadata_score": calibrated[1],
        "score": text_weight * calibrated[0] + (1 - text_weight) * calibrated[1],
    }
    scores = {
        name: F.when(F.col("blank"), 0.0).otherwise(1 / (1 + F.exp(-logit)))
        for name, logit in log_odds.items()
    }
    scored = _compute_margins(features, weights).withColumns(scores)
    return scored.select("doc_id", *scores, (F.col("score") >= min_score).alias("kept"))


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text features up front so that the raw text is read only once."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in (
        chunk.slice(start, BATCH_ROWS)
        for chunk in batches
        for start in range(0, len(chunk), BATCH_ROWS)
    ):
        text_stats, tokens = [], []
        for text in (value.as_py() for value in batch["text"]):
            word_hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, text.lower().split()), np.int64
            )
            buckets = np.sort((word_hashes % TOKEN_BUCKETS).astype(np.int32))
            tokens.append(
                np.concatenate([buckets[:1], buckets[1:][buckets[1:] != buckets[:-1]]])
            )
            text_stats.append(
                _compute_text_stats(text, word_hashes, compressor).astype(np.float32)
            )
        columns = {
            "doc_id": batch["doc_id"],
            "blank": pa.array([not len(doc_tokens) for doc_tokens in tokens]),
            "text_measures": pa.array(text_stats, pa.list_(pa.float32())),
            "text_tokens": pa.array(tokens, pa.list_(pa.int32())),
        }
        yield pa.record_batch(
            columns
            | {name: batch[name] for name in ("metadata_measures", "metadata_tokens")}
        )


def _compute_text_stats(
    text: bytes, word_hashes: np.ndarray, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    """Compute character class frequencies and repetition and layout features, smoothed for very short texts."""
    char_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_CLASS_MATRIX
    )
    trigrams = np.sort(
        (word_hashes[:-2] * 8191 + word_hashes[1:-1]) * 8191 + word_hashes[2:]
    )
    repeat_rates = [
        np.count_nonzero(ids[1:] == ids[:-1]) / (len(word_hashes) + 3)
        for ids in (word_hashes, trigrams)
    ]
    lines = text.splitlines()
    layout = [
        math.log1p(len(lines)) / 10,
        math.log((len(text) + 30) / (len(word_hashes) + 5)),
        sum(not line.rstrip().endswith((b".", b"?")) for line in lines if line)
        / (len(lines) + 1),
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        max(1 - 3 * len(compressor.compress(text)) / (len(text) + 1), 0),
    ]
    return np.concatenate(
        [np.sqrt(char_counts / (len(text) + 30)) * 2, repeat_rates, layout]
    )


def _compute_margins(
    features: DataFrame, weights: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return ``doc_id, blank`` and one log-odds column per view, named after the view."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = {
                view: DesignMatrix.of(pa.table(batch), view).times(weights[view])
                for view in VIEWS
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "blank": batch["blank"], **margins}
            )

    return features.mapInArrow(
        score_batches, "doc_id long, blank boolean, text double, metadata double"
    )


@dataclass(frozen=True)
class DesignMatrix:
    """Sparse matrix with one row per document: dense ``measures``, an intercept, then one column per token bucket.

    Tokens stay in their Arrow buffers, stored as batches of rows in ``slabs``. Each row's token features are scaled to
    an L2 norm of about 0.2, regardless of the token count. Only blank texts have no tokens.
    """

    measures: np.ndarray
    slabs: list[pa.ListArray]

    @classmethod
    def dense(cls, measures: np.ndarray) -> DesignMatrix:
        return cls(np.column_stack([measures, np.ones(len(measures))]), [])

    @classmethod
    def of(cls, table: pa.Table, view: str) -> DesignMatrix:
        measures = (
            table[f"{view}_measures"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        return cls(
            cls.dense(measures).measures,
            [batch[f"{view}_tokens"] for batch in table.to_batches(BATCH_ROWS)],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        n_dense = self.measures.shape[1]
        products = self.measures @ weights[:n_dense]
        for rows, tokens, sizes, scales in self._filled_rows():
            products[rows] += scales * np.add.reduceat(
                weights[n_dense:].take(tokens), sizes.cumsum() - sizes
            )
        return products

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        products = np.concatenate([row_values @ self.measures, np.zeros(TOKEN_BUCKETS)])
        for rows, tokens, sizes, scales in self._filled_rows():
            np.add.at(
                products[-TOKEN_BUCKETS:],
                tokens,
                (row_values[rows] * scales).repeat(sizes),
            )
        return products

    def _filled_rows(self) -> Iterator[tuple[np.ndarray, ...]]:
        offset = 0
        for batch in self.slabs:
            sizes = batch.value_lengths().to_numpy()
            rows = np.flatnonzero(sizes)
            yield offset + rows, batch.flatten().to_numpy(), sizes[rows], 0.2 / np.sqrt(
                sizes[rows] + 1
            )
            offset += len(batch)


def fit_logistic(
    matrix: DesignMatrix,
    targets: np.ndarray,
    init: np.ndarray | None = None,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to a bounded sample using truncated Newton (Newton-CG).

    ``sample_weight`` gives the weight of each row; rows with zero weight are excluded.
    """

    def loss(weights: np.ndarray) -> float:
        logits = matrix.times(weights)
        return (
            np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = (
        np.zeros(matrix.measures.shape[1] + TOKEN_BUCKETS) if init is None else init
    )
    while True:
        predicted = (1 + np.tanh(matrix.times(weights) / 2)) / 2
        gradient = (
            matrix.transposed_times(sample_weight * (predicted - targets))
            + L2_PENALTY * weights
        )
        curvature = sample_weight * predicted * (1 - predicted)
        step = np.zeros_like(weights)
        residual = gradient
        direction = gradient
        while (residual_sq_norm := residual @ residual) > 0.01 * (gradient @ gradient):
            hessian_product = (
                matrix.transposed_times(curvature * matrix.times(direction))
                + L2_PENALTY * direction
            )
            step_size = residual_sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / residual_sq_norm * direction
        if gradient @ step < 1e-3:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
