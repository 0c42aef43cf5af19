"""K-means clustering of embeddings, for balancing or pruning a corpus by topic.

Vectors are quantized to integers first. Integer sums are order-independent, so the clusters are deterministic
regardless of partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.vectors import is_finite_vector, to_list_array, to_matrix
from tillwise.sources.storage import ensure_checkpoint_dir

# The squared distance between two integer vectors within this norm fits in 63 bits.
MAX_VECTOR_NORM = 1.5e9
# Vectors per nearest-centroid search batch, sized to fit in the CPU cache.
BATCH_ROWS = 2048

ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long, compared int"


def embedding_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 40, rounds: int = 5
) -> DataFrame:
    """Assign each embedding to a cluster and report per-cluster inertia, total inertia and the centroid's hash."""
    ensure_checkpoint_dir(spark)
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    centroids = fit_centroids(embeddings_df, clusters, rounds)
    assignments_df = centroids.assign(embeddings_df).checkpoint()

    # One row per cluster, so the unpartitioned window and the broadcast both stay small.
    cluster_stats_df = (
        assignments_df.groupBy("cluster")
        .agg(F.sum("distance").alias("cluster_inertia"))
        .join(centroids.as_table(spark), "cluster")
        .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
        .withColumn(
            "centroid_sha256",
            F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256),
        )
    )
    return assignments_df.join(F.broadcast(cluster_stats_df), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def fit_centroids(
    df: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> Centroids:
    """Run Lloyd's algorithm on all ``vec_id, embedding`` rows, quantizing each component to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster ID, and updates each
    centroid to the floored mean of its vectors. Empty clusters keep their centroid. An iteration scans the table once
    and shuffles only each task's per-cluster partial sums, so skewed cluster sizes do not matter.

    Rows are dropped if the ID is null, or if the vector is null, does not have ``dimensions`` components or contains a
    null or non-finite value. Duplicate rows each count, and extra columns are ignored. With fewer vectors than
    ``clusters`` there is one centroid per vector, so empty input yields none. Raises ``ValueError`` if a vector's norm
    is large enough to overflow 64-bit distances; use a smaller ``scale`` in that case.
    """
    seed_rows = (
        _filter_valid_embeddings(df, dimensions)
        .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256), "embedding")
        .limit(clusters)
        .collect()
    )
    centroids = Centroids(
        _quantize(
            np.reshape([row.embedding for row in seed_rows], (-1, dimensions)), scale
        ),
        scale,
    )
    for _ in range(rounds):
        updated = centroids.move_to_means(df)
        if np.array_equal(updated.points, centroids.points):
            break
        centroids = updated
    return centroids


@dataclass(frozen=True)
class Centroids:
    """Integer centroids, one row of ``points`` per cluster, for vectors quantized as ``floor(scale * x)``."""

    points: np.ndarray
    scale: int

    def as_table(self, spark: SparkSession) -> DataFrame:
        table = pa.table(
            {
                "cluster": np.arange(len(self.points), dtype=np.int32),
                "centroid": to_list_array(self.points),
            }
        )
        return spark.createDataFrame(table, "cluster int, centroid array<long>")

    def assign(self, df: DataFrame) -> DataFrame:
        """Return ``vec_id, cluster, distance`` (squared) and the number of centroids ``compared`` per valid row."""

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, vectors in self._slabs(batches):
                labels, distances, comparisons = self.nearest(vectors)
                yield pa.record_batch(
                    {
                        "vec_id": ids,
                        "cluster": labels,
                        "distance": distances,
                        "compared": comparisons,
                    }
                )

        return _filter_valid_embeddings(df, self.points.shape[1]).mapInArrow(
            assign_batches, ASSIGNMENTS_SCHEMA
        )

    def move_to_means(self, df: DataFrame) -> Centroids:
        """Run one k-means iteration. Only one aggregate row per cluster and component is collected to the driver."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(self.points)
            sizes = np.zeros(len(self.points), np.int64)
            for _, vectors in self._slabs(batches):
                labels = self.nearest(vectors)[0]
                np.add.at(sums, labels, vectors)
                np.add.at(sizes, labels, 1)
            nonempty = np.flatnonzero(sizes)
            yield pa.record_batch(
                {
                    "cluster": nonempty,
                    "size": sizes[nonempty],
                    "sums": to_list_array(sums[nonempty]),
                }
            )

        totals = (
            _filter_valid_embeddings(df, self.points.shape[1])
            .mapInArrow(
                compute_partial_sums, "cluster long, size long, sums array<long>"
            )
            .select("cluster", "size", F.posexplode("sums").alias("component", "sum"))
            .groupBy("cluster", "component")
            .agg(F.sum("sum"), F.sum("size"))
            .toArrow()
        )
        cluster, component, total, size = (
            column.to_numpy() for column in totals.columns
        )
        points = self.points.copy()
        points[cluster, component] = total // size
        return Centroids(points, self.scale)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each integer vector's nearest centroid using equal-average equal-variance nearest neighbor search.

        Each vector is projected to its mean (along the diagonal) and standard deviation (distance from the diagonal).
        The distance between two projections is a lower bound on the true distance (Lee and Chen 1994; Baek, Jeon and
        Sung 1997). Centroids are scanned in order of their means, outward from the vector's own. The scan stops once
        the difference in means alone exceeds the best distance so far, and prunes any centroid whose combined lower
        bound does. Exact distances are computed for the rest.

        Returns the cluster ID, squared distance and number of exact distance computations for each vector.
        """
        means, stds = _mean_and_std(vectors)
        centroid_means, centroid_stds = _mean_and_std(self.points)
        mean_order = np.argsort(centroid_means, kind="stable")
        # Infinite sentinels stop the scan at either end.
        sorted_means = np.concatenate([[-np.inf], centroid_means[mean_order], [np.inf]])
        right = sorted_means.searchsorted(means)
        left = right - 1

        labels, comparisons = np.zeros((2, len(vectors)), np.int32)
        best_dist = np.full(len(vectors), np.iinfo(np.int64).max)
        active = np.arange(len(vectors))
        while len(active):
            left_gap = means[active] - sorted_means[left[active]]
            right_gap = sorted_means[right[active]] - means[active]
            next_index = np.where(left_gap <= right_gap, left[active], right[active])
            left[active] -= left_gap <= right_gap
            right[active] += left_gap > right_gap

            # The bounds are floats. The tolerance exceeds their rounding error at MAX_VECTOR_NORM, so no tie is pruned.
            mean_gap = np.minimum(left_gap, right_gap)
            radius = np.sqrt(best_dist[active]) + 1e-3
            in_radius = mean_gap <= radius
            active = active[in_radius]
            candidates = mean_order[next_index[in_radius] - 1]
            std_gap = stds[active] - centroid_stds[candidates]
            within_bound = np.hypot(mean_gap[in_radius], std_gap) <= radius[in_radius]

            rows = active[within_bound]
            candidates = candidates[within_bound]
            diff = vectors[rows] - self.points[candidates]
            sq_dist = np.einsum("ij,ij->i", diff, diff)
            is_better = (sq_dist < best_dist[rows]) | (
                (sq_dist == best_dist[rows]) & (candidates < labels[rows])
            )
            labels[rows[is_better]], best_dist[rows[is_better]] = (
                candidates[is_better],
                sq_dist[is_better],
            )
            comparisons[rows] += 1
        return labels, best_dist, comparisons

    def _slabs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                chunk = batch.slice(start, BATCH_ROWS)
                yield chunk["vec_id"], _quantize(
                    to_matrix(chunk["embedding"]), self.scale
                )


def _filter_valid_embeddings(df: DataFrame, dimensions: int) -> DataFrame:
    is_valid = (
        F.col("vec_id").isNotNull()
        & (F.size("embedding") == dimensions)
        & is_finite_vector("embedding")
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if (np.linalg.norm(scaled, axis=1) > MAX_VECTOR_NORM).any():
        raise ValueError(
            f"At a scale of {scale}, a vector is too long for distances of 64 bits. Choose a smaller one."
        )
    return scaled.astype(np.int64)


def _mean_and_std(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each vector's components, scaled to Euclidean distance units."""
    sqrt_dim = math.sqrt(vectors.shape[1])
    return vectors.mean(axis=1) * sqrt_dim, vectors.std(axis=1) * sqrt_dim
