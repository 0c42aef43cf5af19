import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillwise.llm import clustering

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "cluster": pa.string()}
)


def brute_force_clusters(
    path: str, num_clusters: int = 40, num_iterations: int = 5
) -> list[tuple]:
    """Run a reference k-means that compares every vector with every centroid using exact Python integers."""
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in pq.read_table(path).to_pylist()
        if row["vec_id"] is not None
        and len(row["embedding"] or []) == 64
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    rows_by_hash = sorted(
        rows, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest()
    )
    centroids = [vector for _, vector in rows_by_hash[:num_clusters]]

    def assign_clusters():
        return [
            min(
                (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
                for n, centroid in enumerate(centroids)
            )
            for _, vector in rows
        ]

    for _ in range(num_iterations):
        assignments = assign_clusters()
        for cluster_id in range(len(centroids)):
            if members := [
                vector
                for (_, vector), (_, cluster) in zip(rows, assignments)
                if cluster == cluster_id
            ]:
                centroids[cluster_id] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
    assignments = assign_clusters()
    inertias = [
        sum(distance for distance, cluster in assignments if cluster == n)
        for n in range(len(centroids))
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return sorted(
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for (vec_id, _), (distance, cluster) in zip(rows, assignments)
    )


def write_embeddings(data_dir, rows: list[tuple]) -> str:
    rows = [
        {"vec_id": vec_id, "embedding": vector, "cluster": "extra"}
        for vec_id, vector in rows
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "embeddings.parquet")
    return f"{data_dir}/embeddings.parquet"


def test_sample_clusters_match_brute_force(spark, medium_dir):
    rows = clustering.embedding_clusters(spark, medium_dir).collect()

    assert sorted(rows) == brute_force_clusters(f"{medium_dir}/embeddings.parquet")


@pytest.mark.parametrize("usable", [0, 3, 300])
def test_ties_duplicates_and_invalid_rows_match_brute_force(spark, tmp_path, usable):
    # Use few distinct vectors to force duplicate centroids, tied distances and empty clusters.
    rng = np.random.default_rng(0)
    rows = [
        (vec_id - 5, [*rng.integers(-1, 2, 3) / 256, *[-0.3] * 61])
        for vec_id in range(usable)
    ]
    invalid = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *[[0.5] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)],
    ]
    path = write_embeddings(
        tmp_path, [*rows, *rows[:2], *enumerate(invalid, 1000), (None, [0.5] * 64)]
    )

    result = clustering.embedding_clusters(spark, str(tmp_path))

    assert sorted(result.collect()) == brute_force_clusters(path)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


@pytest.mark.parametrize("spread", [2, 1000, 10**7])
def test_nearest_centroid_search_is_exact_and_prunes_most_centroids_by_mean(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (3000, 8)) + rng.integers(
        -20 * spread, 20 * spread, (3000, 1)
    )
    centroids = np.vstack([vectors[:60], vectors[:60:3]])

    cluster, distance, num_comparisons = clustering.Centroids(centroids, 1).nearest(
        vectors
    )

    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == distances.argmin(axis=1)).all() and (
        distance == distances.min(axis=1)
    ).all()
    assert num_comparisons.mean() < len(centroids) / 10


def test_deviation_bound_prunes_centroids_with_equal_mean():
    centroids = np.array([[-n, n] for n in range(0, 1000, 10)])

    cluster, _, num_comparisons = clustering.Centroids(centroids, 1).nearest(
        np.array([[-1, 1]])
    )

    assert (cluster[0], num_comparisons[0]) == (0, 1)


def test_centroids_are_independent_of_partitioning(spark, medium_dir):
    embeddings = spark.read.parquet(f"{medium_dir}/embeddings.parquet")

    baseline, repartitioned = (
        clustering.fit_centroids(df, 7, 2)
        for df in (embeddings, embeddings.repartition(5))
    )

    assert (baseline.points == repartitioned.points).all()


def test_raises_when_vector_norm_is_too_large_for_exact_distances(spark, tmp_path):
    write_embeddings(tmp_path, [(1, [3e38] * 64)])

    with pytest.raises(ValueError, match="too long"):
        clustering.embedding_clusters(spark, str(tmp_path))
