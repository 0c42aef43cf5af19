"""Near-duplicate detection for embeddings, using one HNSW index per shard of the vectors."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.duplicates import connected_components
from tillwise.llm.vectors import is_finite_vector, to_matrix
from tillwise.sources.storage import checkpoint_with_size_hint, ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Higher-dimensional vectors get smaller shards, so that task memory does not depend on the embedding model.
MAX_SHARD_COMPONENTS = 2**23
# One pass shuffles at most twice this many copies of the indexes, regardless of the shard count.
OFFSETS_PER_PASS = 8
TASKS_PER_CORE = 16
# Number of searches run in one vectorized batch.
BATCH_ROWS = 256
# The indexes use single precision, so they also return candidates within this tolerance of the threshold.
ROUNDING_TOLERANCE = 1e-4

SHARD_LINKS_SCHEMA = "node long, links long, root long, beam long, recall double"


@dataclass(frozen=True)
class GraphSearch:
    """The cosine similarity ``threshold`` for linking two vectors, and the HNSW build and search parameters.

    A shard holds at most about ``shard_size`` vectors. Each vector selects ``neighbours`` of its ``build_beam`` nearest
    candidates. The beam width starts at ``first_beam`` and doubles until ``audit_size`` queries reach ``min_recall``.
    Every pair is searched in both directions, so far fewer links are missed than with a single search.
    """

    threshold: float = 0.95
    shard_size: int = 16_384
    neighbours: int = 16
    build_beam: int = 32
    first_beam: int = 8
    min_recall: float = 0.98
    audit_size: int = 256


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest id in its connected component."""
    return group_similar_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), GraphSearch(threshold)
    )


def group_similar_vectors(
    embeddings: DataFrame, config: GraphSearch = GraphSearch()
) -> DataFrame:
    """Link ``vec_id, embedding`` rows whose cosine similarity reaches the threshold, and label connected components.

    Identical vectors are deduplicated into one node. Nodes are hash-partitioned into shards, which spreads a large
    cluster of near duplicates across all of them, and each shard gets an HNSW index. Each pair of shards is then
    processed in a task, where each shard's vectors query the other's index with a beam width whose recall has been
    checked against brute force. Candidates are verified in double precision. The task emits only a count and one edge
    per node, not the pairs, and Spark merges the edges into components. Because every vector queries every shard, the
    cost grows with the number of vectors times the number of shards.

    Returns ``vec_id, n_links, component_id, kept`` per row; the smallest id in a component is its id and is kept. A
    vector that is null, empty or zero, or has a null or non-finite element, has no links, and vectors of different
    lengths never link. Duplicate rows are all returned and count as duplicates. Rows with a null id are dropped, other
    columns are ignored and an empty input returns no rows.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vectors = embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    is_valid = is_finite_vector("embedding") & (
        (F.array_min("embedding") < 0) | (F.array_max("embedding") > 0)
    )
    nodes = (
        vectors.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .checkpoint()
    )

    shard_links = _search_all_shards(nodes, config)
    max_beam, min_recall = shard_links.agg(F.max("beam"), F.min("recall")).first()
    log.info(
        "The widest beam was %s, and the lowest recall in an audit %s.",
        max_beam,
        min_recall,
    )

    edges = shard_links.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("other")
    )
    components = nodes.join(
        shard_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).join(
        connected_components(checkpoint_with_size_hint(edges.distinct())),
        "node",
        "left",
    )
    # The rebalance hint gives this side its own shuffle, so that the join can split a skewed key (a frequent vector).
    linked = vectors.filter(is_valid).join(components.hint("rebalance"), "embedding")
    component_id = F.coalesce("component", "node", "vec_id")
    return linked.unionByName(
        vectors.filter(~is_valid), allowMissingColumns=True
    ).select(
        "vec_id",
        (
            F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def _search_all_shards(nodes: DataFrame, config: GraphSearch) -> DataFrame:
    """Build and checkpoint the indexes, then compare each shard once with itself and with every other shard."""
    spark = nodes.sparkSession
    nodes = nodes.withColumn("dimensions", F.size("embedding"))
    capacity = F.least(
        F.lit(config.shard_size), F.ceil(MAX_SHARD_COMPONENTS / F.col("dimensions"))
    )
    shard_counts = nodes.groupBy("dimensions").agg(
        F.ceil(F.count("*") / capacity).alias("shards")
    )
    shard_counts = checkpoint_with_size_hint(shard_counts, for_join=True)
    max_shards = shard_counts.agg(F.max("shards")).first()[0] or 1
    max_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism

    def build_index(members: pa.Table) -> pa.Table:
        return _HnswShard.build(members, config)

    def link_shard_pair(members: pa.Table) -> pa.Table:
        shard_ids = sorted(members["shard"].unique().to_pylist())
        return _link_shards(
            [
                _HnswShard(members.filter(pc.field("shard") == i), config)
                for i in shard_ids
            ]
        )

    # Shards are compute-heavy but small in bytes, so they are partitioned evenly instead of coalesced by size.
    shard = F.col("shard")
    n_shards = F.col("shards")
    offset = F.col("offset")
    members = nodes.join(shard_counts, "dimensions").withColumn(
        "shard", F.pmod(F.xxhash64("node"), n_shards).cast("int")
    )
    indexes = (
        members.repartitionById(min(max_shards, max_tasks), "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(
            build_index,
            f"{members.schema.toDDL()}, place long, neighbours array<array<int>>",
        )
        .checkpoint()
    )

    # For each offset up to half the shard count, pair a shard with those at +offset and -offset, modulo the count.
    # If these are the same shard, the pair is processed only once.
    pass_results = []
    for first_offset in range(0, max_shards // 2 + 1, OFFSETS_PER_PASS):
        offsets = range(
            first_offset, min(first_offset + OFFSETS_PER_PASS, max_shards // 2 + 1)
        )
        pass_results.append(
            indexes.withColumn("offset", F.explode(F.lit(list(offsets))))
            .withColumn(
                "host",
                F.explode(
                    F.array_distinct(F.array(shard, F.pmod(shard - offset, n_shards)))
                ),
            )
            .filter(
                (2 * offset < n_shards)
                | ((2 * offset == n_shards) & (F.col("host") < offset))
            )
            .withColumn(
                "meeting",
                ((offset - first_offset) * n_shards + F.col("host")).cast("int"),
            )
            .repartitionById(min(len(offsets) * max_shards, max_tasks), "meeting")
            .groupBy("meeting", "dimensions")
            .applyInArrow(link_shard_pair, SHARD_LINKS_SCHEMA)
            .checkpoint()
        )
    return reduce(DataFrame.union, pass_results)


def _link_shards(shards: list[_HnswShard]) -> pa.Table:
    """Count the links between two shards, or within one, and map each linked node to its component's ``root``."""
    left, right = shards[0], shards[-1]
    forward = right.matches(left.unit)
    backward = forward if left is right else left.matches(right.unit)
    # The beam width caps the matches per query, so a row with a saturated beam falls back to a brute-force scan.
    scan_left, scan_right = forward.crowded, backward.crowded
    if left is right:
        # Also scan any row that did not find itself in its own index, since that shows its search failed.
        query, row = forward.pairs
        scan_left = scan_right = forward.crowded | ~np.isin(
            np.arange(len(left.unit)), query[query == row]
        )

    def iter_verified_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pairs = np.unique(np.hstack([forward.pairs, backward.pairs[::-1]]), axis=1)
        pairs = pairs[:, ~scan_left[pairs[0]] & ~scan_right[pairs[1]]]
        for left_idx, right_idx in (
            pairs[:, batch] for batch in _slabs(pairs.shape[1])
        ):
            is_match = (
                np.einsum("ij,ij->i", left.unit[left_idx], right.unit[right_idx])
                >= left.search.threshold
            )
            yield left_idx[is_match], right_idx[is_match]
        yield from right.scan(left.unit, np.flatnonzero(scan_left))
        for right_idx, left_idx in left.scan(right.unit, np.flatnonzero(scan_right)):
            yield left_idx[~scan_left[left_idx]], right_idx[~scan_left[left_idx]]

    ids, copies = (
        np.concatenate([shard.members[name] for shard in shards])
        for name in ("node", "copies")
    )
    link_counts = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    for left_idx, right_idx in iter_verified_pairs():
        # The right shard's rows are indexed after the left's. Within a single shard, each pair appears in both orders.
        right_idx = right_idx + len(ids) - len(right.unit)
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
        np.add.at(link_counts, left_idx, copies[right_idx])
        np.add.at(link_counts, right_idx, copies[left_idx])
        _union_groups(root, left_idx, right_idx)

    # Always emit the first row, so that a shard pair without links still reports its beam width and recall.
    out_idx = np.union1d(np.flatnonzero(link_counts), [0])
    metrics = {
        "beam": max(forward.beam, backward.beam),
        "recall": min(forward.recall, backward.recall),
    }
    metrics = {name: np.full(len(out_idx), value) for name, value in metrics.items()}
    return pa.table(
        {
            "node": ids[out_idx],
            "links": link_counts[out_idx],
            "root": ids[root[out_idx]],
            **metrics,
        }
    )


def _union_groups(
    root: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> None:
    """Merge each pair's components in place (union-find), so ``root`` maps every row to its component's first row."""
    while (unmerged := root[left_idx] != root[right_idx]).any():
        left_idx = root[left_idx[unmerged]]
        right_idx = root[right_idx[unmerged]]
        np.minimum.at(
            root, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while (root != root[root]).any():
            root[:] = root[root]


def _slabs(size: int) -> list[slice]:
    return [slice(start, start + BATCH_ROWS) for start in range(0, size, BATCH_ROWS)]


@dataclass(frozen=True)
class _SearchResult:
    """Candidate (query, row) ``pairs``, the ``crowded`` mask of saturated queries, and the beam width and recall."""

    pairs: np.ndarray
    crowded: np.ndarray
    beam: int
    recall: float


class _HnswShard:
    """A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin 2018) over the vectors of one shard.

    Rows are stored in random order, and each layer holds the first ``1 / neighbours`` of the layer below, so row 0 is
    the entry point for all layers. A row's adjacency list holds the neighbours it selected, followed by its nearest
    reverse neighbours. An unused slot points to the row itself.
    """

    def __init__(self, members: pa.Table, config: GraphSearch):
        self.members = members.sort_by("place")
        self.search = config
        vectors = to_matrix(self.members["embedding"]).astype(np.float64)
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.points = self.unit.astype(np.float32)
        self.layers: list[np.ndarray] = []
        if "neighbours" in members.column_names:
            neighbours = self.members["neighbours"]
            layer_counts = pc.list_value_length(neighbours).to_numpy()
            for level in range(layer_counts[0]):
                self.layers.append(
                    to_matrix(
                        pc.list_element(neighbours.filter(layer_counts > level), level)
                    )
                )

    @classmethod
    def build(cls, members: pa.Table, config: GraphSearch) -> pa.Table:
        """Add each row's position (``place``) and per-layer ``neighbours``. Deterministic across task retries."""
        size = len(members)
        positions = np.random.default_rng(0).permutation(size)
        shard = cls(members.sort_by("node").append_column("place", [positions]), config)
        while rows := size // config.neighbours ** len(shard.layers):
            shard.layers.append(
                np.arange(rows, dtype=np.int32)[:, None].repeat(
                    2 * config.neighbours, axis=1
                )
            )

        # Rows in the same batch cannot select each other, so batches stay small relative to the rows already inserted.
        n_inserted = 1
        while n_inserted < size:
            rows = np.arange(
                n_inserted,
                min(n_inserted + min(math.ceil(n_inserted / 8), BATCH_ROWS), size),
            )
            shard._insert(rows)
            n_inserted += len(rows)
        neighbours = [
            [layer[row] for layer in shard.layers if row < len(layer)]
            for row in range(size)
        ]
        return shard.members.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        )

    def matches(self, queries: np.ndarray) -> _SearchResult:
        """Find candidate matches for unit vectors, using the smallest beam width that passes two recall checks.

        One check samples the queries. Most of those have no match, so the other uses synthetic queries, each just
        within the threshold of a row in the shard. Recall is averaged per query, so that large clusters do not mask
        missed isolated pairs.
        """
        config = self.search
        rng = np.random.default_rng(1)
        sources = self.unit[rng.permutation(len(self.unit))[: config.audit_size]]
        noise = rng.normal(size=sources.shape)
        # A perturbation of this length, in any direction, keeps the cosine similarity at or above the threshold.
        probes = sources + noise / np.linalg.norm(
            noise, axis=1, keepdims=True
        ) * math.sqrt(1 - config.threshold**2)
        probes /= np.linalg.norm(probes, axis=1, keepdims=True)
        recall_samples = [
            probes,
            queries[rng.permutation(len(queries))[: config.audit_size]],
        ]

        beam = config.first_beam
        while (
            recall := min(self._recall(sample, beam) for sample in recall_samples)
        ) < config.min_recall:
            beam *= 2
            # A beam this wide would visit every row anyway, so fall back to brute force.
            if beam * config.neighbours >= len(self.unit):
                return _SearchResult(
                    np.zeros((2, 0), np.int64),
                    np.ones(len(queries), bool),
                    len(self.unit),
                    1.0,
                )
        return _SearchResult(*self._propose(queries, beam), beam, recall)

    def scan(
        self, queries: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches for the queries at ``query_idx`` by brute force, in double precision."""
        for batch in _slabs(len(query_idx)):
            query, row = np.nonzero(
                queries[query_idx[batch]] @ self.unit.T >= self.search.threshold
            )
            yield query_idx[batch][query], row

    def _recall(self, queries: np.ndarray, beam: int) -> float:
        truth = queries @ self.unit.T >= self.search.threshold
        pairs, saturated = self._propose(queries, beam)
        found = np.zeros_like(truth)
        found[pairs[0], pairs[1]] = found[saturated] = True
        has_match = truth.any(axis=1)
        return (
            float(
                np.mean(
                    (truth & found)[has_match].sum(axis=1)
                    / truth[has_match].sum(axis=1)
                )
            )
            if has_match.any()
            else 1.0
        )

    def _propose(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        pairs, saturated = [], []
        for batch in _slabs(len(queries)):
            points = queries[batch].astype(np.float32)
            rows = np.zeros((len(points), 1), np.int64)
            for level in reversed(range(len(self.layers))):
                rows, cosines = self._search_layer(
                    points, rows, level, 1 if level else beam
                )
            is_candidate = cosines >= self.search.threshold - ROUNDING_TOLERANCE
            pairs.append(
                np.stack(
                    [np.nonzero(is_candidate)[0] + batch.start, rows[is_candidate]]
                )
            )
            saturated.append(2 * is_candidate.sum(axis=1) >= beam)
        return np.hstack(pairs), np.concatenate(saturated)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search. Returns the nearest visited rows and their cosine similarities, best first.

        Each beam entry is packed into one integer, so that a plain sort orders the beam: the distance bits, then the
        row, then a flag for whether the row has been expanded. An empty slot has an infinite distance.
        """
        layer = self.layers[level]
        empty_slot = int(np.float32(np.inf).view(np.int32)) << 32 | 1
        best = np.full((len(queries), beam), empty_slot)
        visited = np.zeros(len(queries) * len(layer), bool)

        active = np.arange(len(queries))
        rows = entry_points
        while len(active):
            distances = np.abs(
                1 - self.points.take(rows, axis=0) @ queries[active, :, None]
            )[..., 0]
            flat_idx = active[:, None] * len(layer) + rows
            packed = np.where(
                visited[flat_idx],
                empty_slot,
                distances.view(np.int32).astype(np.int64) << 32 | rows << 1,
            )
            visited[flat_idx] = True
            merged = np.sort(np.hstack([best[active], packed]), axis=1)[:, :beam]

            nearest_unexpanded = np.arange(len(active)), (merged & 1).argmin(axis=1)
            selected = merged[nearest_unexpanded]
            merged[nearest_unexpanded] |= 1
            best[active] = merged
            is_unexpanded = selected & 1 == 0
            active = active[is_unexpanded]
            rows = layer[(selected[is_unexpanded] & 0xFFFFFFFF) >> 1]
        return (best & 0xFFFFFFFF) >> 1, 1 - (best >> 32).astype(np.int32).view(
            np.float32
        )

    def _insert(self, new_rows: np.ndarray) -> None:
        entry_points = np.zeros((len(new_rows), 1), np.int64)
        for level, layer in reversed(list(enumerate(self.layers))):
            in_layer = new_rows < len(layer)
            beam = (
                max(self.search.build_beam, self.search.neighbours)
                if in_layer.any()
                else 1
            )
            rows, cosines = self._search_layer(
                self.points[new_rows], entry_points, level, beam
            )
            entry_points = rows[:, :1]
            if in_layer.any():
                self._connect(
                    layer, new_rows[in_layer], rows[in_layer], cosines[in_layer]
                )

    def _connect(
        self,
        layer: np.ndarray,
        new_rows: np.ndarray,
        candidates: np.ndarray,
        cosines: np.ndarray,
    ) -> None:
        """Select neighbours for the new rows, and update each selected neighbour's nearest reverse edges."""
        degree = self.search.neighbours
        # Rank a candidate last if it is closer to a better candidate than to the row, to keep edges out of dense
        # clusters.
        pairwise = self.points[candidates] @ self.points[candidates].transpose(0, 2, 1)
        occluded = np.isinf(cosines)
        for rank in range(candidates.shape[1] - 1):
            later = slice(rank + 1, None)
            occluded[:, later] |= ~occluded[:, [rank]] & (
                pairwise[:, rank, later] > cosines[:, later]
            )
        candidates = np.where(np.isinf(cosines), new_rows[:, None], candidates)
        selected = np.take_along_axis(
            candidates, np.argsort(occluded, axis=1, kind="stable")[:, :degree], axis=1
        )
        layer[new_rows, :degree] = selected

        targets = np.unique(selected)
        dst = np.concatenate([targets.repeat(degree), selected.ravel()])
        src = np.concatenate([layer[targets, degree:].ravel(), new_rows.repeat(degree)])
        similarity = np.einsum("ij,ij->i", self.points[dst], self.points[src])
        order = np.argsort(
            4.0 * dst - np.where(dst == src, -2, similarity), kind="stable"
        )
        layer[targets, degree:] = src[order][
            dst[order].searchsorted(targets)[:, None] + np.arange(degree)
        ]
