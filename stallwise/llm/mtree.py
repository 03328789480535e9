"""Exact top-k inner product search by best-first traversal of M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with a coordinate that raises its norm to the maximum
norm, and queries are augmented with zero (Bachrach et al., 2014). The highest score then corresponds to the smallest
Euclidean distance.

Vectors are sharded round-robin so that duplicate vectors and ids cause no skew, and each shard holds one tree. Queries
are partitioned into blocks. A task searches one tree for one block, which bounds its time and memory at any scale.
"""

import heapq
from collections.abc import Iterator
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.session import materialise_to_parquet

_PAGE_SCHEMA = (
    "shard long, number long, is_leaf boolean, squared_length double,"
    " targets array<long>, vectors array<long>, radii array<double>, parent_distances array<double>"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_QUERY_BATCH_SIZE = 2_048
_MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)
# Bounds are relaxed by this fraction of the vector norm so that rounding errors never prune a match.
_PRUNING_TOLERANCE = 1e-6


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        return F.when(F.abs(component) < float("inf"), F.floor(component * scale))

    return F.transform(F.col(vector_col).cast("array<double>"), quantize_component)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the shorter ones."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class Page(NamedTuple):
    """An M-tree node. Each entry has a vector, a covering radius and its distance to the parent routing vector.

    `targets` holds vector ids in leaves and child page numbers in internal nodes. Page 0 is the root.
    """

    number: int
    is_leaf: bool
    squared_length: float
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def _split_into_clusters(
    points: np.ndarray, indices: np.ndarray, num_clusters: int
) -> list[np.ndarray]:
    """Split points into equal-sized clusters by recursive 2-means bisection. Identical points are split too."""
    if num_clusters == 1:
        return [indices]
    centred = points[indices] - points[indices].mean(axis=0)
    split_index = len(indices) * (num_clusters // 2) // num_clusters
    direction = centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(4):
        order = np.argsort(centred @ direction, kind="stable")
        direction = centred[order[split_index:]].sum(axis=0)
    halves = indices[order[:split_index]], indices[order[split_index:]]
    return _split_into_clusters(
        points, halves[0], num_clusters // 2
    ) + _split_into_clusters(points, halves[1], num_clusters - num_clusters // 2)


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_entries: int) -> list[Page]:
    """Build a balanced M-tree and return its pages sorted by page number."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    page_numbers = count(1)

    def compute_distances(indices: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[indices] - point, axis=1)

    def build_subtree(
        page_number: int, indices: np.ndarray, parent: int | None, capacity: int
    ) -> Iterator[Page]:
        """Yield the pages of a subtree. `capacity` is the maximum number of vectors under one entry of its root."""
        entries, targets, radii = indices, ids[indices], np.zeros(len(indices))
        if capacity > 1:
            clusters = _split_into_clusters(
                points, indices, ceil(len(indices) / capacity)
            )
            entries = np.array(
                [
                    members[
                        compute_distances(
                            members, points[members].mean(axis=0)
                        ).argmin()
                    ]
                    for members in clusters
                ]
            )
            targets = np.array([next(page_numbers) for _ in clusters])
            radii = np.array(
                [
                    compute_distances(members, points[centre]).max()
                    for members, centre in zip(clusters, entries)
                ]
            )
            for child, cluster, centre in zip(targets, clusters, entries):
                yield from build_subtree(
                    child, cluster, centre, capacity // page_entries
                )
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else compute_distances(entries, points[parent])
        )
        yield Page(
            page_number,
            capacity == 1,
            squared_norms.max(),
            targets,
            vectors[entries].ravel(),
            radii,
            parent_distances,
        )

    capacity = next(
        page_entries**height
        for height in count()
        if page_entries ** (height + 1) >= len(ids)
    )
    return sorted(
        build_subtree(0, np.arange(len(ids)), None, capacity),
        key=lambda page: page.number,
    )


class BestFirstSearch:
    """Best-first traversal of one tree for a batch of queries.

    Page visits are held in a priority queue ordered by their distance lower bound. Queries whose bounds for a page fall
    in the same narrow band are batched, so their distances are computed in one matrix multiplication.
    """

    def __init__(
        self,
        pages: list[Page],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own: bool,
    ):
        num_dims = len(pages[0].vectors) // len(pages[0].targets)
        self._pages = pages
        self._query_ids = query_ids
        self._skip_own = skip_own
        self._queries = np.pad(queries, [(0, 0), (0, num_dims)])[:, :num_dims]
        self._points = self._queries.astype(float)
        # The squared distance from a query to a vector is `_base - 2 * score`.
        self._base = np.square(self._points).sum(axis=1) + pages[0].squared_length
        self._band = np.sqrt(pages[0].squared_length) / 16 or 1.0
        self._reach = np.full(len(queries), np.inf)
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.distances_computed = 0

    def run(self) -> pa.RecordBatch:
        """Return the top k matches for each query."""
        all_query_indices = np.arange(len(self._queries))
        tiebreaker = count(1)
        queue = [(0, 0, 0, np.inf, all_query_indices, np.zeros(len(all_query_indices)))]
        while queue:
            _, _, page_number, radius, query_indices, distances_to_parent = (
                heapq.heappop(queue)
            )
            page = self._pages[page_number]
            search_radii = self._reach[query_indices, None]
            is_candidate = (
                np.abs(distances_to_parent[:, None] - page.parent_distances)
                - page.radii
                <= search_radii
            )
            is_candidate &= distances_to_parent[:, None] - radius <= search_radii
            query_indices = query_indices[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            vectors = page.vectors.reshape(len(page.targets), -1)[entries]
            inner_products = self._points[query_indices] @ vectors.T.astype(float)
            self.distances_computed += inner_products.size
            if page.is_leaf:
                self._offer(
                    query_indices,
                    page.targets[entries],
                    self._exact(query_indices, vectors, inner_products),
                )
                continue
            for entry, distances in zip(
                entries, self._distances(query_indices, inner_products).T
            ):
                bands = np.ceil(
                    np.maximum(distances - page.radii[entry], 0) / self._band
                )
                for band in np.unique(bands):
                    visit = (
                        page.targets[entry],
                        page.radii[entry],
                        query_indices[bands == band],
                        distances[bands == band],
                    )
                    heapq.heappush(queue, (band, next(tiebreaker), *visit))
        has_match = self._scores != _NO_SCORE
        columns = [
            self._query_ids.repeat(has_match.sum(axis=1)),
            self._ids[has_match],
            self._scores[has_match],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _distances(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._base[query_indices, None] - 2.0 * scores, 0))

    def _exact(
        self, query_indices: np.ndarray, vectors: np.ndarray, inner_products: np.ndarray
    ) -> np.ndarray:
        """Return int64 scores, recomputing with Python integers if needed, as doubles are exact only below 2 ** 53."""
        if self._base[query_indices].max(initial=0) >= 2**53:
            inner_products = (
                self._queries[query_indices].astype(object) @ vectors.T.astype(object)
            ).clip(-_MAX_SCORE, _MAX_SCORE)
        return inner_products.astype(np.int64)

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._skip_own:
            scores[self._query_ids[query_indices, None] == ids] = _NO_SCORE
        can_improve = (scores >= self._scores[query_indices, -1:]).any(axis=1)
        query_indices, scores = query_indices[can_improve], scores[can_improve]
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        top_k_indices = np.lexsort([ids, ~scores])[:, : self._ids.shape[1]]
        self._ids[query_indices], self._scores[query_indices] = (
            np.take_along_axis(values, top_k_indices, 1) for values in (ids, scores)
        )
        kth_scores = self._scores[query_indices, -1:]
        search_radii = np.where(
            kth_scores > -_MAX_SCORE, self._distances(query_indices, kth_scores), np.inf
        )
        self._reach[query_indices] = search_radii[:, 0] + _PRUNING_TOLERANCE * np.sqrt(
            self._base[query_indices]
        )


def _deserialise_pages(table: pa.Table) -> list[Page]:
    pages_pdf = table.sort_by("number").select(list(Page._fields)).to_pandas()
    return [Page(*fields) for fields in pages_pdf.itertuples(index=False)]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    return typed_df.where(F.isnotnull("id") & F.forall("vector", F.isnotnull))


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = 16_000,
    page_entries: int = 64,
) -> DataFrame:
    """Build a sharded M-tree index over integer vectors, as a table of pages that can be stored and searched repeatedly.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded.
    """
    if page_entries < 2:
        raise ValueError("a page needs room for two entries")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            shard = pa.Table.from_batches(non_empty_batches).sort_by("id")
            shard_id = TaskContext.get().partitionId()
            pages = bulk_load(
                shard["id"].to_numpy(), _to_padded_matrix(shard["vector"]), page_entries
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, **page._asdict()} for page in pages]
            )

    shards = _filter_valid_vectors(df, id_col, vector_col).repartition(
        df.count() // shard_rows + 1
    )
    return materialise_to_parquet(
        shards.mapInArrow(index_partition, _PAGE_SCHEMA), "index"
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
    block_rows: int = 16_000,
) -> DataFrame:
    """Return up to `k` top matches per query by inner product, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Ties are broken by the smaller `vec_id`. `skip_own` excludes matches with the query's own id. A row indexed twice
    matches twice, while queries are deduplicated by id, keeping the smallest vector. Null ids and components are handled
    as in `build_index`, and scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        pages, results = _deserialise_pages(tree), []
        for offset in range(0, len(query_block) if pages else 0, _QUERY_BATCH_SIZE):
            batch = query_block.slice(offset, _QUERY_BATCH_SIZE)
            results.append(
                BestFirstSearch(
                    pages,
                    batch["id"].to_numpy(),
                    _to_padded_matrix(batch["vector"]),
                    k,
                    skip_own,
                ).run()
            )
        return pa.Table.from_batches(
            results,
            pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())),
        )

    def explode_range(stop: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stop - 1)))

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = queries.count() // block_rows + 1
    query_vectors = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_vectors = query_vectors.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    ).withColumn("shard", explode_range(num_shards))
    trees = index.withColumn("block", explode_range(num_blocks))
    matches = (
        trees.groupBy("shard", "block")
        .cogroup(query_vectors.groupBy("shard", "block"))
        .applyInArrow(search_shard, _MATCH_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
