"""Cosine nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and every pair of centroids is a cell.
A query probes cells in order of summed distance until it has enough candidates, which are then
reranked by exact cosine similarity.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm import batches
from curbline.operators.arrow import apply_to_groups, numbers
from curbline.operators.skew import broadcast_if_small, explode_salts, row_salt
from curbline.session import shuffle_partitions, write_out

# Limits the size of the cell-size array that is sent to every task.
MAX_CENTROIDS = 1_024
ROWS_PER_CELL = 8
LLOYD_STEPS = 15
CALIBRATION_QUERIES = 256
QUERY_BATCH_SIZE = 128
# Well above the floating-point error that summation order can cause in a cosine or a distance.
ROUNDING_TOLERANCE = 1e-12
HIT_FIELDS = {"query_id": "long", "vec_id": "long", "cell": "long", "score": "double"}


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one set of centroids for each half of the unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> "Quantiser":
        """Run k-means on each half of the vectors. Rows are expected in random order."""
        halves = np.array_split(_normalise_rows(vectors), 2, axis=1)
        return cls(*(_k_means(half, n_centroids) for half in halves))

    @property
    def width(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each half's squared distances to its centroids, up to a per-vector constant."""
        first, second = np.array_split(
            _normalise_rows(_to_matrix(vectors, self.width))[:, : self.width], 2, 1
        )
        return _distances(first, self.first), _distances(second, self.second)

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted index of all valid vectors, keyed by cell.

    Rows with a null id and vectors that are null, zero, or contain a null or non-finite component
    are excluded from both entries and queries. Rows are deduplicated, shorter vectors are
    zero-padded, and columns other than ``vec_id`` and ``embedding`` are ignored. Searching an
    empty index returns no rows.

    Attributes:
        entries: the vectors with their ``cell`` and ``shard``. A shard holds about ``shard_rows``
            entries from consecutive cells, and larger cells are split across several shards.
        candidates: the minimum number of entries a query collects before it stops probing.
        recall: the fraction of true neighbours found for the calibration queries.
    """

    quantiser: Quantiser
    cell_sizes: np.ndarray
    entries: DataFrame
    shard_rows: int
    candidates: int
    recall: float = 1.0

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        target_recall: float = 0.98,
        sample_rows: int = 20_000,
        shard_rows: int = 16_384,
    ) -> "MultiIndex":
        """Index every row, with centroids fitted on at most ``sample_rows`` of them.

        A few sample rows are then searched by brute force, and ``candidates`` is set to the
        smallest value that achieves ``target_recall`` on their ``k`` nearest neighbours.
        """
        vectors = write_out(_filter_valid_vectors(vectors))
        n_rows, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(2**52))
        oversampled = vectors.filter(
            sample_key / 2**52 * n_rows < 2 * sample_rows + 100
        )
        sample = oversampled.orderBy(sample_key).limit(sample_rows).toArrow()
        points = (
            _to_matrix(sample["embedding"].combine_chunks(), width)
            if n_rows
            else np.ones((1, 2))
        )
        n_centroids = min(
            MAX_CENTROIDS, len(points), math.isqrt(n_rows // ROWS_PER_CELL) + 1
        )
        quantiser = Quantiser.fit(points, n_centroids)

        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells(embeddings))

        indexed = write_out(
            vectors.withColumn("cell", F.arrow_udf(assign_cell, "long")("embedding"))
        )
        cells, sizes = map(numbers, indexed.groupBy("cell").count().toArrow().columns)
        cell_sizes = np.bincount(cells, sizes, n_centroids**2).astype(np.int64)
        offsets = batches.sizes_to_offsets(cell_sizes)

        def assign_shard(cell: pa.Array, id_hash: pa.Array) -> pa.Array:
            return pa.array(
                (offsets[cell] + numbers(id_hash) % cell_sizes[cell]) // shard_rows
            )

        shard = F.arrow_udf(assign_shard, "long")("cell", F.xxhash64("vec_id"))
        index = cls(
            quantiser,
            cell_sizes,
            indexed.withColumn("shard", shard),
            shard_rows,
            n_rows,
        )
        return index._calibrated(sample.slice(0, CALIBRATION_QUERIES), k, target_recall)

    @property
    def n_shards(self) -> int:
        """The number of shards in the index."""
        return math.ceil(self.cell_sizes.sum() / self.shard_rows)

    def search(
        self, queries: DataFrame, k: int = 5, block_queries: int = 4_096
    ) -> DataFrame:
        """Find up to ``k`` nearest candidates for each query, excluding the query itself.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of
        the original vectors in double precision. Ties are broken by ascending ``vec_id``. Each task
        ranks one shard for about ``block_queries`` queries, and a query is routed only to the
        shards of the cells it probes.
        """
        hits = self._hits(_filter_valid_vectors(queries), k, block_queries)
        return hits.select("query_id", "rank", "vec_id", "score")

    def _hits(self, queries: DataFrame, k: int, block_queries: int) -> DataFrame:
        min_candidates = max(self.candidates, k + 1)
        route = partial(
            _route_queries,
            self.quantiser,
            self.cell_sizes,
            self.shard_rows,
            min_candidates,
        )
        vector_type = dict(queries.dtypes)["embedding"]
        queries = queries.select("vec_id", F.col("embedding").cast(vector_type))
        schema = f"query_id long, query {vector_type}, reach double, shards array<long>"
        # Routing is CPU-heavy for its input size, so AQE must not coalesce these partitions.
        repartitioned = queries.repartition(
            shuffle_partitions(queries.sparkSession), "vec_id"
        )
        routed = write_out(repartitioned.mapInArrow(route, schema))
        shard_queries = routed.withColumn("shard", F.explode("shards")).drop("shards")

        shard_loads = shard_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
        shard_loads = broadcast_if_small(write_out(shard_loads), self.n_shards)
        n_blocks = F.col("blocks")
        salted_queries = shard_queries.join(shard_loads, "shard").withColumn(
            "block", row_salt("query_id", n_blocks)
        )
        replicated_entries = self.entries.join(shard_loads, "shard").withColumn(
            "block", explode_salts(n_blocks)
        )
        schema = ", ".join(map(" ".join, HIT_FIELDS.items()))
        rerank = partial(_rerank, quantiser=self.quantiser, k=k)
        hits = apply_to_groups(
            salted_queries, replicated_entries, ["shard"], ["block"], rerank, schema
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )

    def _calibrated(
        self, sample: pa.Table, k: int, target_recall: float
    ) -> "MultiIndex":
        """Tune ``candidates`` to ``target_recall`` using an exhaustive search of sample queries."""
        if len(sample) < 2:
            return self
        exact_hits = self._hits(
            self.entries.sparkSession.createDataFrame(sample), k, len(sample)
        )
        query_ids, cells = map(
            numbers, exact_hits.select("query_id", "cell").toArrow().columns
        )
        distances = self.quantiser.distances(sample["embedding"].combine_chunks())
        required_counts = []
        for query_id, first, second in zip(numbers(sample["vec_id"]), *distances):
            cell_distances = np.add.outer(first, second).ravel()
            hit_distances = cell_distances[cells[query_ids == query_id]]
            required_counts += [
                self.cell_sizes[cell_distances < d].sum() + 1 for d in hit_distances
            ]
        candidates = int(
            np.quantile(required_counts or [1], target_recall, method="higher")
        )
        recall = float(np.mean(np.array(required_counts or [1]) <= candidates))
        return replace(self, candidates=candidates, recall=recall)


def cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield cell ids in ascending order of summed distance, using the multi-sequence algorithm."""
    rows = np.argsort(first_distances).tolist()
    columns = np.argsort(second_distances).tolist()
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    heap = [(row_distances[0] + column_distances[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * len(columns) + columns[j]
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (row_distances[i + 1] + column_distances[0], i + 1, 0))
        if j + 1 < len(columns):
            heapq.heappush(heap, (row_distances[i] + column_distances[j + 1], i, j + 1))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return (
        vectors.filter(is_valid)
        .select(F.col("vec_id").cast("long"), "embedding")
        .distinct()
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Pad vectors to rows of at least ``width`` doubles, scaled by powers of 2 to avoid overflow."""
    lengths = numbers(vectors.value_lengths())
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = numbers(vectors.flatten())
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _norms(matrix)[:, None]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids * centroids).sum(axis=1)
    return distances


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    # Initialise from distinct points so that a heavily duplicated vector can't seed many centroids.
    distinct_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[np.resize(distinct_indices, n_centroids)]
    for _ in range(LLOYD_STEPS):
        assignments = _distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(assignments, minlength=n_centroids)
        sums = batches.reduce_segments(np.add, points[np.argsort(assignments)], sizes)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _route_queries(
    quantiser: Quantiser,
    cell_sizes: np.ndarray,
    shard_rows: int,
    wanted: int,
    queries: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Probe cells until each query has ``wanted`` candidates, and add its ``shards`` and ``reach``.

    ``reach`` is the search radius: the summed distance of the last cell probed. It determines the
    set of probed cells, which avoids shuffling the full list.
    """
    sizes = cell_sizes.tolist()
    offsets = batches.sizes_to_offsets(cell_sizes)
    first_shard = offsets[:-1] // shard_rows
    n_shards = (offsets[1:] - 1) // shard_rows - first_shard + 1

    def probe_cells(
        first_distances: np.ndarray, second_distances: np.ndarray
    ) -> tuple[float, np.ndarray]:
        if wanted >= offsets[-1]:
            return math.inf, np.arange(math.ceil(offsets[-1] / shard_rows))
        cells = []
        n_candidates = 0
        nearest_cells = cells_by_distance(first_distances, second_distances)
        while n_candidates < wanted:
            if sizes[cell := next(nearest_cells)]:
                cells.append(cell)
                n_candidates += sizes[cell]
        row, column = divmod(cells[-1], len(second_distances))
        shards = np.unique(batches.concat_ranges(first_shard[cells], n_shards[cells]))
        return first_distances[row] + second_distances[column], shards

    for batch in queries:
        for start in range(0, len(batch), QUERY_BATCH_SIZE):
            chunk = batch.slice(start, QUERY_BATCH_SIZE)
            radii, shards = zip(
                *map(probe_cells, *quantiser.distances(chunk["embedding"]))
            )
            shard_lists = batches.lists(
                [len(ids) for ids in shards], np.concatenate(shards)
            )
            columns = [*chunk.columns, np.array(radii), shard_lists]
            yield pa.record_batch(columns, ["query_id", "query", "reach", "shards"])


def _rerank(
    visits: pa.Table, entries: pa.Table, quantiser: Quantiser, k: int
) -> pa.Table:
    """Return the top ``k`` entries from the probed cells of each query routed to one shard."""
    hits = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
    if len(visits) and len(entries):
        entries = entries.sort_by("cell")
        queries = _to_matrix(visits["query"].combine_chunks(), 1)
        vectors = _to_matrix(entries["embedding"].combine_chunks(), queries.shape[1])
        norms = _norms(vectors)
        vectors = vectors[:, : queries.shape[1]]
        ids = numbers(entries["vec_id"])
        cells = numbers(entries["cell"])
        query_ids = numbers(visits["query_id"])
        candidate_rows = _cells_within_reach(visits, cells, quantiser)
        for query_id, query, norm, rows in zip(
            query_ids, queries, _norms(queries), candidate_rows
        ):
            rows = rows[ids[rows] != query_id]
            if len(rows) > k:
                approx_scores = (
                    vectors.take(rows, axis=0) @ query / (norms[rows] * norm)
                )
                rows = rows[
                    approx_scores
                    >= np.partition(approx_scores, -k)[-k] - ROUNDING_TOLERANCE
                ]
            # Unlike a matrix product, a row-wise sum gives identical vectors identical scores.
            scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            rows = rows[top_k]
            hits.append(
                (np.full(len(rows), query_id), ids[rows], cells[rows], scores[top_k])
            )
    return pa.table([np.concatenate(column) for column in zip(*hits)], list(HIT_FIELDS))


def _cells_within_reach(
    visits: pa.Table, cells: np.ndarray, quantiser: Quantiser
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of the sorted ``cells`` within its search radius."""
    distinct_cells, offsets, sizes = np.unique(
        cells, return_index=True, return_counts=True
    )
    rows, columns = np.divmod(distinct_cells, len(quantiser.second))
    distances = quantiser.distances(visits["query"].combine_chunks())
    for radius, first, second in zip(numbers(visits["reach"]), *distances):
        in_radius = first[rows] + second[columns] <= radius + ROUNDING_TOLERANCE
        yield batches.concat_ranges(offsets[in_radius], sizes[in_radius])
