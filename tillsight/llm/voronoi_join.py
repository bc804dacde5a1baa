"""Exact top-k inner product search using a Voronoi kNN join (Lu et al., 2012).

Data vectors are mapped to the unit sphere by adding a coordinate, and queries are normalised, so
a higher inner product means a shorter distance and the triangle inequality applies. Both sides
are assigned to the cell of their nearest pivot. Compact per-cell statistics give each query cell
a search radius that contains all its results. Nearby query cells are grouped, each data row is
replicated only to the groups where it is a candidate, and tasks compute exact integer scores over
blocks of bounded size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.arrays import flatten_list_column
from tillsight.llm.corpus import deduplicate_by_id
from tillsight.llm.tasks import BroadcastModel
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.scratch import materialise

_MAX_SCORES_PER_BATCH = 2**21
_MAX_SCORE = 2**63 - 1
# Well above the rounding error accumulated over a few distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5


class VectorSpace(NamedTuple):
    """The maximum vector dimension and the largest data vector norm."""

    width: int
    largest_norm: float

    def points(
        self, vectors: pa.Array | pa.ChunkedArray, of_queries: bool
    ) -> np.ndarray:
        """Map vectors onto the unit sphere. A zero query vector stays at the origin."""
        matrix = _to_matrix(vectors, self.width).astype(np.float64)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if of_queries:
            return np.hstack((matrix / np.maximum(norms, 1), np.zeros_like(norms)))
        extra_coord = np.sqrt(np.maximum(1 - (norms / self.largest_norm) ** 2, 0))
        return np.hstack((matrix / self.largest_norm, extra_coord))


class Routing(NamedTuple):
    """Query cell pivots and search radii, ordered by group, with each group's start index."""

    pivots: np.ndarray
    reach: np.ndarray
    group_starts: np.ndarray


def quantise_vector(vector: Column, steps: int = 256) -> Column:
    """Quantise each component x to floor(steps * x).

    Returns null if the vector is null or has a null or non-finite component.
    """
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(x * steps)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    max_pivots: int = 2048,
    block_rows: int = 2**15,
) -> DataFrame:
    """Find the top ``k`` data rows by inner product for each query. Requires integer vectors.

    Returns ``query_id``, a 1-based ``rank``, the data row's id and ``score``. Ties go to the
    smaller id. If there are fewer than ``k`` candidates, all are returned. ``max_pivots`` limits
    the data collected to the driver and ``block_rows`` limits the rows held by a task. Neither
    affects the result, because oversized cells are split across tasks.

    Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping
    the greatest vector. Shorter vectors, including empty ones, are zero-padded. Scores that
    overflow 64 bits are clamped. Other columns are ignored. If either input is empty, the result
    is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, data)
    )
    blocks = partition_into_blocks(
        queries, data, k + exclude_own_id, max_pivots, block_rows
    )
    grouped_queries, grouped_data = (
        df.groupBy("group", "slice", "shard") for df in blocks
    )
    candidates = grouped_queries.cogroup(grouped_data).applyInArrow(
        lambda query_block, data_block: _block_top_k(
            query_block, data_block, k + exclude_own_id
        ),
        "query_id long, id long, score long",
    )
    if exclude_own_id:
        candidates = candidates.filter("id != query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.filter(col("rank") <= k)


def partition_into_blocks(
    queries: DataFrame, data: DataFrame, k: int, max_pivots: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add block keys ``group``, ``slice`` and ``shard`` to both (``id``, ``vector``) inputs.

    Slices partition a group's queries and shards partition its data. Each query shares exactly
    one block with each data row that could be in its top ``k``.
    """
    spark = data.sparkSession
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_rows, data_width, max_squared_norm = data.agg(
        count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    query_width = queries.agg(F.max(size("vector"))).first()[0]
    if not n_rows or query_width is None:
        schema = "group long, slice long, shard long, id long, vector array<long>"
        return create_local_dataframe(spark, [], schema), create_local_dataframe(
            spark, [], schema
        )

    space = VectorSpace(
        max(data_width, query_width), max(math.sqrt(max_squared_norm), 1)
    )
    sample = (
        data.orderBy(xxhash64("id"))
        .limit(min(max_pivots, math.isqrt(n_rows)))
        .toArrow()
    )
    pivots = np.unique(space.points(sample["vector"], of_queries=False), axis=0)
    broadcast_pivots = BroadcastModel(spark, pivots)
    queries = materialise(
        _assign_cells(queries, space, broadcast_pivots, of_queries=True)
    )
    data_assignments = materialise(
        _assign_cells(data, space, broadcast_pivots, of_queries=False).drop("vector")
    )
    cell_stats = _collect_cell_stats(queries, 0), _collect_cell_stats(
        data_assignments, k
    )
    routing, cell_groups, group_sizes = _plan_routing(
        pivots, *cell_stats, k, block_rows
    )

    # Both broadcasts are bounded, as there are no more cells or groups than pivots.
    min_shards = math.ceil(2 * spark.sparkContext.defaultParallelism / len(group_sizes))
    splits = [
        (
            group,
            math.ceil(n_queries / block_rows),
            max(min_shards, math.ceil(n_data / block_rows)),
        )
        for group, (n_queries, n_data) in enumerate(group_sizes)
    ]
    splits = broadcast(
        create_local_dataframe(spark, splits, "group long, slices long, shards long")
    )
    cell_groups = broadcast(
        create_local_dataframe(spark, cell_groups, "cell long, group long")
    )

    def add_block_keys(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            df.join(splits, "group")
            .withColumn(salt_column, pmod(xxhash64("id"), f"{salt_column}s"))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(f"{replica_column}s") - 1))
            )
            .select("group", "slice", "shard", "id", "vector")
        )

    replicated_data = _replicate_to_groups(data, space, BroadcastModel(spark, routing))
    return add_block_keys(
        queries.join(cell_groups, "cell"), "slice", "shard"
    ), add_block_keys(replicated_data, "shard", "slice")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    if dict(df.dtypes)[vector_column] in ("array<float>", "array<double>"):
        raise TypeError("vectors must hold integers; see quantised()")
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    return deduplicate_by_id(
        vectors.filter(forall("vector", lambda x: x.isNotNull())), "id"
    )


def _assign_cells(
    df: DataFrame, space: VectorSpace, pivots: BroadcastModel, of_queries: bool
) -> DataFrame:
    """Add each row's nearest pivot as ``cell`` and its ``distance`` to that pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(pivots.value)):
            distances = _pairwise_distances(
                space.points(batch["vector"], of_queries), pivots.value
            )
            batch = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    return df.mapInArrow(
        assign_batches, "id long, vector array<long>, cell long, distance double"
    )


def _collect_cell_stats(assignments: DataFrame, n_nearest: int) -> list[Row]:
    """Collect each cell's row count, radius and ``n_nearest`` smallest distances to its pivot."""
    stats = assignments.groupBy("cell").agg(
        count("*").alias("rows"), F.max("distance").alias("radius")
    )
    if n_nearest:
        position = row_number().over(Window.partitionBy("cell").orderBy("distance"))
        nearest_rows = assignments.withColumn("position", position).filter(
            col("position") <= n_nearest
        )
        nearest_distances = nearest_rows.groupBy("cell").agg(
            collect_list("distance").alias("nearest")
        )
        stats = stats.join(nearest_distances, "cell")
    return sorted(stats.collect())


def _plan_routing(
    pivots: np.ndarray,
    query_cells: list[Row],
    data_cells: list[Row],
    k: int,
    block_rows: int,
):
    """Return the routing, (query cell, group) pairs and per-group (query count, max data rows)."""
    query_cells = _order_by_nearest_neighbour(pivots, query_cells)
    query_pivots = pivots[[cell.cell for cell in query_cells]]
    pivot_distances = _pairwise_distances(
        query_pivots, pivots[[cell.cell for cell in data_cells]]
    )
    data_cell_idx = np.repeat(
        np.arange(len(data_cells)), [len(cell.nearest) for cell in data_cells]
    )
    nearest_distances = np.concatenate([cell.nearest for cell in data_cells])
    search_radii = np.full(len(query_cells), np.inf)
    if len(nearest_distances) >= k:
        # At least k rows lie within the bound of the pivot, hence within bound + radius of each
        # query in its cell. Every result is therefore within bound + 2 * radius of the pivot.
        bounds = [
            np.partition(distances[data_cell_idx] + nearest_distances, k - 1)[k - 1]
            for distances in pivot_distances
        ]
        search_radii = np.array(bounds) + [
            2 * cell.radius + _DISTANCE_TOLERANCE for cell in query_cells
        ]

    group_starts = []
    cell_groups = []
    query_counts = []
    for position, cell in enumerate(query_cells):
        if not group_starts or query_counts[-1] + cell.rows > block_rows:
            group_starts.append(position)
            query_counts.append(0)
        query_counts[-1] += cell.rows
        cell_groups.append((cell.cell, len(group_starts) - 1))
    in_range = (
        pivot_distances - [cell.radius for cell in data_cells] <= search_radii[:, None]
    )
    max_data_rows = np.logical_or.reduceat(in_range, group_starts) @ np.array(
        [cell.rows for cell in data_cells]
    )
    return (
        Routing(query_pivots, search_radii, np.array(group_starts)),
        cell_groups,
        list(zip(query_counts, max_data_rows.tolist())),
    )


def _order_by_nearest_neighbour(pivots: np.ndarray, cells: list[Row]) -> list[Row]:
    """Order cells by greedy nearest-neighbour traversal so that nearby cells stay together."""
    points = pivots[[cell.cell for cell in cells]]
    distances = _pairwise_distances(points, points)
    order = [0]
    while len(order) < len(cells):
        distances[:, order[-1]] = np.inf
        order.append(int(distances[order[-1]].argmin()))
    return [cells[position] for position in order]


def _replicate_to_groups(
    data: DataFrame, space: VectorSpace, routing: BroadcastModel
) -> DataFrame:
    """Replicate each data row to every group with a cell whose search radius contains it."""

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pivots, search_radii, group_starts = routing.value
        for batch in _split_batches(
            batches, max(len(pivots), len(group_starts) * space.width)
        ):
            in_range = (
                _pairwise_distances(
                    space.points(batch["vector"], of_queries=False), pivots
                )
                <= search_radii
            )
            row_idx, group_ids = np.logical_or.reduceat(
                in_range, group_starts, axis=1
            ).nonzero()
            yield batch.take(row_idx).append_column("group", pa.array(group_ids))

    return data.mapInArrow(replicate_batches, "id long, vector array<long>, group long")


def _block_top_k(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` highest-scoring data rows for each query in a block."""
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("id")
        width = max(
            flatten_list_column(table["vector"])[1].max() for table in (queries, data)
        )
        query_matrix, data_matrix = _cast_to_exact_dtype(
            *(_to_matrix(table["vector"], width) for table in (queries, data))
        )
        query_ids = queries["id"].to_numpy()
        data_ids = data["id"].to_numpy()
        k = min(k, len(data))
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(data))
        for start in range(0, len(query_matrix), batch_size):
            scores = query_matrix[start : start + batch_size] @ data_matrix.T
            if scores.dtype == object:
                scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
            kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
            row_idx, col_idx = (scores >= kth_scores).nonzero()
            candidate_scores = scores[row_idx, col_idx].astype(np.int64)
            order = np.lexsort((-candidate_scores, row_idx))
            top_idx = order[
                np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) < k
            ]
            results.append(
                np.stack(
                    (
                        query_ids[start + row_idx[top_idx]],
                        data_ids[col_idx[top_idx]],
                        candidate_scores[top_idx],
                    )
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that computes their inner products exactly."""
    bound = math.prod(
        np.linalg.norm(matrix.astype(float), axis=1).max() for matrix in (left, right)
    )
    dtype_limits = (
        (2**23, np.float32),
        (2**52, np.float64),
        (2**62, np.int64),
        (math.inf, object),
    )
    dtype = next(dtype for limit, dtype in dtype_limits if bound < limit)
    return left.astype(dtype), right.astype(dtype)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, lengths = flatten_list_column(vectors)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _split_batches(
    batches: Iterator[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    batch_size = max(1, _MAX_SCORES_PER_BATCH // values_per_row)
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )
