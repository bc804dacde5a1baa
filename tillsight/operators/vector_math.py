"""Matrix arithmetic on one Arrow batch at a time, for use inside Spark tasks."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATRIX_CELLS = 2**20


def to_normalised_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of valid vectors to a matrix with L2-normalised rows."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def closest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_sq_norms = 0.5 * (centroids * centroids).sum(axis=1)
    blocks = _block_slices(len(points), len(centroids))
    assignments = [
        (half_sq_norms - points[block] @ centroids.T).argmin(axis=1) for block in blocks
    ]
    return np.concatenate(assignments).astype(np.int32)


def select_probe_cells(
    points: np.ndarray,
    centroids: np.ndarray,
    cell_sizes: np.ndarray,
    probe_factor: float,
    min_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (point, cell) indices for cells whose boundary is within the probe radius.

    The radius is ``probe_factor`` times the point's distance to its nearest centroid. The nearest
    cells that together contain at least ``min_rows`` rows are always probed.
    """
    sq_norms = (centroids * centroids).sum(axis=1)
    num_nearest = min(min_rows, len(centroids))
    for block in _block_slices(len(points), len(centroids)):
        sq_dists = np.maximum(1 + sq_norms - 2 * points[block] @ centroids.T, 0)
        rows = np.arange(len(sq_dists))[:, None]
        nearest = sq_dists.argpartition(num_nearest - 1, axis=1)[:, :num_nearest]
        nearest = nearest[rows, sq_dists[rows, nearest].argsort(axis=1)]
        min_sq_dists = sq_dists[rows, nearest[:, :1]]
        assigned_cells = nearest[:, 0]
        centroid_sq_dists = np.maximum(
            sq_norms[assigned_cells, None]
            + sq_norms
            - 2 * centroids[assigned_cells] @ centroids.T,
            0,
        )
        probe_mask = sq_dists - min_sq_dists <= 2 * probe_factor * np.sqrt(
            min_sq_dists * centroid_sq_dists
        )
        probe_mask[rows, nearest] |= (
            cell_sizes[nearest].cumsum(axis=1) - cell_sizes[nearest] < min_rows
        )
        point_idx, cell_idx = probe_mask.nonzero()
        yield point_idx + block.start, cell_idx.astype(np.int32)


def best_matches(
    queries: pa.Table,
    documents: pa.Table,
    limit: int,
    places: int,
    filters: Sequence[tuple[str, str, str]] = (),
    carry: Sequence[str] = (),
) -> pa.Table:
    """Return the top ``limit`` documents per query by cosine similarity.

    Ranking uses similarities rounded to ``places`` decimals and breaks ties by ``doc_id``. Each
    filter is a tuple of (query column, document column, Arrow comparison function name).
    """
    documents = documents.sort_by("doc_id")
    query_matrix = to_normalised_matrix(queries["vector"])
    doc_matrix = to_normalised_matrix(documents["vector"])
    limit = min(limit, len(doc_matrix))
    query_idx_blocks, doc_idx_blocks = [], []
    for block in _block_slices(len(query_matrix), len(doc_matrix)):
        scores = query_matrix[block] @ doc_matrix.T
        for query_col, doc_col, comparison in filters:
            for row, value in enumerate(queries[query_col][block]):
                if value.is_valid:
                    filter_mask = pc.call_function(
                        comparison, [documents[doc_col], value]
                    )
                    scores[row, ~filter_mask.fill_null(False).to_numpy()] = -np.inf
        kth_score = np.partition(scores, -limit, axis=1)[:, -limit, None]
        rows, columns = np.nonzero(scores > kth_score - 2 * 10.0**-places)
        order = np.lexsort((columns, -scores[rows, columns].round(places), rows))
        top_k_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < limit]
        query_idx_blocks.append(rows[top_k_idx] + block.start)
        doc_idx_blocks.append(columns[top_k_idx])
    query_idx = np.concatenate(query_idx_blocks)
    doc_idx = np.concatenate(doc_idx_blocks)
    return pa.table(
        {
            "query_id": queries["query_id"].take(query_idx),
            **{name: documents[name].take(doc_idx) for name in ("doc_id", *carry)},
            # Recompute row-wise: a matrix product can differ in the last bit for equal vectors.
            "similarity": (query_matrix[query_idx] * doc_matrix[doc_idx]).sum(axis=1),
        }
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine small batches into non-empty tables of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _block_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    step = max(1, _MATRIX_CELLS // num_cols)
    return (slice(start, start + step) for start in range(0, num_rows, step))
