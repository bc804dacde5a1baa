"""k-means clustering on the L2-normalised values of a ``vector`` column.

Each iteration is one Spark job that aggregates the rows into per-cluster sums. MLlib's k-means
finds good initial centres; the refinement here adds what it lacks: starting from arbitrary
centres, reseeding empty clusters and iterating until convergence.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, lit, max_by, sqrt, struct, transform
from pyspark.sql.types import StructType

from tillsight.functions import evaluate_once
from tillsight.operators.vector_math import (
    closest_centres,
    coalesce_batches,
    to_normalised_matrix,
)
from tillsight.sources.scratch import materialise

_BATCH_ROWS = 32_768
_DISTANCE_EPSILON = 1e-12
_CLUSTER_STATS_SCHEMA = """
    cluster int, size long, moved long, sums array<double>, cost double, gap double,
    farthest array<double>"""


@dataclass(frozen=True)
class Clustering:
    """Assigns rows to the nearest of ``anchors``; ``centres`` are the resulting cluster means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and the squared ``distance`` to the cluster's centre."""
        anchors, centres = self.anchors, self.centres

        def assign_clusters(batches):
            for batch in coalesce_batches(batches, _BATCH_ROWS):
                unit_vectors = to_normalised_matrix(batch["vector"])
                labels = closest_centres(unit_vectors, anchors)
                sq_distances = ((unit_vectors - centres[labels]) ** 2).sum(axis=1)
                labelled = batch.append_column("cluster_id", pa.array(labels))
                yield from labelled.append_column(
                    "distance", pa.array(sq_distances)
                ).to_batches()

        extra_schema = StructType.fromDDL("cluster_id int, distance double")
        return points.mapInArrow(
            assign_clusters, StructType(points.schema.fields + extra_schema.fields)
        )


def fit_centres(points: DataFrame, clusters: int) -> np.ndarray:
    """Fit MLlib k-means on all rows. May return fewer centres if the rows are too similar."""
    l2_norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    unit_vector = evaluate_once(
        l2_norm, lambda norm: transform("vector", lambda x: x / norm)
    )
    features_df = materialise(
        points.select(array_to_vector(unit_vector).alias("features"))
    )
    model = KMeans(k=clusters, seed=0, maxIter=100, tol=1e-9).fit(features_df)
    return np.array(sorted(np.round(model.clusterCenters(), 9).tolist()))


def refine_clusters(
    points: DataFrame, centres: np.ndarray, clusters: int, tolerance: float = 0.0
) -> Clustering:
    """Run Lloyd's algorithm over all rows until convergence.

    It converges when no row is reassigned or the relative decrease in cost is at most
    ``tolerance``. All other iterations reduce the cost, so no iteration limit is needed.
    """
    result, cost = None, math.inf
    while True:
        stats = _collect_cluster_stats(
            points, centres, centres if result is None else result.anchors
        )
        previous_cost = cost
        cost = sum(row.cost for row in stats)
        reseed_candidates = sorted(
            (row for row in stats if row.gap > _DISTANCE_EPSILON), key=lambda r: -r.gap
        )
        new_seeds = [row.farthest for row in reseed_candidates[: clusters - len(stats)]]
        same_cluster_count = result is not None and len(result.centres) == len(
            centres
        ) == len(stats)
        converged = previous_cost - cost <= tolerance * cost or not any(
            row.moved for row in stats
        )
        if same_cluster_count and not new_seeds and converged:
            return result
        # Round away floating-point differences from summation order so that reruns are identical.
        means = np.array([np.array(row.sums) / row.size for row in stats]).round(9)
        sizes = np.array([row.size for row in stats])
        result = Clustering(centres[[row.cluster for row in stats]], means, sizes)
        centres = np.vstack([means, *new_seeds])


def _collect_cluster_stats(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> list[Row]:
    """Return each non-empty cluster's size, vector sum, cost, reassignments and farthest point."""

    def compute_partial_stats(batches):
        for batch in coalesce_batches(batches, _BATCH_ROWS):
            unit_vectors = to_normalised_matrix(batch["vector"])
            labels = closest_centres(unit_vectors, centres)
            is_reassigned = labels != closest_centres(unit_vectors, previous_centres)
            sq_distances = ((unit_vectors - centres[labels]) ** 2).sum(axis=1)
            order = np.lexsort((-sq_distances, labels))
            cluster_ids, starts, sizes = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "cluster": cluster_ids,
                    "size": sizes,
                    "moved": np.add.reduceat(
                        is_reassigned[order].astype(np.int64), starts
                    ),
                    "sums": list(np.add.reduceat(unit_vectors[order], starts)),
                    "cost": np.add.reduceat(sq_distances[order], starts),
                    "gap": sq_distances[order[starts]],
                    "farthest": list(unit_vectors[order[starts]]),
                }
            )

    sums_sql = ", ".join(f"sum(sums[{dim}])" for dim in range(centres.shape[1]))
    stats_df = (
        points.select("vector")
        .mapInArrow(compute_partial_stats, _CLUSTER_STATS_SCHEMA)
        .groupBy("cluster")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            expr(f"array({sums_sql}) AS sums"),
            F.sum("cost").alias("cost"),
            F.max("gap").alias("gap"),
            max_by("farthest", struct("gap", "farthest")).alias("farthest"),
        )
    )
    return sorted(stats_df.collect())
