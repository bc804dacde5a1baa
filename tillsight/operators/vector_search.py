"""Exact and approximate nearest-neighbour search by cosine similarity.

Queries need a ``query_id``, documents a ``doc_id``, and both a valid ``vector``. Similarities
are computed in matrix blocks inside tasks, and only each query's top matches are emitted as rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import astuple
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.operators.clustering import Clustering, refine_clusters
from tillsight.operators.matches import AttributeFilter, top_k_per_query
from tillsight.operators.ranking import top_n_per_group
from tillsight.operators.sampling import deterministic_sample
from tillsight.operators.vector_math import (
    best_matches,
    select_probe_cells,
    coalesce_batches,
    to_normalised_matrix,
)
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.scratch import materialise

MAX_BROADCAST_QUERIES = 4096
TILE_ROWS = 16_384
_SCAN_ROWS = 65_536
_MIN_RELATIVE_GAIN = 0.02
_ROWS_PER_RESULT = 6
_ROUNDING_PLACES = 12


def exact_neighbours(
    queries: DataFrame,
    documents: DataFrame,
    limit: int,
    places: int,
    filters: Sequence[AttributeFilter] = (),
    carry: Sequence[str] = (),
    max_broadcast: int = MAX_BROADCAST_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``limit`` documents among those that pass its filters.

    Up to ``max_broadcast`` queries are broadcast, and the documents are scanned once without a
    shuffle. Above that threshold, both sides are split into tiles, shuffled and cogrouped.
    """
    queries = queries.select("query_id", "vector", *[rule.wanted for rule in filters])
    attribute_cols = dict.fromkeys([*carry, *(rule.attribute for rule in filters)])
    documents = documents.select("doc_id", "vector", *attribute_cols)
    filter_specs = [astuple(rule) for rule in filters]
    match_fn = partial(
        best_matches, limit=limit, places=places, filters=filter_specs, carry=carry
    )
    schema = _match_schema(queries, documents, carry)
    collected_queries = queries.limit(max_broadcast + 1).toArrow()
    if collected_queries.num_rows <= max_broadcast:
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            collected_queries
        )

        def search_partition(batches):
            for doc_table in coalesce_batches(batches, _SCAN_ROWS):
                if broadcast_queries.value.num_rows:
                    yield from match_fn(broadcast_queries.value, doc_table).to_batches()

        matches = documents.mapInArrow(search_partition, schema)
    else:
        single_cell_dfs = [df.withColumn("cell", lit(0)) for df in (queries, documents)]
        matches = _match_within_cells(*single_cell_dfs, match_fn, schema, tile_rows)
    return top_k_per_query(matches, "similarity", limit, places)


def approximate_neighbours(
    queries: DataFrame,
    documents: DataFrame,
    limit: int,
    probe_factor: float = 0.25,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``limit`` documents, with exact similarities.

    Documents are clustered into O(sqrt(n)) k-means cells. A query probes its own cell and those
    with a nearby boundary, so queries near a boundary probe more cells than those near a
    centroid. A larger ``probe_factor`` improves recall at a higher cost.
    """
    queries = queries.select("query_id", "vector")
    # Ties go to the lowest ids, so duplicates of a vector beyond the limit are never returned.
    documents = materialise(
        top_n_per_group(documents, ["vector"], ["doc_id"], limit).select(
            "doc_id", "vector"
        )
    )
    schema = _match_schema(queries, documents)
    matches = create_local_dataframe(queries.sparkSession, [], schema)
    if num_cells := math.ceil(math.sqrt(documents.count()) / 2):
        initial_centroids = to_normalised_matrix(
            deterministic_sample(documents, "doc_id", num_cells).toArrow()["vector"]
        )
        clustering = refine_clusters(
            documents, initial_centroids, num_cells, _MIN_RELATIVE_GAIN
        )
        indexed_docs = materialise(
            clustering.assign(documents).withColumnRenamed("cluster_id", "cell")
        )
        query_probes = materialise(
            _assign_probe_cells(
                queries, clustering, probe_factor, _ROWS_PER_RESULT * limit
            )
        )
        match_fn = partial(best_matches, limit=limit, places=_ROUNDING_PLACES)
        matches = _match_within_cells(
            query_probes, indexed_docs.drop("distance"), match_fn, schema, tile_rows
        )
    return top_k_per_query(matches, "similarity", limit, places=None)


def _assign_probe_cells(
    queries: DataFrame, clustering: Clustering, probe_factor: float, min_rows: int
) -> DataFrame:
    """Return one row per query and probed ``cell``."""
    centroids = clustering.anchors
    cell_sizes = clustering.sizes

    def route_queries(batches):
        for query_table in coalesce_batches(batches, _SCAN_ROWS):
            points = to_normalised_matrix(query_table["vector"])
            for query_idx, cell_idx in select_probe_cells(
                points, centroids, cell_sizes, probe_factor, min_rows
            ):
                yield from query_table.take(query_idx).append_column(
                    "cell", pa.array(cell_idx)
                ).to_batches()

    cell_schema = StructType.fromDDL("cell int")
    return queries.mapInArrow(
        route_queries, StructType(queries.schema.fields + cell_schema.fields)
    )


def _match_within_cells(
    queries: DataFrame,
    documents: DataFrame,
    match_fn: Callable,
    schema: StructType,
    tile_rows: int,
) -> DataFrame:
    """Match queries to documents within each ``cell``, splitting large cells into bounded tiles."""

    def count_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / tile_rows).alias(f"{bucket_col}s")
        )

    # Small enough to broadcast: one row per cell, or half a million for a trillion documents.
    bucket_counts = broadcast(
        count_buckets(queries, "query_strip").join(
            count_buckets(documents, "doc_strip"), "cell"
        )
    )

    def group_by_tile(
        df: DataFrame, key_col: str, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        return (
            df.join(bucket_counts, "cell")
            .withColumn(bucket_col, pmod(xxhash64(key_col), col(f"{bucket_col}s")))
            .withColumn(
                other_bucket_col,
                explode(sequence(lit(0), col(f"{other_bucket_col}s") - 1)),
            )
            .drop(f"{bucket_col}s", f"{other_bucket_col}s")
            .groupBy("cell", "query_strip", "doc_strip")
        )

    empty_table = to_arrow_schema(schema).empty_table()

    def match_tile(query_table: pa.Table, doc_table: pa.Table) -> pa.Table:
        return (
            match_fn(query_table, doc_table)
            if query_table.num_rows and doc_table.num_rows
            else empty_table
        )

    return (
        group_by_tile(queries, "query_id", "query_strip", "doc_strip")
        .cogroup(group_by_tile(documents, "doc_id", "doc_strip", "query_strip"))
        .applyInArrow(match_tile, schema)
    )


def _match_schema(
    queries: DataFrame, documents: DataFrame, carry: Sequence[str] = ()
) -> StructType:
    fields = [
        queries.schema["query_id"],
        *(documents.schema[name] for name in ("doc_id", *carry)),
    ]
    return StructType(fields).toNullable().add("similarity", "double")
