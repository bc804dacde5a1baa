"""Batch execution of all saved searches.

Jobs use the warehouse's stored index if one exists. Otherwise they index the raw text on the fly
and keep only the postings for the query terms. In both cases, results are limited to what the
warehouse's access policies allow the caller to see.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, rint, struct

from tillsight.functions.arithmetic import percent
from tillsight.functions.dates import truncate_to_month
from tillsight.functions.vectors import is_valid_vector
from tillsight.operators.joins import union_all
from tillsight.operators.keyword_search import (
    MAX_RESULTS,
    bm25,
    match_all_terms,
    build_transient_index,
)
from tillsight.operators.matches import AttributeFilter, top_k_per_query, fuse_rankings
from tillsight.operators.reshape import explode_records
from tillsight.operators.vector_search import approximate_neighbours, exact_neighbours
from tillsight.plans.feedback.complaints import get_low_rated_feedback
from tillsight.plans.search.indexes import (
    ATTRIBUTES,
    StoredIndex,
    build_search_documents,
)
from tillsight.session import run_concurrently
from tillsight.sources.corpora import CASES, CORPORA, FEEDBACK, Corpus
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse

FUSION_DEPTH = 100
FILTERS = {
    FEEDBACK: (
        AttributeFilter("rating_below", "rating", "less"),
        AttributeFilter("wanted_region", "acquiring_region"),
    ),
    CASES: (
        AttributeFilter("wanted_priority", "priority"),
        AttributeFilter("wanted_month", "month"),
    ),
}


class SavedSearches:
    """Runs the saved searches for a corpus. Results include the document attributes in ``carry``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        corpus: Corpus,
        carry: Sequence[str] = (),
    ):
        tables = open_tables(spark, data_dir)
        if warehouse_dir:
            tables = Warehouse(spark, warehouse_dir).visible(tables)
        self._filters = FILTERS[corpus]
        self._carry = carry
        self._queries = (
            tables["search_requests"]
            .filter(col("corpus") == corpus.name)
            .select(
                col("request_id").alias("query_id"),
                "query_text",
                col("query_vector").alias("vector"),
                "rating_below",
                col("acquiring_region").alias("wanted_region"),
                col("priority").alias("wanted_priority"),
                truncate_to_month("opened_month").alias("wanted_month"),
            )
        )
        stored_index = warehouse_dir and StoredIndex(
            Warehouse(spark, warehouse_dir), corpus
        )
        if stored_index and stored_index.exists:
            self._index = stored_index.read()
        else:
            attributes = dict.fromkeys(
                [*(rule.attribute for rule in self._filters), *carry]
            )
            self._index = build_transient_index(
                build_search_documents(corpus, tables), list(attributes)
            )

    def by_keywords(self, limit: int, places: int) -> DataFrame:
        """Return the top documents for each search, ranked by BM25 ``score``."""
        scores = bm25(self._index, self._queries, self._filters, self._carry)
        return top_k_per_query(scores, "score", limit, places)

    def by_meaning(self, limit: int, places: int) -> DataFrame:
        """Return the top documents for each search, ranked by cosine ``similarity``."""
        queries, documents = (
            df.filter(is_valid_vector("vector"))
            for df in (self._queries, self._index.documents)
        )
        return exact_neighbours(
            queries, documents, limit, places, self._filters, self._carry
        )

    def with_all_terms(self) -> DataFrame:
        """Return every document that contains all of a search's terms."""
        return match_all_terms(self._index, self._queries, self._filters, self._carry)


def feedback_keyword_search(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top BM25 feedback matches per saved search, filtered by rating and region."""
    attributes = ["feedback_theme", "rating"]
    searches = SavedSearches(spark, data_dir, warehouse_dir, FEEDBACK, attributes)
    return _format_results(
        searches.by_keywords(MAX_RESULTS, places=6), FEEDBACK, *attributes, "score"
    )


def feedback_vector_search(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the nearest-neighbour feedback per saved search, filtered by rating and region."""
    searches = SavedSearches(
        spark, data_dir, warehouse_dir, FEEDBACK, ["feedback_theme"]
    )
    neighbours = searches.by_meaning(MAX_RESULTS, places=6)
    return _format_results(neighbours, FEEDBACK, "feedback_theme", "similarity")


def case_hybrid_search(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run keyword and vector search over support cases and fuse the two rankings."""
    searches = SavedSearches(spark, data_dir, warehouse_dir, CASES)
    fused = fuse_rankings(
        keyword_rank=searches.by_keywords(FUSION_DEPTH, places=9),
        vector_rank=searches.by_meaning(FUSION_DEPTH, places=9),
    )
    top_matches = top_k_per_query(fused, "score", MAX_RESULTS, places=9)
    return _format_results(top_matches, CASES, "keyword_rank", "vector_rank", "score")


def case_search_by_segment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count all matches for each saved case search by merchant segment."""
    merchant_columns = ["merchant_id", "merchant_segment"]
    total_matches = F.sum("case_count").over(Window.partitionBy("request_id"))
    return (
        SavedSearches(spark, data_dir, warehouse_dir, CASES, merchant_columns)
        .with_all_terms()
        .groupBy(col("query_id").alias("request_id"), "merchant_segment")
        .agg(
            count("*").alias("case_count"),
            count_distinct("merchant_id").alias("merchant_count"),
        )
        .withColumn("case_share_pct", percent("case_count", total_matches))
    )


def search_attribute_filters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the match count and top match for each saved search and facet value.

    Uses the stored indexes, building them first if they are missing from the warehouse.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def get_facet_matches(corpus: Corpus) -> DataFrame:
        index = StoredIndex(warehouse, corpus)
        attributes = ATTRIBUTES[corpus]
        if not index.exists:
            index.rebuild(tables)
        queries = tables["search_requests"].filter(col("corpus") == corpus.name)
        queries = queries.selectExpr("request_id AS query_id", "query_text")
        matches = bm25(index.read(), queries, carry=attributes[1:]).withColumn(
            corpus.id, col("doc_id")
        )
        facets = (
            {"attribute_name": x, "attribute_value": col(x).cast("string")}
            for x in attributes
        )
        return matches.select("query_id", "doc_id", "score", explode_records(facets))

    top_match = F.min(struct(-rint(col("score") * 1e6), "doc_id", "score"))
    return (
        union_all(
            run_concurrently(
                spark, *[partial(get_facet_matches, corpus) for corpus in CORPORA]
            )
        )
        .dropna(subset=["attribute_value"])
        .groupBy(
            col("query_id").alias("request_id"), "attribute_name", "attribute_value"
        )
        .agg(
            count("*").alias("match_count"),
            top_match.doc_id.alias("best_doc_id"),
            top_match.score.alias("best_score"),
        )
    )


def approx_related_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest support cases to each low-rated comment, avoiding a cross join."""
    tables = open_tables(spark, data_dir)
    comments = get_low_rated_feedback(tables).selectExpr(
        "feedback_id AS query_id", "text_vector AS vector"
    )
    cases = tables["support_cases"].selectExpr(
        "case_id AS doc_id", "text_vector AS vector"
    )
    return approximate_neighbours(
        comments.filter(is_valid_vector("vector")),
        cases.filter(is_valid_vector("vector")),
        MAX_RESULTS,
    ).selectExpr(
        "query_id AS feedback_id", "doc_id AS case_id", "position", "similarity"
    )


def _format_results(
    ranked: DataFrame, corpus: Corpus, *extra_columns: str
) -> DataFrame:
    return ranked.selectExpr(
        "query_id AS request_id", "position", f"doc_id AS {corpus.id}", *extra_columns
    )
