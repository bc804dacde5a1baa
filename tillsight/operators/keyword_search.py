"""Keyword search for batches of queries.

Documents have a ``doc_id``, a ``text`` and attribute columns. Queries have a ``query_id``, a
``query_text`` and their filter values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    log,
    nullif,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillsight.functions.text import count_terms, terms
from tillsight.operators.matches import AttributeFilter
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import broadcast_if_tiny, repartition_for_parallelism

# Standard BM25 parameters.
K1, B = 1.2, 0.75
ALL_SCOPES = "*"
MAX_RESULTS = 15


@dataclass(frozen=True)
class KeywordIndex:
    """Documents with their ``doc_length`` and, optionally, precomputed postings.

    A posting is a (document, term) pair. The document's ``attributes`` are denormalised onto each
    posting so that filtering needs no join.
    """

    documents: DataFrame
    attributes: Sequence[str]
    postings: DataFrame | None = None

    def postings_for(self, query_terms_df: DataFrame) -> DataFrame:
        """Return postings for the query terms. Other terms are never counted or shuffled."""
        vocabulary_df = broadcast_if_tiny(query_terms_df.select("term"))
        if self.postings is not None:
            return self.postings.join(vocabulary_df, "term", "left_semi")
        return (
            repartition_for_parallelism(
                self.documents.select("doc_id", "text", *self.attributes)
            )
            .withColumn("_words", terms("text"))
            .withColumn("doc_length", array_size("_words"))
            .withColumn("term", explode_outer("_words"))
            .join(vocabulary_df, "term", "left_semi")
            .groupBy("term", "doc_id", "doc_length", *self.attributes)
            .agg(F.count("*").alias("term_count"))
        )


def build_transient_index(
    documents_df: DataFrame, attributes: Sequence[str]
) -> KeywordIndex:
    """Build an index without stored postings, which scans the document text on every search."""
    return KeywordIndex(with_doc_length(documents_df), attributes)


def with_doc_length(documents_df: DataFrame) -> DataFrame:
    """Add ``doc_length``, the number of terms."""
    return documents_df.withColumn("doc_length", count_terms("text"))


def build_postings(documents_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build all postings, run-length encoding each row's sorted terms to avoid a shuffle."""
    tokens, run_ends = col("_words"), col("_ends")

    def mark_run_end(token: Column, index: Column) -> Column:
        return when(~token.eqNullSafe(get(tokens, index + 1)), index + 1).otherwise(0)

    def build_posting(end: Column, run_index: Column) -> Column:
        count = end - zeroifnull(get(run_ends, run_index - 1))
        return struct(
            get(tokens, end - 1).alias("term"), count.cast("long").alias("term_count")
        )

    return (
        repartition_for_parallelism(documents_df)
        .select("doc_id", *attributes, sort_array(terms("text")).alias("_words"))
        .withColumns(
            {
                "_ends": array_remove(transform(tokens, mark_run_end), 0),
                "doc_length": array_size(tokens).cast("long"),
            }
        )
        .select(
            inline(transform(run_ends, build_posting)),
            "doc_id",
            "doc_length",
            *attributes
        )
    )


def bm25(
    index: KeywordIndex,
    queries_df: DataFrame,
    filters: Sequence[AttributeFilter] = (),
    carry: Sequence[str] = (),
    scope: str | None = None,
) -> DataFrame:
    """Compute the BM25 ``score`` of each document matching a query's filters and any of its terms.

    Corpus statistics cover the whole index, regardless of filters. ``scope`` names a column on both
    sides to use as a join key instead of a filter, which is faster for many selective queries.
    A document lists its scopes; a query names one, or ``ALL_SCOPES`` to search everything.
    """
    query_terms_df = _explode_query_terms(queries_df)
    postings_df = materialise(index.postings_for(query_terms_df))
    frequencies_df = postings_df.groupBy("term").agg(
        F.count("*").alias("doc_frequency")
    )
    length = nullif(col("doc_length"), lit(0))
    corpus_stats = struct(
        F.count(length).alias("size"), avg(length).alias("mean_length")
    )
    doc_freq = col("doc_frequency")
    # Materialise so Spark knows the actual size and can broadcast it or split skewed postings.
    weighted_terms_df = materialise(
        query_terms_df.join(frequencies_df, "term")
        .withColumn("corpus", index.documents.agg(corpus_stats).scalar())
        .withColumn(
            "idf", log(1 + (col("corpus.size") - doc_freq + 0.5) / (doc_freq + 0.5))
        )
    )
    if scope:
        scopes = array_append(coalesce(scope, array()), ALL_SCOPES)
        postings_df = postings_df.withColumn(scope, explode(scopes))
    join_keys = ["term", scope] if scope else ["term"]
    term_freq = col("term_count")
    length_norm = K1 * (1 - B + B * col("doc_length") / col("corpus.mean_length"))
    return (
        _apply_filters(
            postings_df.join(broadcast_if_tiny(weighted_terms_df), join_keys), filters
        )
        .groupBy("query_id", "doc_id", *carry)
        .agg(
            F.sum(col("idf") * (K1 + 1) * term_freq / (term_freq + length_norm)).alias(
                "score"
            )
        )
    )


def match_all_terms(
    index: KeywordIndex,
    queries_df: DataFrame,
    filters: Sequence[AttributeFilter] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return (query, document) pairs where the document passes the filters and has every term."""
    terms_df = _explode_query_terms(queries_df)
    return (
        _apply_filters(
            index.postings_for(terms_df).join(broadcast_if_tiny(terms_df), "term"),
            filters,
        )
        .groupBy("query_id", "doc_id", "_term_total", *carry)
        .count()
        .filter(col("count") == col("_term_total"))
        .drop("count", "_term_total")
    )


def _explode_query_terms(queries_df: DataFrame) -> DataFrame:
    distinct_terms = array_distinct(terms("query_text"))
    counted_df = queries_df.withColumn("_term_total", array_size(distinct_terms))
    return counted_df.withColumn("term", explode(distinct_terms))


def _apply_filters(
    pairs_df: DataFrame, filters: Sequence[AttributeFilter]
) -> DataFrame:
    for attribute_filter in filters:
        pairs_df = pairs_df.filter(attribute_filter.holds())
    return pairs_df
