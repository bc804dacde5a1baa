"""Persisted search indexes, one per corpus.

Postings are partitioned by document and sorted by term within each file. This avoids a shuffle on
write and skew from frequent terms, while term filters can still skip most pages.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from tillsight.functions.dates import truncate_to_month
from tillsight.operators.incremental import combine_partials, append_idempotent
from tillsight.operators.joins import lookup_join, union_all
from tillsight.operators.keyword_search import (
    MAX_RESULTS,
    KeywordIndex,
    bm25,
    build_postings,
    with_doc_length,
)
from tillsight.operators.matches import AttributeFilter, top_k_per_query
from tillsight.session import run_concurrently
from tillsight.sources.corpora import CASES, CORPORA, FEEDBACK, Corpus
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.scratch import materialise
from tillsight.sources.stored import Load, MissingTable, StoredTable
from tillsight.sources.warehouse import Warehouse

MERCHANT_ATTRIBUTES = (
    "dba_name",
    "merchant_segment",
    "acquiring_region",
    "country_code",
    "mcc_description",
)
# Filterable attributes. All are denormalised into the postings, with the id as ``doc_id``.
ATTRIBUTES = {
    corpus: (
        corpus.id,
        corpus.date,
        corpus.theme,
        *extra_cols,
        "merchant_id",
        *MERCHANT_ATTRIBUTES,
    )
    for corpus, extra_cols in (
        (FEEDBACK, ["rating"]),
        (CASES, ["case_category", "priority"]),
    )
}
POSTING_ATTRIBUTES = {
    corpus: (*names[1:], "month") for corpus, names in ATTRIBUTES.items()
}
FOLD_EVERY = 16

_INDEX_ENTRY_KEY = ["doc_id", "indexed_by"]


class UnknownAttribute(ValueError):
    """Raised when a search filter references an attribute that the corpus does not have."""


def build_search_documents(corpus: Corpus, tables: RawTables) -> DataFrame:
    """Enrich corpus rows with merchant attributes, dropping rows with no matching merchant."""
    documents = tables[corpus.table].drop("contact_email")
    merchants = tables["merchants"].select("merchant_id", *MERCHANT_ATTRIBUTES)
    return (
        lookup_join(documents, merchants, "merchant_id", spread_by=corpus.id)
        .withColumnsRenamed(
            {corpus.id: "doc_id", corpus.text: "text", "text_vector": "vector"}
        )
        .withColumn("month", truncate_to_month(corpus.date))
    )


class StoredIndex:
    """The documents, postings and term statistics of one corpus.

    The index is append-only between rebuilds. Deleted or updated documents get a tombstone in the
    retired table and negative term counts as an offset. The statistics are committed last.
    """

    def __init__(self, warehouse: Warehouse, corpus: Corpus, prefix: str = ""):
        self.corpus = corpus
        self._warehouse = warehouse
        self.documents, self.postings, self.terms, self._retired, self._changes = (
            warehouse.table(f"{prefix}{corpus.noun}_{suffix}")
            for suffix in ("documents", "postings", "terms", "retired", "changes")
        )

    @property
    def exists(self) -> bool:
        return all(
            table.exists for table in (self.documents, self.postings, self.terms)
        )

    def add(self, tables: RawTables, load: Load) -> None:
        """Index the corpus rows in ``tables``, which must be new unless this is a full load."""
        self._apply(build_search_documents(self.corpus, tables), None, load)

    def rebuild(self, tables: RawTables) -> None:
        """Create or replace the index from all rows, purging tombstoned documents."""
        index_tables = (
            self.documents,
            self.postings,
            self.terms,
            self._retired,
            self._changes,
        )
        self.add(
            tables,
            Load(
                1 + max(table.last_load or 0 for table in index_tables), "index rebuilt"
            ),
        )

    def refresh(self, tables: RawTables) -> None:
        """Incrementally apply document and merchant inserts, updates and deletes to the index.

        An interrupted refresh is completed first. Nothing is written if there are no changes.
        """
        if not self.exists or self._is_half_rebuilt():
            self.rebuild(tables)
            return
        self._apply_stored_changes()
        changes = self._changes_to(build_search_documents(self.corpus, tables))
        if not changes.isEmpty():
            self._changes.replace(changes, load=self.terms.next_load())
            self._apply_stored_changes()

    def drop(self) -> None:
        """Drop the terms, postings and documents tables."""
        for table in (self.terms, self.postings, self.documents):
            table.drop()

    def statistics(self) -> DataFrame:
        """Return ``doc_frequency``, ``occurrences`` and the latest document date per term."""
        daily_counts = _merge_term_counts(self.terms.read().repartition("term"))
        return daily_counts.groupBy("term").agg(
            F.sum("doc_frequency").alias("doc_frequency"),
            F.sum("occurrences").alias("occurrences"),
            F.max("day").alias("latest_date"),
        )

    def entries(self) -> DataFrame:
        """Return all current postings with their term statistics, without access restrictions."""
        return lookup_join(
            self._live(self.postings), self.statistics(), "term", spread_by="doc_id"
        )

    def read(self) -> KeywordIndex:
        """Read the index as of its last committed load, with the caller's access restrictions."""
        restrict = self._warehouse.visible().restrict
        documents, postings = (
            restrict(table.name, self._live(table))
            for table in (self.documents, self.postings)
        )
        return KeywordIndex(documents, POSTING_ATTRIBUTES[self.corpus], postings)

    def search(self, text: str, where: Mapping[str, object] | None = None) -> DataFrame:
        """Return the top BM25 matches among documents whose attributes equal those in ``where``."""
        where = where or {}
        if unknown := sorted(where.keys() - set(ATTRIBUTES[self.corpus])):
            known = ", ".join(ATTRIBUTES[self.corpus])
            raise UnknownAttribute(
                f"{self.corpus.table} has no {unknown[0]}; there are {known}"
            )
        filter_cols = {
            f"wanted_{name}": lit([str(value)]) for name, value in where.items()
        }
        attributes = ["doc_id" if name == self.corpus.id else name for name in where]
        filters = [
            AttributeFilter(*pair, "among") for pair in zip(filter_cols, attributes)
        ]
        query = create_local_dataframe(
            self._warehouse.spark, [(0, text)], "query_id int, query_text string"
        )
        scores = bm25(
            self.read(),
            query.withColumns(filter_cols),
            filters,
            ATTRIBUTES[self.corpus][1:],
        )
        top_matches = top_k_per_query(scores, "score", MAX_RESULTS, places=6).drop(
            "query_id"
        )
        return top_matches.withColumnRenamed("doc_id", self.corpus.id)

    def _is_half_rebuilt(self) -> bool:
        return any(
            load.full_reason
            for load in self.documents.loads_after(self.terms.last_load)
        )

    def _live(self, table: StoredTable) -> DataFrame:
        last_committed_load = self.terms.last_load
        if last_committed_load is None:
            raise MissingTable(f"there is no index of {self.corpus.table}")
        df = table.read_after(Load(last_committed_load))
        if not self._retired.exists:
            return df
        tombstones = self._retired.read().filter(
            col("retired_by") <= last_committed_load
        )
        return df.join(tombstones, _INDEX_ENTRY_KEY, "left_anti").select(*df.columns)

    def _changes_to(self, current: DataFrame) -> DataFrame:
        """Return document upserts (``stays``) and deletes, each with the entry it ``replaces``.

        Only ids and row hashes are compared, so unchanged text is never shuffled.
        """
        row_hash = xxhash64(*current.columns, *map(isnull, current.columns))
        indexed = self._live(self.documents).select(
            "doc_id", row_hash.alias("old"), "indexed_by"
        )
        changed = materialise(
            indexed.join(
                current.select("doc_id", row_hash.alias("new")), "doc_id", "full"
            )
            .filter("NOT old <=> new")
            .selectExpr("doc_id", "indexed_by AS replaces", "new IS NOT NULL AS stays")
        )
        return union_all([current.join(changed, "doc_id"), changed.filter("NOT stays")])

    def _apply_stored_changes(self) -> None:
        load = self.terms.next_load()
        if self._changes.last_load == load.number:
            changes = self._changes.read()
            stale_keys = changes.selectExpr("doc_id", "replaces AS indexed_by").dropna()
            self._apply(
                changes.filter("stays").drop("replaces", "stays"), stale_keys, load
            )

    def _apply(
        self, documents: DataFrame, stale_keys: DataFrame | None, load: Load
    ) -> None:
        load_number = lit(load.number).cast("long")
        versioned_docs = with_doc_length(documents).withColumn(
            "indexed_by", load_number
        )
        stored_docs = append_idempotent(self.documents, versioned_docs, load)
        postings = build_postings(
            stored_docs, [*POSTING_ATTRIBUTES[self.corpus], "indexed_by"]
        )
        postings = append_idempotent(
            self.postings, postings.sortWithinPartitions("term"), load
        )
        counts = self._term_counts(postings, 1)
        if stale_keys is not None:
            self._retired.append(stale_keys.withColumn("retired_by", load_number), load)
            stale_docs = self.documents.read().join(
                stale_keys, _INDEX_ENTRY_KEY, "left_semi"
            )
            counts = counts.union(
                self._term_counts(build_postings(stale_docs, [self.corpus.date]), -1)
            )
        if load.number % FOLD_EVERY or not self.terms.is_extended_by(load):
            self.terms.append(_merge_term_counts(counts), load)
        elif not self.terms.has_load(load):
            self.terms.rewrite(
                None, _merge_term_counts(counts.union(self.terms.read())), load
            )

    def _term_counts(self, postings: DataFrame, sign: int) -> DataFrame:
        # Keep counts per day so a term's latest date stays correct when documents are deleted.
        return postings.selectExpr(
            "term",
            f"{self.corpus.date} AS day",
            f"{sign}L AS doc_frequency",
            f"{sign} * term_count AS occurrences",
        )


def rebuild_indexes(tables: RawTables, warehouse: Warehouse) -> list[StoredIndex]:
    """Create or replace the index of each corpus."""
    indexes = [StoredIndex(warehouse, corpus) for corpus in CORPORA]
    run_concurrently(
        tables.spark, *[partial(index.rebuild, tables) for index in indexes]
    )
    return indexes


def search_index_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the keyword indexes for feedback and support cases, and return their postings."""
    indexes = rebuild_indexes(
        open_tables(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return union_all(
        index.entries().select(
            lit(index.corpus.name).alias("corpus"),
            "term",
            "doc_id",
            "term_count",
            "doc_length",
            "doc_frequency",
            "merchant_segment",
            "acquiring_region",
        )
        for index in indexes
    )


def _merge_term_counts(counts: DataFrame) -> DataFrame:
    return combine_partials(counts, ["term", "day"]).filter(
        "doc_frequency != 0 OR occurrences != 0"
    )
