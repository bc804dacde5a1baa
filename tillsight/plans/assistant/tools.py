"""The assistant's metric lookup and keyword search tools.

Requests have the ``REQUEST_SCHEMA`` columns plus a ``scope``: one merchant group or all groups.
Each tool batches its requests, so the number of table scans does not grow with the request count.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    format_number,
    lit,
    map_keys,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from tillsight.operators.joins import lookup_join
from tillsight.operators.keyword_search import (
    ALL_SCOPES,
    MAX_RESULTS,
    bm25,
    build_transient_index,
)
from tillsight.operators.matches import AttributeFilter, top_k_per_query
from tillsight.plans.assistant.routing import MONTH, TEXT_ATTRIBUTES
from tillsight.plans.metrics.model import PAYMENTS
from tillsight.plans.search.indexes import build_search_documents
from tillsight.sources.corpora import CORPORA, Corpus
from tillsight.sources.raw import RawTables
from tillsight.sources.scratch import materialise

METRIC_TOOL = "metric_lookup"
ANSWER_SCHEMA = """
    request string, tool_name string, subject string, period string, label string,
    answer_value double, answer_text string, is_blank boolean, merit double"""

# Grouping sets of different request shapes are merged up to this many dimensions.
_MAX_SHARED_DIMENSIONS = 4


def tool_calls(
    requests: DataFrame, tables: RawTables, members: DataFrame
) -> list[Callable[[], DataFrame]]:
    """Build the callables that answer the requests, each returning ``ANSWER_SCHEMA`` rows.

    ``members`` has a row for each ``merchant_id`` in each ``scope``.
    """
    # Comparison requests group by month instead of filtering on it.
    filter_keys = map_keys("filters")
    filter_dims = when(F.col("compared"), array_remove(filter_keys, MONTH)).otherwise(
        filter_keys
    )
    metric_requests = requests.withColumns(
        {
            "metric": explode("metrics"),
            "pinned": filter_dims,
            "of_group": F.col("scope") != ALL_SCOPES,
        }
    ).withColumn("shape", to_json(struct("pinned", "breakdown", "compared")))
    # Safe to collect: the model bounds the request kinds (a metric and two dimension lists).
    kinds = metric_requests.select(
        "metric", "of_group", "shape", "pinned", "breakdown", "compared"
    )
    batches = {}
    for kind in kinds.distinct().collect():
        batches.setdefault(
            (PAYMENTS.metric(kind.metric).fact.table, kind.of_group), []
        ).append(kind)
    corpus_names = {
        name for (name,) in requests.select(explode("corpora")).distinct().collect()
    }
    return [
        *(
            partial(_compute_metric_answers, metric_requests, tables, members, batch)
            for batch in batches.values()
        ),
        *(
            partial(_search_texts, requests, tables, members, x)
            for x in CORPORA
            if x.name in corpus_names
        ),
    ]


def _compute_metric_answers(
    requests: DataFrame, tables: RawTables, members: DataFrame, kinds: list
) -> DataFrame:
    """Aggregate a fact table once by a few grouping sets, then roll up to each request shape."""
    metrics = [
        PAYMENTS.metric(name) for name in sorted({kind.metric for kind in kinds})
    ]
    facts = list(dict.fromkeys(fact for metric in metrics for fact in metric.facts))
    agg_exprs = [fact.total() for fact in facts]
    is_scoped = kinds[0].of_group
    shapes = {kind.shape: kind for kind in kinds}
    required_sets = [_required_dimensions(kind) for kind in shapes.values()]
    dimensions = sorted(set().union(*required_sets))
    grouping_sets = [dimensions] if is_scoped else _find_covering_sets(required_sets)

    names = [metric.name for metric in metrics]
    if is_scoped:
        needed_keys = {"merchants": members.select("merchant_id")}
        totals = PAYMENTS.totals(
            tables, names, [*dimensions, "merchant_id"], needed_keys=needed_keys
        )
        totals = (
            totals.join(members, "merchant_id")
            .groupBy("scope", *dimensions)
            .agg(*agg_exprs)
        )
        totals = totals.withColumn("subset", lit(0))
    else:
        totals = PAYMENTS.totals(tables, names, dimensions, subsets=grouping_sets)
        totals = totals.withColumn("scope", lit(ALL_SCOPES))
    rolled_up = materialise(
        totals.select(
            "scope",
            "subset",
            *[fact.name for fact in facts],
            _explode_shapes(shapes, grouping_sets),
        )
        .filter("subset = from_subset")
        .groupBy("scope", "shape", "pinned_values", "labels", "month")
        .agg(*agg_exprs)
    )

    batch_requests = requests.filter(
        F.col("metric").isin(names) & (F.col("of_group") == is_scoped)
    )
    is_named_month = array_contains(
        try_element_at("filters", lit(MONTH)), F.col("month")
    )
    period = when(
        F.col("compared"),
        when(is_named_month, "named months").otherwise("other months"),
    )
    values = [
        when(F.col("metric") == m.name, m.value().cast("double")) for m in metrics
    ]
    value = coalesce(*values)
    return (
        batch_requests.withColumn("pinned_values", explode(_filter_combinations()))
        .join(rolled_up, ["scope", "shape", "pinned_values"])
        .groupBy("request", "lowest_first", "metric", period.alias("period"), "labels")
        .agg(*agg_exprs)
        .select(
            "request",
            lit(METRIC_TOOL).alias("tool_name"),
            F.col("metric").alias("subject"),
            "period",
            when(size("labels") > 0, array_join("labels", " / ", "(none)")).alias(
                "label"
            ),
            value.alias("answer_value"),
            format_number(value, 2).alias("answer_text"),
            (value.isNull() | exists("labels", lambda x: x.isNull())).alias("is_blank"),
            when(F.col("lowest_first"), value).otherwise(-value).alias("merit"),
        )
    )


def _required_dimensions(kind: Row) -> set[str]:
    return {*kind.pinned, *kind.breakdown, *[MONTH] * kind.compared}


def _find_covering_sets(required_sets: list[set[str]]) -> list[list[str]]:
    """Greedily build a few small grouping sets so that each required set is a subset of one."""
    grouping_sets: list[set[str]] = []
    for dims in sorted(required_sets, key=lambda dims: (-len(dims), sorted(dims))):
        candidates = [
            s
            for s in grouping_sets
            if dims <= s or len(s | dims) <= _MAX_SHARED_DIMENSIONS
        ]
        if candidates:
            min(candidates, key=lambda s: len(dims - s)).update(dims)
        else:
            grouping_sets.append(set(dims))
    return [sorted(s) for s in grouping_sets]


def _explode_shapes(shapes: dict, grouping_sets: list[list[str]]) -> Column:
    """Explode an aggregate row into one row per shape, with its filter and group-by values."""

    def find_set_index(kind: Row) -> int:
        return next(
            i
            for i, s in enumerate(grouping_sets)
            if _required_dimensions(kind) <= set(s)
        )

    def to_array_sql(names: list[str]) -> str:
        return f"cast(array({', '.join(f'string({name})' for name in names)}) AS array<string>)"

    structs = [
        f"struct('{shape}' AS shape, {to_array_sql(kind.pinned)} AS pinned_values,"
        f" {to_array_sql(kind.breakdown)} AS labels, {find_set_index(kind)} AS from_subset,"
        f" string({MONTH if kind.compared else 'NULL'}) AS month)"
        for shape, kind in shapes.items()
    ]
    return expr(f"inline(array({', '.join(structs)}))")


def _filter_combinations() -> Column:
    """Build the Cartesian product of allowed filter values, so filters can run as an equi-join."""

    def add_dimension(acc: Column, dimension: Column) -> Column:
        def extend_prefix(prefix: Column) -> Column:
            return transform(
                F.col("filters")[dimension], lambda x: array_append(prefix, x)
            )

        return flatten(transform(acc, extend_prefix))

    return aggregate(
        "pinned", expr("cast(array(array()) AS array<array<string>>)"), add_dimension
    )


def _search_texts(
    requests: DataFrame, tables: RawTables, members: DataFrame, corpus: Corpus
) -> DataFrame:
    """Return the top BM25 matches for each request's topic among documents passing its filters."""
    attributes = TEXT_ATTRIBUTES[corpus.name]
    filters = [
        AttributeFilter(f"wanted_{name}", col, "among")
        for name, col in attributes.items()
    ]
    queries = requests.filter(array_contains("corpora", corpus.name)).select(
        F.col("request").alias("query_id"),
        F.col("topic").alias("query_text"),
        "scope",
        *[
            try_element_at("filters", lit(name)).alias(f"wanted_{name}")
            for name in attributes
        ],
    )
    scopes = members.groupBy("merchant_id").agg(
        array_sort(collect_set("scope")).alias("scope")
    )
    documents = build_search_documents(corpus, tables)
    scoped_documents = lookup_join(
        documents, scopes, "merchant_id", spread_by="doc_id", how="left"
    )
    index = build_transient_index(
        scoped_documents, ["scope", *set(attributes.values())]
    )
    hits = top_k_per_query(
        bm25(index, queries, filters, scope="scope"), "score", MAX_RESULTS, places=6
    )
    return hits.join(documents, "doc_id").selectExpr(
        "query_id AS request",
        f"'{corpus.noun}_search' AS tool_name",
        f"'{corpus.name}' AS subject",
        "doc_id AS label",
        "score AS answer_value",
        "text AS answer_text",
        "false AS is_blank",
        "double(position) AS merit",
    )
