"""A metrics layer: define metrics once, then query them by any reachable dimension.

Every metric is a sum of row-level facts or a ratio of two such sums. Facts are aggregated at
their own grain and then rolled up along many-to-one relationships, so joins cannot fan out.
Pre-aggregating before each join also reduces a hot key to a few rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    grouping_id,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.functions.arithmetic import safe_divide
from tillsight.operators.joins import lookup_join, prefilter_by_key_hashes, union_all
from tillsight.operators.reshape import explode_records
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import RawTables
from tillsight.sources.sizing import broadcast_if_tiny

_SPREAD_VALUES = 2**14

Filters = Mapping[str, Callable[[Column], Column]]


class RefusedRequest(ValueError):
    """Raised when the model cannot answer a request correctly."""

    status: str


class UnknownNameError(RefusedRequest):
    """Raised when a requested name or synonym is not defined in the model."""

    status = "unknown"


class FanOutError(RefusedRequest):
    """A dimension that would count the rows of a metric more than once."""

    status = "fan_out"


@dataclass(frozen=True)
class Entity:
    """A table and its primary key. ``parents`` maps each parent table to its foreign key column."""

    table: str
    key: str
    parents: Mapping[str, str] = field(default_factory=dict)
    has_copies: bool = False


@dataclass(frozen=True)
class Fact:
    """An additive row-level SQL expression on a table, whose sum is cast to ``total_type``."""

    name: str
    table: str
    sql: str
    total_type: str = "bigint"

    def total(self) -> Column:
        """Return the sum expression. With no rows, counts are 0 and monetary amounts stay null."""
        sum_expr = F.sum(self.name).cast(self.total_type)
        return (
            zeroifnull(sum_expr) if self.total_type == "bigint" else sum_expr
        ).alias(self.name)


@dataclass(frozen=True)
class Dimension:
    """A row-level SQL expression on a table, used to group or filter metrics."""

    name: str
    table: str
    sql: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Metric:
    """The total of a fact, or its ratio to the total of ``per`` multiplied by ``scale``."""

    name: str
    fact: Fact
    per: Fact | None = None
    scale: int = 1
    synonyms: tuple[str, ...] = ()

    @property
    def facts(self) -> tuple[Fact, ...]:
        return (self.fact, self.per) if self.per else (self.fact,)

    def value(self) -> Column:
        """Return the expression that computes the metric from its aggregated facts."""
        if self.per is None:
            return col(self.fact.name)
        return safe_divide(self.fact.name, self.per.name, self.scale)


class MetricModel:
    """A model of tables, dimensions and metrics, with at most one join path to each ancestor."""

    def __init__(
        self,
        entities: Iterable[Entity],
        dimensions: Iterable[Dimension],
        metrics: Iterable[Metric],
    ):
        self.entities = {entity.table: entity for entity in entities}
        self.dimensions = tuple(dimensions)
        self.metrics = tuple(metrics)
        self._dimension_words = _build_vocabulary(self.dimensions)
        self._metric_words = _build_vocabulary(self.metrics)
        for table in self.entities:
            reachable = self._reach(table)
            if len(reachable) > len(set(reachable)):
                raise ValueError(f"{table} reaches a table by more than one path")

    def metric(self, word: str) -> Metric:
        """Look up a metric by name or synonym, ignoring case."""
        return _resolve_name(self._metric_words, word, "metric")

    def dimension(self, word: str) -> Dimension:
        """Look up a dimension by name or synonym, ignoring case."""
        return _resolve_name(self._dimension_words, word, "dimension")

    def can_group(self, metric: Metric, dimension: Dimension) -> bool:
        """Return whether each of the metric's rows maps to a single dimension value."""
        return all(dimension.table in self._reach(fact.table) for fact in metric.facts)

    def query(
        self,
        tables: RawTables,
        metrics: Sequence[str],
        dimensions: Sequence[str] = (),
        where: Filters | None = None,
    ) -> DataFrame:
        """Compute metrics grouped by dimensions. ``where`` maps dimensions to filter predicates.

        Rows with an unmatched foreign key form a null group, so groups add up to the grand total.
        """
        totals_df = self.totals(tables, metrics, dimensions, where)
        metric_exprs = [
            metric.value().alias(metric.name) for metric in map(self.metric, metrics)
        ]
        return totals_df.select(
            *[self.dimension(name).name for name in dimensions], *metric_exprs
        )

    def totals(
        self,
        tables: RawTables,
        metrics: Sequence[str],
        dimensions: Sequence[str] = (),
        where: Filters | None = None,
        *,
        subsets: Sequence[Sequence[str]] = (),
        needed_keys: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Like :meth:`query`, but return the fact totals, which can be rolled up further.

        Grouping by many dimensions at once barely reduces the row count. Pass distinct ``subsets``
        of the dimension names to aggregate them as grouping sets in a single pass instead. The
        ``subset`` column holds the zero-based index of each row's grouping set.

        ``needed_keys`` maps a parent table to the only keys whose totals the caller will use.
        Rows with other keys may then be dropped before any shuffle.
        """
        group_dims = _deduplicate(map(self.dimension, dimensions))
        filters = {
            self.dimension(name): predicate for name, predicate in (where or {}).items()
        }
        requested_metrics = [self.metric(name) for name in metrics]
        for metric in requested_metrics:
            for dimension in (*group_dims, *filters):
                self._require_grain(metric, dimension)
        facts = _deduplicate(
            fact for metric in requested_metrics for fact in metric.facts
        )
        names = [dimension.name for dimension in group_dims]
        sums = [fact.total() for fact in facts]
        facts_df = union_all(
            self._carry(
                tables, chain, group_dims, filters, needed_keys or {}, len(subsets) < 2
            )
            for chain in self._chains(facts)
        )
        if len(subsets) < 2:
            totals_df = facts_df.groupBy(*(subsets[0] if subsets else names)).agg(*sums)
            return totals_df.withColumn("subset", lit(0)) if subsets else totals_df
        bits = {name: 2**position for position, name in enumerate(reversed(names))}
        grouping_ids = [
            sum(bits[name] for name in names if name not in subset)
            for subset in subsets
        ]
        subset_index = (
            array_position(lit(grouping_ids).cast("array<long>"), col("subset")) - 1
        )
        totals_df = facts_df.groupingSets(subsets, *names).agg(
            *sums, grouping_id().alias("subset")
        )
        return totals_df.withColumn("subset", subset_index.cast("int"))

    def answer(
        self, tables: RawTables, requests: Sequence[tuple[str, str]]
    ) -> DataFrame:
        """Evaluate (metric, dimension) requests, numbered from 1. An invalid one yields one row.

        Requests that use the same fact table and need a join share a single pass over that table.
        """
        rejected, batches = [], {}
        for request_no, (metric_name, dimension_name) in enumerate(requests, start=1):
            try:
                metric, dimension = self.metric(metric_name), self.dimension(
                    dimension_name
                )
                self._require_grain(metric, dimension)
            except RefusedRequest as error:
                rejected.append((request_no, error.status, None, None))
            else:
                batch_key = (metric.fact.table, dimension.table == metric.fact.table)
                batches.setdefault(batch_key, {})[request_no] = (metric, dimension)
        schema = (
            "request_no int, status string, dimension_value string, metric_value double"
        )
        result_dfs = [
            self._answer_together(tables, batch) for batch in batches.values()
        ]
        return union_all(
            [create_local_dataframe(tables.spark, rejected, schema), *result_dfs]
        )

    def _answer_together(
        self, tables: RawTables, requests: dict[int, tuple[Metric, Dimension]]
    ) -> DataFrame:
        metrics, dimensions = zip(*requests.values())
        facts = _deduplicate(fact for metric in metrics for fact in metric.facts)
        totals_df = self.totals(
            tables,
            [metric.name for metric in metrics],
            [dim.name for dim in dimensions],
        )
        per_request = explode_records(
            {
                "request_no": request_no,
                "dimension_value": col(dimension.name).cast("string"),
            }
            for request_no, (_, dimension) in requests.items()
        )
        metric_exprs = [
            when(col("request_no") == request_no, metric.value().cast("double"))
            for request_no, (metric, _) in requests.items()
        ]
        return (
            totals_df.select(per_request, *[fact.name for fact in facts])
            .groupBy("request_no", "dimension_value")
            .agg(*[fact.total() for fact in facts])
            .select(
                "request_no",
                lit("ok").alias("status"),
                "dimension_value",
                coalesce(*metric_exprs).alias("metric_value"),
            )
        )

    def _require_grain(self, metric: Metric, dimension: Dimension) -> None:
        if not self.can_group(metric, dimension):
            raise FanOutError(
                f"{metric.name} by {dimension.name} would count rows more than once"
            )

    def _reach(self, table: str) -> list[str]:
        """Return the table and all of its ancestors, each listed before its parents."""
        parents = self.entities[table].parents
        return [
            table,
            *(ancestor for parent in parents for ancestor in self._reach(parent)),
        ]

    def _chains(self, facts: Sequence[Fact]) -> list[list[Fact]]:
        """Group facts that lie on the same child-to-parent join path, finest grain first."""
        chains: list[list[Fact]] = []
        for fact in sorted(facts, key=lambda fact: -len(self._reach(fact.table))):
            candidates = [
                chain for chain in chains if fact.table in self._reach(chain[-1].table)
            ]
            if candidates:
                candidates[0].append(fact)
            else:
                chains.append([fact])
        return chains

    def _carry(
        self,
        tables: RawTables,
        facts: Sequence[Fact],
        group_dims: Sequence[Dimension],
        filters: Mapping[Dimension, Callable[[Column], Column]],
        needed_keys: Mapping[str, DataFrame],
        pre_aggregate: bool,
    ) -> DataFrame:
        """Join the finest-grained table to its ancestors, adding their facts and dimensions.

        Rows that reference a parent the reader cannot access are excluded, so even a grand total
        does not leak restricted rows. Unless ``pre_aggregate`` is set, rows are joined unaggregated
        to parents that contribute no facts, and hot keys are salted instead.
        """
        dimensions = _deduplicate([*group_dims, *filters])
        reachable = self._reach(facts[0].table)
        restricted = {table for table in reachable if tables.hides_rows_of(table)}
        required = restricted | {
            definition.table for definition in (*facts, *dimensions)
        }
        path = [
            table for table in reachable if required.intersection(self._reach(table))
        ]

        result_df = None
        for table in path:
            entity = self.entities[table]
            key = f"_key_{table}"
            key_cols = {table: entity.key, **entity.parents}
            table_df = tables[table].selectExpr(
                *[
                    f"{column} AS _key_{name}"
                    for name, column in key_cols.items()
                    if name in path
                ],
                *[
                    f"{d.sql} AS {d.name}"
                    for d in (*dimensions, *facts)
                    if d.table == table
                ],
            )
            for name in needed_keys.keys() & key_cols.keys() & set(path):
                table_df = prefilter_by_key_hashes(
                    table_df, needed_keys[name].toDF(f"_key_{name}")
                )
            conditions = [
                predicate(col(d.name))
                for d, predicate in filters.items()
                if d.table == table
            ]
            if result_df is None:
                table_df = _apply_filters(table_df, conditions)
            if entity.has_copies:
                table_df = table_df.dropDuplicates([key])
            if result_df is None:
                salt = pmod(xxhash64(key), lit(_SPREAD_VALUES))
                result_df = (
                    table_df if pre_aggregate else table_df.withColumn("_spread", salt)
                ).drop(key)
                continue
            joined_facts = [fact for fact in facts if fact.name in result_df.columns]
            grain = result_df.drop(
                "_spread", *[fact.name for fact in joined_facts]
            ).columns
            how = _join_type(
                keep_children=not restricted.intersection(self._reach(table)),
                keep_parents=any(fact.table == table for fact in facts),
            )
            if "_spread" in result_df.columns and how in ("left", "inner"):
                (child,) = (
                    e for e in map(self.entities.get, path) if table in e.parents
                )
                child_keys_df = tables[child.table].select(
                    col(child.parents[table]).alias(key)
                )
                skew_options = {"spread_by": "_spread", "skew_like": child_keys_df}
                joined_df = lookup_join(
                    result_df, broadcast_if_tiny(table_df), key, how=how, **skew_options
                )
            else:
                totals_df = result_df.groupBy(*grain).agg(
                    *[fact.total() for fact in joined_facts]
                )
                joined_df = totals_df.join(table_df, key, how)
            result_df = _apply_filters(joined_df.drop(key), conditions)
        return result_df.drop("_spread")


def _join_type(keep_children: bool, keep_parents: bool) -> str:
    if keep_children:
        return "full" if keep_parents else "left"
    return "right" if keep_parents else "inner"


def _apply_filters(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    for condition in conditions:
        df = df.filter(condition)
    return df


def _deduplicate(items: Iterable) -> list:
    return list(dict.fromkeys(items))


def spoken(word: str) -> str:
    """Normalise a name or synonym for lookup: lower case, with single spaces between words."""
    return " ".join(word.lower().replace("_", " ").split())


def _build_vocabulary(definitions: Iterable[Dimension | Metric]) -> dict:
    vocabulary = {}
    for definition in definitions:
        for name in map(spoken, (definition.name, *definition.synonyms)):
            if vocabulary.setdefault(name, definition) is not definition:
                raise ValueError(
                    f"{name!r} would mean both {vocabulary[name].name} and {definition.name}"
                )
    return vocabulary


def _resolve_name(vocabulary: dict, word: str, kind: str):
    if spoken(word) not in vocabulary:
        raise UnknownNameError(f"no {kind} is called {word!r}")
    return vocabulary[spoken(word)]
