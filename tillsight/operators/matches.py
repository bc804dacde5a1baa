"""Filtering, ranking and rank fusion of (``query_id``, ``doc_id``) matches from any retriever."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, rint, zeroifnull

from tillsight.operators.joins import union_all
from tillsight.operators.ranking import top_n_per_group

# Standard rank constant for reciprocal rank fusion.
RRF_RANK_CONSTANT = 60


@dataclass(frozen=True)
class AttributeFilter:
    """Compares a document's ``attribute`` column with the query's ``wanted`` column.

    ``comparison`` is ``equal``, ``less`` or, for keyword search, ``among`` (in a list of strings).
    A null query value disables the filter; a null attribute fails any active filter.
    """

    wanted: str
    attribute: str
    comparison: str = "equal"

    def holds(self) -> Column:
        filter_value = col(self.wanted)
        attribute = col(self.attribute)
        predicates = {
            "equal": attribute == filter_value,
            "less": attribute < filter_value,
            "among": array_contains(filter_value, attribute.cast("string")),
        }
        return filter_value.isNull() | predicates[self.comparison]


def top_k_per_query(
    matches_df: DataFrame, score_col: str, limit: int, places: int | None
) -> DataFrame:
    """Return the top ``limit`` matches per query by score, breaking ties by ``doc_id``.

    Rounding to ``places`` decimals keeps floating-point noise from affecting the order.
    """
    sort_score = (
        col(score_col) if places is None else rint(col(score_col) * 10.0**places)
    )
    return top_n_per_group(
        matches_df, ["query_id"], [sort_score.desc(), "doc_id"], limit
    )


def fuse_rankings(**rankings: DataFrame) -> DataFrame:
    """Apply reciprocal rank fusion, keeping each ranking's ``position`` under its keyword name."""
    combined_df = union_all(
        ranking_df.select("query_id", "doc_id", col("position").alias(name))
        for name, ranking_df in rankings.items()
    )
    reciprocal_ranks = [
        zeroifnull(1 / (RRF_RANK_CONSTANT + col(name))) for name in rankings
    ]
    return (
        combined_df.groupBy("query_id", "doc_id")
        .agg(*[F.min(name).alias(name) for name in rankings])
        .withColumn("score", sum(reciprocal_ranks))
    )
