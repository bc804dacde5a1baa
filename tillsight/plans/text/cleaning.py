"""Regex cleaning rules that keep free text consistent with the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillsight.functions.text import apply_regex_replacements, normalise_whitespace
from tillsight.operators.joins import union_all
from tillsight.sources.corpora import CORPORA
from tillsight.sources.raw import open_tables
from tillsight.sources.sizing import repartition_for_parallelism

# (pattern, replacement) pairs, applied in order: months and quarters outside the trading period,
# then competitor terminals, then competitor providers.
CLEANING_RULES = (
    ("[Jj]anuary|[Ff]ebruary|[Mm]arch", "June"),
    ("[Aa]pril", "July"),
    ("[Oo]ctober|[Nn]ovember|[Dd]ecember", "September"),
    ("Q1|Q2|Q4", "Q3"),
    ("[Tt]ervano ?[A-Za-z0-9/-]*", "Tavmo Desk"),
    ("[Kk]adrixo ?[A-Za-z0-9/-]*", "Tavmo Roam"),
    ("[Qq]orb ?[A-Z][0-9]{3}", "Tavmo Nano"),
    ("[Pp]ayvolo|[Zz]intap", "our previous provider"),
)


def text_rule_cleaning(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str]] = CLEANING_RULES,
) -> DataFrame:
    """Replace out-of-period dates and competitor brands in both corpora; normalise whitespace."""
    tables = open_tables(spark, data_dir)
    texts = union_all(
        tables[corpus.table].select(
            lit(corpus.name).alias("corpus"),
            col(corpus.id).alias("record_id"),
            col(corpus.text).alias("text"),
        )
        for corpus in CORPORA
    )
    return (
        repartition_for_parallelism(texts)
        .withColumn(
            "clean_text", normalise_whitespace(apply_regex_replacements("text", rules))
        )
        .withColumn("changed", ~col("clean_text").eqNullSafe(col("text")))
        .drop("text")
    )
