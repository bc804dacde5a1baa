"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory. Input
columns outside the documents schema are dropped, regardless of name. Every stage processes the
full text of each document and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tillsight.llm.corpus import DOCUMENT_COLUMNS, read_table
from tillsight.llm.decontamination import find_benchmark_items
from tillsight.llm.jaccard_join import drop_near_duplicates
from tillsight.llm.jobs import STANDARD_MIX
from tillsight.llm.language_id import identify_languages, train_language_identifier
from tillsight.llm.raking import rake_and_sample, with_tokens_and_topic
from tillsight.llm.secret_scan import redact_secrets
from tillsight.session import build_session
from tillsight.sources.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop the rows it rejects.

    Null texts and texts without letters are dropped. A null language is filled with the prediction
    (``und`` if no document has a label); other nulls and duplicate rows pass through unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    accepted_df = identify_languages(docs, train_language_identifier(docs)).filter(
        ~col("rejected")
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Identical rows are deduplicated and rows with a null ID are dropped. Texts without words are
    never treated as duplicates of other documents.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; all other rows pass through unchanged."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    scanned_df = find_benchmark_items(docs.select(*DOCUMENT_COLUMNS), benchmark_df)
    return scanned_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``; rows without secrets pass through unchanged."""
    column_updates = {
        "text": coalesce("redacted", "text"),
        "n_chars": coalesce(length("redacted").cast("long"), "n_chars"),
    }
    redacted_df = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumns(column_updates).select(*DOCUMENT_COLUMNS)


def draw_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix of sources, languages and topics, with sampling probabilities.

    A null source or language forms its own group, and texts without words are never sampled.
    """
    enriched_df = with_tokens_and_topic(docs.select(*DOCUMENT_COLUMNS))
    return (
        rake_and_sample(enriched_df, STANDARD_MIX).filter("selected").drop("selected")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("mixing", draw_training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder to write the training mix to")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
