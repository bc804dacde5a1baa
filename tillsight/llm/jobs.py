"""Jobs that run each corpus operator on a full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from tillsight.llm.corpus import read_table
from tillsight.llm.decontamination import find_benchmark_items
from tillsight.llm.jaccard_join import link_documents
from tillsight.llm.language_id import identify_languages, train_language_identifier
from tillsight.llm.main_text import extract_main_text
from tillsight.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tillsight.llm.raking import TemperedTarget, rake_and_sample, with_tokens_and_topic
from tillsight.llm.secret_scan import KINDS, RULES, find_secrets
from tillsight.llm.toxicity import score_toxicity
from tillsight.llm.toxicity_training import train_toxicity_model
from tillsight.llm.voronoi_join import quantise_vector, top_inner_products

# Use square roots of the current shares to downweight large sources, languages and topics.
STANDARD_MIX = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.5),
    "topic": TemperedTarget(0.5),
}


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a masked language model trained on the full corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_pseudo_likelihood(
        documents, train_masked_model(documents), keep_text=False
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, along with the closest match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = find_benchmark_items(documents, read_table(spark, data_dir, "benchmark"))
    best_match = array_min(
        transform("leaks", lambda x: struct(x.edits, x.alias("leak")))
    ).leak
    return findings.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        best_match.item_id.alias("item_id"),
        best_match.edits.alias("word_edits"),
        best_match.start.alias("span_start"),
        best_match.end.alias("span_end"),
        to_json("leaks").alias("leaks"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, and count and fingerprint the plaintext ones.

    ``spans`` covers full matches; ``secret_spans`` excludes the key names in assignments.
    """
    findings = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    findings = findings.withColumn(
        "plain", F.filter("secrets", lambda x: size(x.encodings) == 0)
    )

    def count_plaintext(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str, start_field: str = "match_start") -> Column:
        def build_sort_key(span: Column) -> Column:
            rank = array_position(lit(list(KINDS)), span.kind)
            label = concat_ws(":", span.kind, span[start_field], span.end)
            return struct(span[start_field], rank, span.end, label.alias("label"))

        return array_join(sort_array(transform(spans_col, build_sort_key)).label, ",")

    return findings.select(
        "doc_id",
        *(count_plaintext(rule.kind) for rule in RULES),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        format_spans("secrets", "start").alias("secret_spans"),
        (size("secrets") - size("plain")).cast("long").alias("n_encoded"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantised in 1/256 steps."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantise_vector(col("embedding")).alias("embedding")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out from training."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select(
        "doc_id", (_assign_fold(4) == 2).alias("held_out"), "text", "lang"
    )
    model = train_language_identifier(documents.filter(~col("held_out")))
    return identify_languages(documents.drop("lang"), model).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "text"
    )
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    detail_columns = "n_hits", "n_misspelt", "n_mentioned", "strongest_term"
    return scored.select("doc_id", "held_out", "score", predicted, *detail_columns)


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling probability under the standard mix and flag those sampled."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    return rake_and_sample(with_tokens_and_topic(documents).drop("text"), STANDARD_MIX)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 75%."""
    return link_documents(read_table(spark, data_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
