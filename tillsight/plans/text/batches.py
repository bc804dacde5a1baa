"""Build prompts from requests and split raw responses into individual numbered texts."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    expr,
    format_string,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from tillsight.functions.arithmetic import rounded_ratio
from tillsight.functions.text import normalise_whitespace, zero_pad
from tillsight.operators.joins import lookup_join, union_all
from tillsight.operators.ranking import running_totals
from tillsight.operators.reshape import repeat_rows
from tillsight.session import run_concurrently
from tillsight.sources.raw import open_tables
from tillsight.sources.scratch import materialise
from tillsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REQUEST_COLUMNS = ("job_id", "corpus", "theme")
BATCH_SIZE = 25
MIN_TEXT_LENGTH = 40
# Styles are assigned to batches round-robin to vary the texts within a request.
STYLES = (
    "terse",
    "precise",
    "curious",
    "comparing",
    "measured",
    "insistent",
    "brief",
    "technical",
)
PROMPT = f"Write {BATCH_SIZE} %s texts on %s in a %s style, separated by |||."
SEPARATOR_PATTERN = r"\|\|\|"
LIST_MARKER_PATTERN = r"^[\s0-9*.)-]+"
ID_PREFIXES = {"FEEDBACK": "FB-", "CASES": "CS-"}


def text_request_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one prompt for each batch needed to reach a request's target count.

    The expected batch and text counts per corpus are stored in ``planned_texts``.
    """
    batches = open_tables(spark, data_dir)["text_batches"]
    requests = batches.groupBy(*REQUEST_COLUMNS).agg(
        F.max("target_count").alias("target_count")
    )
    batch_count = expr(f"(target_count + {BATCH_SIZE - 1}) div {BATCH_SIZE}")
    style = get(lit(list(STYLES)), "angle_no")
    prompts = (
        repeat_rows(requests, batch_count, "batch_no")
        .withColumn("angle_no", ((col("batch_no") - 1) % len(STYLES)).cast("int"))
        .withColumn("prompt", format_string(PROMPT, "corpus", "theme", style))
    )
    warehouse = Warehouse(spark, warehouse_dir)
    written = warehouse.store("text_requests", prompts)
    planned = written.groupBy("corpus").agg(count("*").alias("batches"))
    warehouse.store(
        "planned_texts", planned.withColumn("texts", BATCH_SIZE * planned.batches)
    )
    return written


def split_and_rank_texts(batches: DataFrame) -> DataFrame:
    """Split responses into one row per text, ranked consecutively within each request.

    Ranks are derived from a running total over batches, which avoids sorting individual texts
    or numbering a large request in a single task.
    """
    batches_with_totals = running_totals(
        batches,
        REQUEST_COLUMNS,
        ["batch_no", "batch_id"],
        {"texts_so_far": array_size(_extract_valid_texts())},
    )
    return (
        batches_with_totals.withColumn("pieces", _extract_valid_texts())
        .withColumn("texts_before", col("texts_so_far") - array_size("pieces"))
        .select("*", posexplode_outer("pieces").alias("place", "piece"))
        .filter(col("place").isNotNull())
        .select(
            *batches.drop("response_text").columns,
            "piece.piece_no",
            _strip_list_marker(col("piece.text")).alias("item_text"),
            (col("texts_before") + col("place") + 1).alias("theme_rank"),
        )
    )


def text_split_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the individual texts from all responses, dropping short fragments and list markers."""
    texts = split_and_rank_texts(open_tables(spark, data_dir)["text_batches"]).select(
        "batch_id",
        "piece_no",
        *REQUEST_COLUMNS,
        "rating_band",
        "batch_no",
        "item_text",
        "theme_rank",
    )
    return Warehouse(spark, warehouse_dir).store("text_items", texts)


def text_yield_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request met its target, with its distinct text count and mean length."""
    text_counts = (
        open_tables(spark, data_dir)["text_batches"]
        .select(*REQUEST_COLUMNS, "target_count", inline_outer(_extract_valid_texts()))
        .groupBy(*REQUEST_COLUMNS, _strip_list_marker(col("text")).alias("item_text"))
        .agg(
            F.max("target_count").alias("target_count"),
            count("piece_no").alias("copies"),
        )
    )
    mean_length = rounded_ratio(
        F.sum(length("item_text") * col("copies")), F.sum("copies"), 0
    )
    meets_target = col("produced") >= col("target_count")
    return (
        text_counts.groupBy(*REQUEST_COLUMNS)
        .agg(
            F.max("target_count").alias("target_count"),
            F.sum("copies").alias("produced"),
            count("item_text").alias("distinct_texts"),
            mean_length.cast("long").alias("avg_chars"),
        )
        .withColumn("yield_status", when(meets_target, "OK").otherwise("SHORT"))
    )


def assemble_records(batches: DataFrame) -> DataFrame:
    """Limit each request's texts to its target count and assign consecutive IDs per corpus.

    A record's number is its rank plus the record count of all preceding requests, so only the
    requests need to be sorted.
    """
    batches = batches.filter(col("corpus").isin(*ID_PREFIXES))
    text_count = zeroifnull(F.sum(array_size(_extract_valid_texts())))
    quota = greatest(least(text_count, F.max("target_count")), lit(0))
    quotas = materialise(batches.groupBy(*REQUEST_COLUMNS).agg(quota.alias("quota")))
    request_key = struct(*REQUEST_COLUMNS).alias("request")
    offsets = running_totals(
        quotas, ["corpus"], ["theme", "job_id"], {"records_so_far": col("quota")}
    ).select(
        request_key,
        "quota",
        (col("records_so_far") - col("quota")).alias("records_before"),
    )
    prefix_map = map_from_arrays(
        lit(list(ID_PREFIXES)), lit(list(ID_PREFIXES.values()))
    )
    record_number = zero_pad(col("records_before") + col("theme_rank"), 6)
    return (
        lookup_join(
            split_and_rank_texts(batches).select("*", request_key),
            materialise(offsets),
            "request",
            spread_by="batch_id",
            skew_like=batches.select(request_key),
        )
        .filter(col("theme_rank") <= col("quota"))
        .select(
            concat(prefix_map[col("corpus")], record_number).alias("record_id"),
            "corpus",
            "theme",
            "job_id",
            "theme_rank",
            normalise_whitespace("item_text").alias("record_text"),
            "rating_band",
        )
    )


def text_record_assembly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one table of clean, numbered records per corpus, limited to each request's target."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = assemble_records(open_tables(spark, data_dir)["text_batches"]).drop(
        "rating_band"
    )

    def write_corpus(corpus: str) -> DataFrame:
        corpus_records = records.filter(col("corpus") == corpus)
        written = warehouse.store(f"{corpus.lower()}_records", corpus_records)
        log.info("%s: %d records", corpus, written.count())
        return written

    return union_all(
        run_concurrently(
            spark, *[partial(write_corpus, corpus) for corpus in ID_PREFIXES]
        )
    )


def _extract_valid_texts() -> Column:
    """Split a response and return the items that meet the minimum length, with their positions."""
    items = transform(
        split("response_text", SEPARATOR_PATTERN),
        lambda text, index: struct((index + 1).alias("piece_no"), text.alias("text")),
    )
    return F.filter(items, lambda item: length(trim(item.text)) >= MIN_TEXT_LENGTH)


def _strip_list_marker(text: Column) -> Column:
    return trim(regexp_replace(text, LIST_MARKER_PATTERN, ""))
