"""Streaming join of fee lines and authorisations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.incremental import LateArrivalJoin, append_new_keys
from tillsight.operators.joins import union_all
from tillsight.plans.tiers.definitions import CARD_DETAILS, card_details
from tillsight.sources.raw import open_tables
from tillsight.sources.stored import Load
from tillsight.sources.warehouse import Warehouse
from tillsight.streaming.runtime import REPLAY_BATCHES, replay, start_query

MATCHED_TABLE = "live_matched_fee_lines"

_FEE_LINE_COLUMNS = (
    "fee_line_id",
    "auth_id",
    "merchant_id",
    "fee_type",
    "fee_category",
    "fee_amount_eur",
)
_ATTEMPT_COLUMNS = ("auth_id", "auth_timestamp", *CARD_DETAILS, "posted_at")


def open_live_fee_matches(warehouse: Warehouse) -> LateArrivalJoin:
    """Open the matched and pending fee lines maintained by :func:`follow_fee_matches`."""
    attempts_table = warehouse.table(f"{MATCHED_TABLE}_attempts")
    return LateArrivalJoin(
        warehouse, MATCHED_TABLE, attempts_table, "auth_id", "fee_line_id"
    )


def follow_fee_matches(
    fee_lines: DataFrame,
    authorisations: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each fee line as soon as both it and its authorisation have arrived.

    Without a time bound, Spark's stream-stream join would keep every line in state indefinitely.
    Instead, the streams are unioned into shared micro-batches and only unmatched lines are buffered.
    """
    fee_join = open_live_fee_matches(warehouse)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        is_fee_line = col("fee_line_id").isNotNull()
        attempts_df = batch_df.filter(~is_fee_line).select(*_ATTEMPT_COLUMNS)
        append_new_keys(
            fee_join.parents, attempts_df, ["auth_id"], load, dated_by="posted_at"
        )
        fee_lines_df = batch_df.filter(is_fee_line).select(
            *_FEE_LINE_COLUMNS, "posted_at"
        )
        fee_join.apply(
            fee_lines_df,
            load,
            card_details,
            [*_FEE_LINE_COLUMNS, "auth_date", *CARD_DETAILS],
        )

    combined_df = union_all(
        [
            fee_lines.select(*_FEE_LINE_COLUMNS, "posted_at"),
            authorisations.select(*_ATTEMPT_COLUMNS),
        ]
    )
    return start_query(
        fee_join.matched, combined_df, warehouse, process_batch, interval
    )


def stream_fee_authorisation_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Join the fee line and authorisation streams, regardless of arrival order."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_stream = partial(follow_fee_matches, warehouse=warehouse)
    replay(
        MATCHED_TABLE,
        tables,
        warehouse,
        ["fee_lines", "authorisations"],
        start_stream,
        batches,
    )
    return warehouse.table(MATCHED_TABLE).read()
