"""Streaming jobs that update customer ratings incrementally from payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.scoring import on_time_score, payment_counts, rating_bucket
from duebook.operators.ordered import sum_preceding, with_running
from duebook.operators.spread import broadcast_if_small
from duebook.rating.mart import Dimensions, get_mart_table
from duebook.rating.scores import with_rating
from duebook.rating.totals import COUNTS_SCHEMA, PayerTotals
from duebook.schemas import SCORE_TYPE
from duebook.sources.scratch import materialize_and_count
from duebook.sources.warehouse import AppendTable, Warehouse
from duebook.streaming.runner import BatchSink

ALERTS_SCHEMA = {
    "customerid": "bigint",
    "entered_at": "timestamp_ntz",
    "old_bucket": "string",
    "new_bucket": "string",
    "sys_rating": SCORE_TYPE,
    "payments": "bigint",
}


def start_live_mart(
    warehouse: Warehouse,
    payments: DataFrame,
    customers: DataFrame,
    agency: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that refreshes the mart from the stored counts and each batch of payments.

    The first micro-batch after startup joins all payers with the dimensions, which may have
    changed. Later batches update only the payers they contain. Batch numbers are used as mart
    versions, so this stream must be the mart's only writer: other jobs must not rebuild it.
    """
    totals = PayerTotals(warehouse, "live_mart_totals")
    mart = get_mart_table(warehouse)
    dimensions = Dimensions(customers, agency)
    first_batch_number = mart.version() + 1

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        ratings = with_rating(totals.add(batch_df, batch_number))
        if batch_number == first_batch_number:
            mart.replace(dimensions.mart_rows(ratings), batch_number)
        else:
            changed_ratings = ratings.filter(col("action") != "kept")
            mart.replace(
                dimensions.refreshed(mart.read(), changed_ratings), batch_number
            )

    def get_last_committed_batch() -> int:
        if mart.version() > totals.table.version():
            raise RuntimeError(
                f"Another job has rebuilt {mart.folder.path}; use a separate target"
            )
        return mart.version()

    return BatchSink(
        warehouse, "live_mart", write_batch, get_last_committed_batch
    ).start(payments, every)


def bucket_alerts(warehouse: Warehouse) -> AppendTable:
    """Open the append-only table of rating bucket changes."""
    return warehouse.log("bucket_alerts", ALERTS_SCHEMA)


def start_bucket_alerts(
    warehouse: Warehouse, payments: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends an alert whenever a customer's rating bucket changes.

    Micro-batches must cover successive ranges of ``entered_at``. State is kept in a table because
    per-key streaming state would send all of a large customer's payments to one task, causing skew.
    """
    totals = PayerTotals(warehouse, "bucket_alert_totals")

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Write alerts first: they depend on the totals from before this batch.
        bucket_alerts(warehouse).append(
            detect_bucket_changes(batch_df, totals.table.read()), batch_number
        )
        totals.add(batch_df, batch_number)

    return BatchSink(
        warehouse, "bucket_alerts", write_batch, totals.table.version
    ).start(payments, every)


def detect_bucket_changes(payments: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Return a row for each customer and ``entered_at`` at which the rating bucket changes.

    ``previous_totals`` seeds each customer's running counts as a row with a null timestamp.
    """
    counts_by_timestamp, row_count = materialize_and_count(
        payments.dropna(subset="customerid")
        .groupBy("customerid", "entered_at")
        .agg(*payment_counts())
    )
    payer_ids = broadcast_if_small(counts_by_timestamp.select("customerid"), row_count)
    initial_counts = previous_totals.join(payer_ids, "customerid", "left_semi").select(
        *COUNTS_SCHEMA
    )
    return (
        with_running(
            counts_by_timestamp.unionByName(initial_counts, allowMissingColumns=True),
            ["customerid"],
            ["entered_at"],
            before=sum_preceding("payments"),
            late_before=sum_preceding("late_payments"),
        )
        .withColumns(
            {
                "old_bucket": rating_bucket(on_time_score("before", "late_before")),
                "payments": col("before") + col("payments"),
                "late_payments": col("late_before") + col("late_payments"),
            }
        )
        .transform(with_rating)
        .withColumnRenamed("rating_bucket", "new_bucket")
        .filter(col("old_bucket") != col("new_bucket"))
        .select(*ALERTS_SCHEMA)
    )
