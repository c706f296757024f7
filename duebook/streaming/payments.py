"""Payment streams: deduplication and sliding-window lateness metrics."""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from duebook.functions.scoring import payment_counts
from duebook.schemas import MONEY_TOTAL_TYPE, PAYMENT_MASTER_SCHEMA
from duebook.sources.warehouse import AppendTable, SnapshotTable, Warehouse
from duebook.streaming.runner import BatchSink

WINDOW_DURATION = "28 days"
SLIDE_DURATION = "7 days"
# Spark aligns windows to 1970-01-01, a Thursday; this offset makes them start on Sundays.
SUNDAY_OFFSET = "3 days"

LATENESS_SCHEMA = {
    "window_start": "date",
    "payments": "bigint",
    "late_payments": "bigint",
    "late_share": "double",
    "amount_usd": MONEY_TOTAL_TYPE,
}


def open_distinct_payments_table(warehouse: Warehouse) -> AppendTable:
    """Open the table of deduplicated payments."""
    return warehouse.log("distinct_payments", PAYMENT_MASTER_SCHEMA)


def start_deduplication(
    warehouse: Warehouse, payments: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each payment row. Corrected rows differ, so they are kept.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines duplicates before the shuffle. A row is new if its minimum and maximum batch IDs match.
    """
    flagged_payments = (
        payments.withColumn(
            "batch", arrow_udf(_get_batch_number, LongType())("payment_id")
        )
        .groupBy(*PAYMENT_MASTER_SCHEMA)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
    )
    table = open_distinct_payments_table(warehouse)
    sink = BatchSink(warehouse, "distinct_payments", table.append, table.last_load)
    return sink.start_stateful(flagged_payments.filter("is_new"), "update", every)


def open_rolling_lateness_table(warehouse: Warehouse) -> SnapshotTable:
    """Open the table of lateness metrics per four-week window."""
    return warehouse.snapshot("rolling_lateness", LATENESS_SCHEMA)


def aggregate_lateness_windows(payments: DataFrame) -> DataFrame:
    """Aggregate batch or streaming payments over four-week sliding windows starting each Sunday."""
    event_time = col("payment_date").cast("timestamp_ntz")
    return (
        payments.groupBy(
            window(event_time, WINDOW_DURATION, SLIDE_DURATION, SUNDAY_OFFSET)
        )
        .agg(*payment_counts(), F.sum("transaction_amount_in_usd").alias("amount_usd"))
        .withColumns(
            {
                "window_start": col("window.start").cast("date"),
                "late_share": col("late_payments") / col("payments"),
            }
        )
        .select(*LATENESS_SCHEMA)
    )


def start_rolling_lateness(
    warehouse: Warehouse, payments: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Keep the lateness table current. With only one window per week, all stay open for late data."""
    table = open_rolling_lateness_table(warehouse)
    sink = BatchSink(warehouse, "rolling_lateness", table.replace, table.version)
    return sink.start_stateful(aggregate_lateness_windows(payments), "complete", every)


def _get_batch_number(rows: pa.Array) -> pa.Array:
    """Return the micro-batch ID for each row. Spark exposes it to tasks but not to expressions."""
    return pa.repeat(
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
    )
