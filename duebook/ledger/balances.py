"""Balances over time: roll-forward statements, days sales outstanding and daily unpaid totals.

Amounts are aggregated by date before running totals are computed, so those window partitions
hold at most one row per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from duebook.functions.money import money_total, null_to_zero, safe_divide
from duebook.ledger.aging import days_past_due
from duebook.ledger.invoices import (
    REVERSED,
    WRITTEN_OFF,
    deduplicate_extracts,
    get_invoice_histories,
    get_latest_invoices,
    invoice_history_window,
)
from duebook.schemas import MONEY_TOTAL_TYPE

LEDGER_KEY = ("created_at_entity_id", "base_currency")


def roll_forward_balances(invoices_df: DataFrame) -> DataFrame:
    """Roll each customer's balance forward from one extract to the next.

    Each invoice contributes its change since the last extract it appeared in, so its balance
    carries forward across gaps. Its full history is attributed to its latest customer and currency.
    """
    history_window = invoice_history_window()
    full_history_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    account_keys = ["customer_id", "base_currency"]
    movement_cols = {
        "billed": "total_amount_base",
        "collected": "total_paid_base",
        "net": "total_due_base",
    }
    deltas_df = get_invoice_histories(invoices_df).select(
        *(last(name).over(full_history_window).alias(name) for name in account_keys),
        "as_of_date",
        *(
            (
                null_to_zero(amount_col)
                - null_to_zero(lag(amount_col).over(history_window))
            ).alias(movement)
            for movement, amount_col in movement_cols.items()
        ),
    )
    net_change = col("net")
    closing_balance = col("closing_balance")
    return (
        deltas_df.groupBy(*account_keys, "as_of_date")
        .agg(*(money_total(movement).alias(movement) for movement in movement_cols))
        .withColumn(
            "closing_balance",
            F.sum(net_change)
            .over(Window.partitionBy(*account_keys).orderBy("as_of_date"))
            .cast(MONEY_TOTAL_TYPE),
        )
        .select(
            *account_keys,
            "as_of_date",
            (closing_balance - net_change)
            .cast(MONEY_TOTAL_TYPE)
            .alias("opening_balance"),
            "billed",
            "collected",
            (net_change - col("billed") + col("collected"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("adjusted"),
            closing_balance,
        )
    )


def compute_days_sales_outstanding(
    invoices_df: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute each entity's days sales outstanding (DSO) over the trailing ``lookback_days``."""
    balances_df = (
        deduplicate_extracts(invoices_df)
        .groupBy(*LEDGER_KEY, col("as_of_date").alias("day"))
        .agg(money_total("total_due_base").alias("receivables"))
    )
    sales_df = (
        get_latest_invoices(invoices_df)
        .dropna(subset="invoice_date")
        .groupBy(*LEDGER_KEY, col("invoice_date").alias("day"))
        .agg(money_total("total_amount_base").alias("sold"))
    )
    trailing_window = (
        Window.partitionBy(*LEDGER_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(1 - lookback_days, 0)
    )
    receivables = col("receivables")
    billed = col("billed")
    return (
        balances_df.unionByName(sales_df, allowMissingColumns=True)
        .withColumn(
            "billed",
            null_to_zero(F.sum("sold").over(trailing_window)).cast(MONEY_TOTAL_TYPE),
        )
        .dropna(subset="receivables")
        .select(
            col("day").alias("as_of_date"),
            *LEDGER_KEY,
            receivables,
            billed,
            when(billed > 0, safe_divide(receivables * lookback_days, billed)).alias(
                "dso"
            ),
        )
    )


def compute_collection_effectiveness(invoices_df: DataFrame) -> DataFrame:
    """Compute each entity's collection effectiveness index (CEI) between extracts.

    CEI is the share of the collectable balance that was cleared. Unlike days sales outstanding,
    it excludes invoices that aren't due yet, so it doesn't vary with sales or payment terms.
    A balance carries forward until its invoice reappears, so a gap in the extracts clears nothing.
    """
    date_window = Window.partitionBy(*LEDGER_KEY).orderBy("as_of_date")
    opening_balance = null_to_zero(lag("closing").over(date_window))
    collectable = col("collectable")
    return (
        get_invoice_histories(invoices_df)
        .withColumn("is_new", row_number().over(invoice_history_window()) == 1)
        .withColumn("listed_again", lead("as_of_date").over(invoice_history_window()))
        .select(*LEDGER_KEY, inline(_balance_deltas()))
        .dropna(subset="as_of_date")
        .groupBy(*LEDGER_KEY, "as_of_date")
        .agg(F.sum("billed").alias("billed"), *map(money_total, ("closing", "not_due")))
        .toDF(*LEDGER_KEY, "as_of_date", "billed", "closing", "not_due")
        .withColumns(
            {name: F.sum(name).over(date_window) for name in ("closing", "not_due")}
        )
        .dropna(subset="billed")
        .withColumn("claims", opening_balance + col("billed"))
        .select(
            *LEDGER_KEY,
            "as_of_date",
            (col("claims") - col("not_due"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("collectable"),
            (col("claims") - col("closing")).cast(MONEY_TOTAL_TYPE).alias("cleared"),
        )
        .withColumn(
            "effectiveness",
            when(collectable > 0, safe_divide(col("cleared"), collectable)),
        )
    )


def compute_daily_unpaid_totals(
    invoices_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count and sum the unpaid and overdue invoices per currency and calendar day.

    Invoices are not exploded into one row per day. Each emits a positive delta when it becomes
    unpaid or overdue and a negative one when it is paid; daily values are running totals of these.
    """
    metric_deltas = {
        "unpaid_invoices": col("unpaid"),
        "unpaid_amount": col("unpaid") * col("total_amount_base"),
        "overdue_invoices": col("overdue"),
        "overdue_amount": col("overdue") * col("total_amount_base"),
    }
    date_window = Window.partitionBy("base_currency").orderBy("day")
    valid_to = coalesce(date_sub(lead("day").over(date_window), 1), lit(end_date))
    is_cancelled = coalesce(col("state").isin(REVERSED, WRITTEN_OFF), lit(False))
    return (
        get_latest_invoices(invoices_df)
        .filter(
            col("invoice_date").isNotNull()
            & (col("total_amount_base") > 0)
            & ~is_cancelled
        )
        .select(
            "base_currency",
            "total_amount_base",
            inline(_unpaid_and_overdue_deltas(start_date)),
        )
        .filter(col("day") <= end_date)
        .groupBy("base_currency", greatest("day", lit(start_date)).alias("day"))
        .agg(*(F.sum(delta).alias(name) for name, delta in metric_deltas.items()))
        .withColumns({name: F.sum(name).over(date_window) for name in metric_deltas})
        .withColumn("holds_until", valid_to)
        .select(
            "base_currency",
            explode(sequence("day", "holds_until")).alias("calendar_date"),
            "unpaid_invoices",
            col("unpaid_amount").cast(MONEY_TOTAL_TYPE),
            "overdue_invoices",
            col("overdue_amount").cast(MONEY_TOTAL_TYPE),
        )
    )


def _balance_deltas() -> Column:
    """Build the dated deltas that add and later reverse a balance; only the first sets billed."""
    as_of_date = col("as_of_date")
    next_as_of_date = col("listed_again")
    amount_due = col("total_due_base")
    not_due = when(days_past_due() <= 0, amount_due)
    billed = null_to_zero(when(col("is_new"), col("total_amount_base")))
    null = lit(None)
    deltas = [
        (as_of_date, billed, amount_due, not_due),
        (next_as_of_date, null, -amount_due, null),
        (
            least(next_as_of_date, date_add(as_of_date, 1 - days_past_due())),
            null,
            null,
            -not_due,
        ),
    ]
    field_names = ("as_of_date", "billed", "closing", "not_due")
    aliased_deltas = (
        [value.alias(name) for value, name in zip(delta, field_names)]
        for delta in deltas
    )
    return array(*map(struct, aliased_deltas))


def _unpaid_and_overdue_deltas(start_date: date) -> Column:
    """Build the dated deltas for an invoice entering (1) and leaving (-1) each of the totals."""

    def build_delta(day: Column, unpaid: int = 0, overdue: int = 0) -> Column:
        return struct(
            day.alias("day"), lit(unpaid).alias("unpaid"), lit(overdue).alias("overdue")
        )

    def greatest_or_null(day: Column, min_date: Column) -> Column:
        return when(day >= min_date, day).when(day < min_date, min_date)

    invoice_date = col("invoice_date")
    paid_date = col("date_fully_paid")
    overdue_date = greatest_or_null(date_add("due_date", 1), invoice_date)
    return array(
        build_delta(lit(start_date)),
        build_delta(invoice_date, unpaid=1),
        build_delta(greatest_or_null(paid_date, invoice_date), unpaid=-1),
        build_delta(overdue_date, overdue=1),
        build_delta(greatest_or_null(paid_date, overdue_date), overdue=-1),
    )
