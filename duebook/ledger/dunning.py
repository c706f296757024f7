"""Dunning: offset open credits against invoices and prioritize customers for collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from duebook.functions.money import money_total, null_to_zero, safe_divide
from duebook.functions.scoring import UNRATED
from duebook.ledger.aging import days_past_due
from duebook.ledger.currency import get_outstanding_invoices_in_usd
from duebook.ledger.invoices import is_open, get_latest_extract
from duebook.operators.ordered import (
    count_preceding,
    max_preceding,
    min_following,
    sum_over_group,
    sum_preceding,
    with_running,
)
from duebook.operators.salting import lookup
from duebook.schemas import MONEY_TYPE
from duebook.sources.scratch import materialize

ACCOUNT_KEY = ("customer_id", "base_currency")


def offset_credits(raw_invoices: DataFrame) -> DataFrame:
    """Offset each account's open credits against its open invoices, FIFO by due date.

    The running totals of credits and of invoices are merged into one sorted list of boundaries.
    Each interval between consecutive boundaries is allocated to the credit and the invoice that
    cover it, which avoids a many-to-many join. Items without a due date sort first.
    """
    balance = col("total_due_base")
    interval_end = col("end")
    is_credit = col("is_credit")
    open_items = materialize(
        get_latest_extract(raw_invoices)
        .filter(is_open())
        .select(
            *ACCOUNT_KEY,
            "due_date",
            "record_number",
            (balance < 0).alias("is_credit"),
            balance,
        )
    )
    accounts_with_credits = open_items.filter(is_credit).select(*ACCOUNT_KEY).distinct()
    running_totals = with_running(
        lookup(open_items, accounts_with_credits, ACCOUNT_KEY, "left_semi"),
        [*ACCOUNT_KEY, "is_credit"],
        ["due_date", "record_number"],
        start=sum_preceding(balance),
    )
    boundary = struct(interval_end, "record_number")
    boundaries = running_totals.withColumn("end", F.abs(col("start") + balance)).select(
        *ACCOUNT_KEY,
        interval_end,
        when(is_credit, boundary).alias("credit"),
        when(~is_credit, boundary).alias("invoice"),
    )
    allocations = with_running(
        boundaries,
        ACCOUNT_KEY,
        ["end"],
        start=max_preceding(interval_end),
        next_credit=min_following("credit"),
        next_invoice=min_following("invoice"),
    ).select(
        *ACCOUNT_KEY,
        coalesce("credit", "next_credit")["record_number"].alias("credit_record"),
        coalesce("invoice", "next_invoice")["record_number"].alias("invoice_record"),
        (interval_end - null_to_zero("start")).cast(MONEY_TYPE).alias("amount"),
    )
    return allocations.dropna().filter(col("amount") > 0)


def build_worklist(
    raw_invoices: DataFrame, ratings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Rank customers with overdue invoices by the sum of USD balance times days overdue.

    ``cumulative_share`` is the running share of the total overdue amount, in rank order.
    Invoices without an exchange rate are counted but excluded from the USD totals.
    """
    days_overdue = col("days")
    overdue_usd = col("overdue_usd")
    overdue_customers = (
        get_outstanding_invoices_in_usd(raw_invoices, rates)
        .withColumn("days", days_past_due())
        .filter((days_overdue > 0) & col("customer_id").isNotNull())
        .groupBy(col("customer_id").alias("customerid"))
        .agg(
            count("*").alias("overdue_invoices"),
            F.max(days_overdue).alias("most_days_overdue"),
            money_total("due_usd").alias("overdue_usd"),
            money_total(col("due_usd") * days_overdue).alias("dollar_days"),
        )
        .join(ratings.select("customerid", "rating_bucket"), "customerid", "left")
        .fillna(UNRATED)
    )
    return with_running(
        overdue_customers.withColumn("largest_first", -col("dollar_days")),
        [],
        ["largest_first", "customerid"],
        ahead=count_preceding(),
        overdue_ahead=sum_preceding(overdue_usd),
        total=sum_over_group(overdue_usd),
    ).select(
        (col("ahead") + 1).alias("rank_no"),
        *overdue_customers.columns,
        safe_divide(col("overdue_ahead") + overdue_usd, col("total")).alias(
            "cumulative_share"
        ),
    )
