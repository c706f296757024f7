"""Currency conversion of ledger amounts at the exchange rate effective on a given date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    year,
)

from duebook.functions.money import money_total, null_to_zero, safe_divide
from duebook.functions.scoring import UNRATED
from duebook.ledger.invoices import (
    deduplicate_extracts,
    is_owed,
    get_latest_extract,
    get_paid_invoices,
)
from duebook.operators.spread import broadcast_if_small
from duebook.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

USD = "USD"


def with_usd_rate(
    rows: DataFrame, rates: DataFrame, currency: str, day: str, name: str = "usd_rate"
) -> DataFrame:
    """Add the latest rate (USD per unit of ``currency``) published on or before each row's ``day``.

    Each rate is exploded into the months in which it is effective. This turns the as-of join
    into an equi-join with at most one month of candidate rates per row. Dates after the last
    published rate are looked up in the last month.
    """
    month = _month_number("rate_date")
    max_row_count = count("*") + count_distinct("currency") * (
        F.max(month) - F.min(month)
    )
    rate_stats = rates.agg(
        F.max(month).alias("last_month"), null_to_zero(max_row_count).alias("rows")
    ).first()
    last_month = lit(rate_stats["last_month"])
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    months = sequence(
        _month_number("_from"), coalesce(_month_number("_until"), last_month)
    )
    effective_rates = rates.select(
        col("currency").alias("_currency"),
        col("rate_date").alias("_from"),
        next_rate_date.alias("_until"),
        col("usd_rate").alias("_rate"),
    ).withColumn("_month", explode(months))
    join_condition = (
        (col(currency) == col("_currency"))
        & (least(_month_number(day), last_month) == col("_month"))
        & (col(day) >= col("_from"))
        & (col("_until").isNull() | (col(day) < col("_until")))
    )
    identity_rate = lit(1).cast(rates.schema["usd_rate"].dataType)
    return (
        rows.join(
            broadcast_if_small(effective_rates, rate_stats["rows"]),
            join_condition,
            "left",
        )
        .withColumn(
            name, when(col(currency) == USD, identity_rate).otherwise(col("_rate"))
        )
        .drop(*effective_rates.columns)
    )


def convert_to_usd(amount_col: str) -> Column:
    """Convert an amount at the row's ``usd_rate``, rounding to cents (half away from zero)."""
    return F.round(col(amount_col) * col("usd_rate"), 2)


def build_payment_facts(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Build one payment fact per fully paid invoice, as input for customer ratings."""
    age = col("inv_age")
    term = col("term_days")
    usd_amount = col("transaction_amount_in_usd")
    return (
        with_usd_rate(
            get_paid_invoices(rows), rates, "transaction_currency", "payment_date"
        )
        .select(
            "record_number",
            "customerid",
            "payment_date",
            "inv_age",
            "term_days",
            convert_to_usd("total_transaction_amount")
            .try_cast(MONEY_TYPE)
            .alias("transaction_amount_in_usd"),
        )
        .withColumns(
            {
                "age_weighted_amount": (usd_amount * age).try_cast(MONEY_TOTAL_TYPE),
                "term_weighted_amount": (usd_amount * term).try_cast(MONEY_TOTAL_TYPE),
                "before_due": when(age < term, 1).otherwise(0),
            }
        )
    )


def get_outstanding_invoices_in_usd(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest extract's outstanding invoices with ``due_usd`` (null if no rate exists)."""
    outstanding = get_latest_extract(rows).filter(is_owed())
    with_rates = with_usd_rate(outstanding, rates, "base_currency", "as_of_date")
    return with_rates.withColumn("due_usd", convert_to_usd("total_due_base"))


def compute_exposure(
    rows: DataFrame, ratings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum outstanding USD balances by customer rating bucket."""
    customer_totals = (
        get_outstanding_invoices_in_usd(rows, rates)
        .groupBy(col("customer_id").alias("customerid"))
        .agg(
            count("*").alias("invoices"),
            count_if(col("due_usd").isNull()).alias("unconverted"),
            F.sum("due_usd").alias("open_usd"),
        )
    )
    return (
        customer_totals.join(ratings, "customerid", "left")
        .groupBy(coalesce("rating_bucket", lit(UNRATED)).alias("rating_bucket"))
        .agg(
            count("customerid").alias("customers"),
            F.sum("invoices").alias("invoices"),
            F.sum("unconverted").alias("unconverted"),
            money_total("open_usd").alias("open_usd"),
        )
    )


def revalue_open_invoices(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Revalue open foreign-currency invoices at each month end and compare with the booked value."""
    is_foreign = col("transaction_currency") != col("base_currency")
    open_amount_usd = col("open_amount").cast("double") * col("transaction_rate")
    return (
        deduplicate_extracts(rows)
        .filter(
            is_foreign & (col("total_due") != 0) & col("total_due_base").isNotNull()
        )
        .groupBy("as_of_date", "base_currency", "transaction_currency")
        .agg(
            count("*").alias("invoices"),
            money_total("total_due").alias("open_amount"),
            money_total("total_due_base").alias("booked_base"),
        )
        .transform(
            with_usd_rate,
            rates,
            "transaction_currency",
            "as_of_date",
            "transaction_rate",
        )
        .transform(with_usd_rate, rates, "base_currency", "as_of_date", "base_rate")
        .withColumn("revalued_base", safe_divide(open_amount_usd, col("base_rate")))
        .withColumn("gain_base", col("revalued_base") - col("booked_base"))
        .drop("transaction_rate", "base_rate")
    )


def _month_number(day: str) -> Column:
    return year(day) * 12 + F.month(day)
