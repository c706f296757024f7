"""Cash application: propose invoice matches for payments that reference no known invoice.

Rules run in priority order, each on the payment and invoice amounts that earlier rules left
unallocated. Eligible payments and invoices that share a rule's join keys are matched by position
(oldest to oldest, second oldest to second oldest and so on), which avoids a many-to-many join.
Allocations never exceed the amount of the payment or of the invoice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    lit,
    log,
    try_divide,
    unix_date,
    when,
)

from duebook.functions.money import null_to_zero
from duebook.ledger.currency import USD, with_usd_rate
from duebook.ledger.invoices import REVERSED
from duebook.ledger.reconciliation import (
    get_distinct_applications,
    explode_applied_entries,
)
from duebook.operators.latest import deduplicate_by_key
from duebook.operators.ordered import (
    max_preceding,
    min_following,
    join_by_position,
    sum_preceding,
    with_running,
)
from duebook.operators.salting import lookup
from duebook.schemas import (
    MONEY_TYPE,
    PAYMENT_MASTER_SCHEMA,
    RAW_INVOICES_SCHEMA,
    subset_schema,
)
from duebook.sources.scratch import materialize, materialize_and_count

# Input fields, in the order of precedence used to deduplicate versions of a record.
INVOICE_FIELDS = subset_schema(
    RAW_INVOICES_SCHEMA,
    "as_of_date",
    "when_modified",
    "total_paid",
    "total_due",
    "customer_id",
    "state",
    "invoice_date",
    "due_date",
    "date_fully_paid",
    "transaction_currency",
    "record_number",
)
PAYMENT_FIELDS = subset_schema(
    PAYMENT_MASTER_SCHEMA,
    "entered_at",
    "customerid",
    "inv_age",
    "term_days",
    "transaction_amount_in_usd",
    "payment_date",
    "payment_id",
)

# Relative tolerance for a converted payment to settle an invoice; allows for the bank's FX spread.
RATE_TOLERANCE = 0.02


@dataclass(frozen=True)
class _MatchRule:
    """Filters and join keys for matching a customer's payments to invoices.

    ``alike`` lists the additional join keys. ``amounts`` sets how the USD payment amount is
    compared: ``any`` accepts any amount, ``face`` requires the invoice's face amount, and
    ``converted`` requires a match within tolerance after currency conversion.
    """

    name: str
    confidence: str
    alike: Sequence[str]
    amounts: Literal["any", "face", "converted"]
    payments: Column
    invoices: Column


def propose_matches(
    invoice_records: DataFrame, payment_records: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the proposed invoices for each unapplied payment, or one row of nulls if unmatched.

    ``proposed_amount`` is in the invoice's currency, and ``settles_invoice`` indicates whether it
    covers the remaining open amount.
    """
    invoices = materialize(
        _get_latest_records(invoice_records, "record_number", INVOICE_FIELDS)
    )
    entries = materialize(explode_applied_entries(payment_records))
    applications = get_distinct_applications(entries).join(
        invoices, "record_number", "left_semi"
    )
    unapplied_payments = materialize(_find_unapplied_payments(entries, applications))
    open_items = materialize(
        _find_open_items(invoices, get_distinct_applications(entries))
    )
    proposals = None
    for rule in _build_match_rules():
        for attempt in count():
            payments = _subtract_proposed_amounts(
                unapplied_payments, proposals, "payment_id", "spent"
            ).filter(rule.payments)
            remaining_items = _subtract_proposed_amounts(
                open_items, proposals, "record_number", "proposed_amount"
            )
            pairs, candidate_count = _match_by_rule(
                rule, payments, remaining_items.filter(rule.invoices), rates, attempt
            )
            matches, match_count = materialize_and_count(
                _allocate_amounts(rule, pairs, rates)
            )
            proposals = matches if proposals is None else proposals.unionByName(matches)
            if candidate_count <= match_count or not (match_count or attempt % 2):
                break
    return unapplied_payments.join(proposals, "payment_id", "left").select(
        "payment_id",
        col("customer").alias("customerid"),
        "payment_date",
        col("amount").alias("transaction_amount_in_usd"),
        "record_number",
        "transaction_currency",
        "proposed_amount",
        "settles_invoice",
        "match_rule",
        "confidence",
    )


def _build_match_rules() -> list[_MatchRule]:
    not_prepaid = ~(col("issued") > unix_date("payment_date")).eqNullSafe(True)
    # The remainder of a multi-invoice payment still carries the first invoice's date.
    date_unknown = col("issued").isNull() | col("is_rest")
    is_usd = col("transaction_currency").eqNullSafe(USD)
    is_booked = col("cash_booked")
    # The face-amount rules handle feeds that report an unconverted foreign amount as USD.
    return [
        _MatchRule("date_and_amount", "high", ["issued"], "face", not_prepaid, is_usd),
        _MatchRule(
            "date_and_value", "high", ["issued"], "converted", not_prepaid, ~is_usd
        ),
        _MatchRule(
            "date_and_face_amount", "medium", ["issued"], "face", not_prepaid, ~is_usd
        ),
        _MatchRule(
            "closing_day",
            "high",
            ["issued", "payment_date"],
            "any",
            not_prepaid,
            is_booked,
        ),
        _MatchRule(
            "date_and_term",
            "medium",
            ["issued", "term_days"],
            "any",
            not_prepaid,
            is_booked,
        ),
        _MatchRule("amount", "medium", [], "face", date_unknown, is_usd),
        _MatchRule("face_amount", "low", [], "face", date_unknown, ~is_usd),
    ]


def _get_latest_records(
    records: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    return deduplicate_by_key(
        records.select(*order_cols).dropna(subset=key), [key], order_cols
    )


def _find_unapplied_payments(
    payment_records: DataFrame, applications: DataFrame
) -> DataFrame:
    """Find payments not applied to a known invoice, deriving ``issued`` from the invoice age."""
    return (
        _get_latest_records(payment_records, "payment_id", PAYMENT_FIELDS)
        .join(applications.select("payment_id").distinct(), "payment_id", "left_anti")
        .select(
            "payment_date",
            "payment_id",
            "term_days",
            col("customerid").alias("customer"),
            (unix_date("payment_date").cast("bigint") - col("inv_age")).alias("issued"),
            col("transaction_amount_in_usd").alias("amount"),
        )
    )


def _find_open_items(invoices: DataFrame, applications: DataFrame) -> DataFrame:
    """Find invoices with an ``amount`` still to be matched to a payment.

    ``amount`` is the booked cash that no payment accounts for, if there is any. Otherwise it is
    the balance, less applied payments that the ledger does not reflect yet.
    """
    applied_totals = applications.groupBy("record_number").agg(
        F.sum("amount").alias("applied")
    )
    unreconciled = null_to_zero("total_paid") - null_to_zero("applied")
    amount = when(unreconciled > 0, unreconciled).otherwise(
        col("total_due") + unreconciled
    )
    return (
        invoices.filter(~col("state").eqNullSafe(REVERSED))
        .join(applied_totals, "record_number", "left")
        .select(
            unix_date("invoice_date").cast("bigint").alias("issued"),
            "record_number",
            "transaction_currency",
            col("customer_id").alias("customer"),
            datediff("due_date", "invoice_date").alias("term_days"),
            col("date_fully_paid").alias("payment_date"),
            amount.try_cast(MONEY_TYPE).alias("amount"),
            (unreconciled > 0).alias("cash_booked"),
        )
        .filter(col("amount") > 0)
    )


def _subtract_proposed_amounts(
    df: DataFrame, proposals: DataFrame | None, key: str, allocated_col: str
) -> DataFrame:
    """Subtract proposed allocations from each amount and keep rows with a positive remainder."""
    if proposals is None:
        df = df.withColumn("used", lit(None))
    else:
        df = df.join(
            proposals.groupBy(key).agg(F.sum(allocated_col).alias("used")), key, "left"
        )
    remaining_amount = (col("amount") - null_to_zero("used")).cast(MONEY_TYPE)
    remaining = df.withColumns(
        {"amount": remaining_amount, "is_rest": col("used").isNotNull()}
    )
    return remaining.filter(col("amount") > 0).drop("used")


def _match_by_rule(
    rule: _MatchRule,
    payments: DataFrame,
    open_items: DataFrame,
    rates: DataFrame,
    attempt: int,
) -> tuple[DataFrame, int]:
    """Return a rule's payment-invoice pairs and the number of payments that can retry if unmatched.

    For converted amounts, even attempts join on the nearest invoice amount. Odd attempts join on
    a narrow bucket around it, so that payments whose nearest invoice went to an older payment are
    matched in bulk. Each attempt recomputes the nearest amount.
    """
    join_keys = ["customer", *rule.alike]
    if rule.amounts != "converted":
        join_keys += ["amount"] * (rule.amounts == "face")
        payments = (
            payments
            if rule.alike
            else _filter_payments_with_available_invoice(
                payments, open_items, join_keys
            )
        )
        return join_by_position(payments, open_items, join_keys), 0
    join_keys.append("transaction_currency")
    candidates, candidate_count = materialize_and_count(
        _find_nearest_invoice_amount(payments, open_items, join_keys, rates)
    )

    def amount_join_key(amount_col: str) -> Column:
        return (
            floor(log(1 + RATE_TOLERANCE, amount_col))
            if attempt % 2
            else col(amount_col)
        )

    join_inputs = (candidates, "nearest"), (open_items, "amount")
    keyed_inputs = (
        df.withColumn("target", amount_join_key(amount_col))
        for df, amount_col in join_inputs
    )
    return join_by_position(*keyed_inputs, [*join_keys, "target"]), candidate_count


def _find_nearest_invoice_amount(
    payments: DataFrame,
    open_items: DataFrame,
    join_keys: Sequence[str],
    rates: DataFrame,
) -> DataFrame:
    """Find each payment's ``nearest`` invoice amount within tolerance, along with its currency."""
    currencies = open_items.select(*join_keys).distinct()
    converted_payments = with_usd_rate(
        lookup(payments, currencies, join_keys[:-1], "inner"),
        rates,
        join_keys[-1],
        "payment_date",
    ).withColumn("converted", _convert_from_usd(col("amount")))
    invoice_amounts = open_items.select(
        *join_keys, col("amount").alias("converted"), col("amount").alias("owed")
    )
    combined = converted_payments.dropna(subset="converted").unionByName(
        invoice_amounts, allowMissingColumns=True
    )
    converted = col("converted")
    below = col("below")
    above = col("above")
    nearest = coalesce(when(above - converted < converted - below, above), below, above)
    within_tolerance = (
        with_running(
            combined,
            join_keys,
            ["converted"],
            below=max_preceding("owed"),
            above=min_following("owed"),
        )
        .filter(col("owed").isNull())
        .withColumn("nearest", nearest)
        .filter(_is_within_tolerance(converted, col("nearest")))
        .withColumn("fit", -F.abs(converted / col("nearest") - 1))
    )
    best_matches = deduplicate_by_key(
        within_tolerance, ["payment_id"], ["fit", join_keys[-1]]
    )
    return best_matches.select(*payments.columns, join_keys[-1], "converted", "nearest")


def _filter_payments_with_available_invoice(
    payments: DataFrame, open_items: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop payments made when all matching invoices issued so far had gone to earlier payments."""
    payment_events = payments.withColumns(
        {"day": unix_date("payment_date"), "step": lit(1)}
    )
    invoice_events = open_items.select(
        *join_keys, col("issued").alias("day"), lit(-1).alias("step")
    )
    # Sort undated payments last, since they could have been made at any time.
    timeline = payment_events.unionByName(
        invoice_events, allowMissingColumns=True
    ).withColumn("undated", col("day").isNull() & (col("step") > 0))
    order_cols = ["undated", "day", "step", "payment_id"]
    running_counts = with_running(
        timeline, join_keys, order_cols, before=sum_preceding("step")
    )
    shortfalls = running_counts.filter(col("step") > 0).withColumn(
        "shortfall", col("before") + 1
    )
    return (
        with_running(
            shortfalls, join_keys, order_cols, worst=max_preceding("shortfall")
        )
        .filter(col("shortfall") <= greatest("worst", lit(0)))
        .select("undated", *payments.columns)
    )


def _convert_from_usd(usd_amount: Column) -> Column:
    return try_divide(usd_amount, col("usd_rate")).try_cast(MONEY_TYPE)


def _is_within_tolerance(converted: Column, owed: Column) -> Column:
    is_foreign = col("transaction_currency") != USD
    return F.abs(converted - owed) <= when(is_foreign, owed * RATE_TOLERANCE).otherwise(
        0
    )


def _allocate_amounts(
    rule: _MatchRule, pairs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the payment amount and the invoice amount allocated to each matched pair."""
    pairs = pairs.toDF("payment", "invoice").select(
        "*", "payment.payment_date", "invoice.transaction_currency"
    )
    paid = col("payment.amount")
    owed = col("invoice.amount")
    rate = col("usd_rate")
    proposed, spent = owed, paid
    if rule.amounts != "face":
        pairs = with_usd_rate(pairs, rates, "transaction_currency", "payment_date")
        converted = _convert_from_usd(paid)
        proposed = when(_is_within_tolerance(converted, owed), owed)
        if rule.amounts == "any":
            is_overpayment = proposed.isNull() & (converted > owed)
            proposed = proposed.when(converted > owed, owed).otherwise(converted)
            spent = when(is_overpayment, (owed * rate).try_cast(MONEY_TYPE)).otherwise(
                paid
            )
    return pairs.filter(proposed > 0).select(
        "payment.payment_id",
        "invoice.record_number",
        "transaction_currency",
        proposed.alias("proposed_amount"),
        spent.alias("spent"),
        (proposed == owed).alias("settles_invoice"),
        lit(rule.name).alias("match_rule"),
        lit(rule.confidence).alias("confidence"),
    )
