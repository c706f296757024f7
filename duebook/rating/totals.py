"""Stored payment counts per customer, from which scores follow without rereading history."""

from collections import defaultdict
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when, xxhash64

from duebook.functions.money import null_to_zero
from duebook.functions.scoring import (
    on_time_score,
    payment_counts,
    summed_payment_counts,
)
from duebook.functions.sets import null_safe_isin
from duebook.operators.spread import broadcast_if_small
from duebook.schemas import SCORE_TYPE
from duebook.sources.scratch import materialize_and_count, scratch_scope
from duebook.sources.warehouse import LOAD_ID, Warehouse

COUNTS_SCHEMA = {
    "customerid": "bigint",
    "payments": "bigint",
    "late_payments": "bigint",
}
TOTALS_SCHEMA = {**COUNTS_SCHEMA, "previous_rating": SCORE_TYPE, "action": "string"}
# What a source file has added or, with negative counts, taken back. A file that is counted only
# up to a day of entry has that day as ``counted_before``.
CONTRIBUTIONS_SCHEMA = {"file": "bigint", "counted_before": "date", **COUNTS_SCHEMA}


class PayerTotals:
    """Each customer's counts so far, with its score before the last increment and what that did."""

    def __init__(self, warehouse: Warehouse, name: str = "payer_totals") -> None:
        self.table = warehouse.snapshot(name, TOTALS_SCHEMA)
        self._contributions = warehouse.log(f"{name}_by_file", CONTRIBUTIONS_SCHEMA)

    def add(self, payments: DataFrame, increment: int) -> DataFrame:
        """Count in new payments and return the totals.

        Increments are numbered from 1. The number is the table's version, so an increment that
        is delivered again, as after a restart, changes nothing.
        """
        return self._add_counts(
            payments.groupBy("customerid").agg(*payment_counts()), increment
        )

    def catch_up(self, payments: DataFrame, before: date | None = None) -> DataFrame:
        """Bring the totals in line with a table of payments, reading only its uncounted files.

        A file is known by its path, size and time. What a removed or rewritten one had added is
        taken back, so the totals equal a full count however late a payment turns up. With
        ``before``, payments entered from that day on are left to a later call.
        """
        self._apply_contributions(self._contributions.last_load())
        increment = self.table.version() + 1
        rows = _add_file_id(payments, unknown=increment)
        due, gone = self._compare_files(rows)
        if before:
            due &= col("entered_at") < before
        added = rows.filter(due).groupBy("file", "customerid").agg(*payment_counts())
        taken_back = (
            self._contributions.read()
            .filter(null_safe_isin("file", gone))
            .select("file", "customerid", -col("payments"), -col("late_payments"))
        )
        changes = added.union(taken_back).withColumn(
            "counted_before", lit(before).cast("date")
        )
        self._contributions.append(changes, increment)
        return self._apply_contributions(increment)

    def _compare_files(self, rows: DataFrame) -> tuple[Column, list[int]]:
        """Give a filter for the rows not yet counted, and the counted files that are gone."""
        known = (
            self._contributions.read_with_load_id()
            .groupBy("file")
            .agg(
                F.sum("payments").alias("rows"),
                max_by("counted_before", LOAD_ID).alias("day"),
            )
            .filter(col("rows") > 0)
        )
        present = rows.select("file", lit(True).alias("present")).distinct()
        settled = col("present") & col("rows").isNotNull() & col("day").isNull()
        changed = present.join(known, "file", "full").filter(~settled.eqNullSafe(True))
        open_from, gone = defaultdict(list), []
        for file in changed.toLocalIterator():
            (open_from[file["day"]] if file["present"] else gone).append(file["file"])
        # Standing alone, the condition on the file is applied before any file is opened.
        due = null_safe_isin(
            "file", [file for files in open_from.values() for file in files]
        )
        for day, files in open_from.items():
            if day:
                due &= ~(
                    null_safe_isin("file", files)
                    & (col("entered_at") < day).eqNullSafe(True)
                )
        return due, gone

    def _apply_contributions(self, increment: int) -> DataFrame:
        changes = self._contributions.read_loads(increment - 1, increment)
        counts = changes.groupBy("customerid").agg(*summed_payment_counts())
        return self._add_counts(
            counts.filter("payments != 0 OR late_payments != 0"), increment
        )

    def _add_counts(self, counts: DataFrame, increment: int) -> DataFrame:
        """Unless the increment is large, the customers that it lacks are not shuffled."""
        stored = self.table.read()
        if increment <= self.table.version():
            return stored
        action = (
            when(col("payments").isNull(), "inserted")
            .when(col("new_payments").isNull(), "kept")
            .otherwise("updated")
        )
        with scratch_scope():
            named = counts.toDF("customerid", "new_payments", "new_late_payments")
            new, count = materialize_and_count(named.dropna(subset="customerid"))
            touched = broadcast_if_small(new.select("customerid"), count)
            rivals = stored.join(touched, "customerid", "left_semi").join(
                new, "customerid", "full"
            )
            others = stored.join(touched, "customerid", "left_anti")
            merged = rivals.unionByName(others, allowMissingColumns=True).select(
                "customerid",
                (null_to_zero("payments") + null_to_zero("new_payments")).alias(
                    "payments"
                ),
                (
                    null_to_zero("late_payments") + null_to_zero("new_late_payments")
                ).alias("late_payments"),
                on_time_score().alias("previous_rating"),
                action.alias("action"),
            )
            return self.table.replace(
                merged.filter(col("payments") > 0), version=increment
            )


def _add_file_id(payments: DataFrame, unknown: int) -> DataFrame:
    """Add each row's ``file``. A source without files counts as a single, ever new one."""
    facts = (f"_metadata.file_{fact}" for fact in ("path", "size", "modification_time"))
    try:
        return payments.withColumn("file", xxhash64(*facts))
    except AnalysisException:
        return payments.withColumn("file", lit(unknown).cast("bigint"))
