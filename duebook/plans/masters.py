"""Upserts into the customer, payment and invoice master tables.

Each merge resolves conflicts using only row values, so it is idempotent and independent of arrival
order. A merge writes a new table version, and a failure leaves the previous version in place.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    to_json,
    try_variant_get,
    when,
)

from duebook.functions.json_values import is_object, build_struct_type
from duebook.ledger.invoices import RECENCY_COLUMNS, get_latest_invoices
from duebook.operators.latest import deduplicate_by_key, upsert
from duebook.operators.salting import lookup
from duebook.schemas import (
    CUSTOMER_MASTER_SCHEMA,
    PAYMENT_MASTER_SCHEMA,
    RAW_INVOICES_SCHEMA,
    Columns,
)
from duebook.sources.feeds import CUSTOMER_FEED, PAYMENT_FEED, Feed
from duebook.sources.records import extract_line_items, parse_lines, with_fields
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.stage import extract_feed_lines
from duebook.sources.warehouse import AppendTable, Warehouse

REJECTED_RECORDS_SCHEMA = {
    "source_file": "string",
    "reason": "string",
    "payload": "string",
}

# Deduplication keeps the latest version, breaking ties by the greatest column values.
CUSTOMER_VALUE_COLUMNS = [
    name for name in CUSTOMER_MASTER_SCHEMA if name != "customer_id"
]
CUSTOMER_PRECEDENCE = ["when_modified", *CUSTOMER_VALUE_COLUMNS]
PAYMENT_VALUE_COLUMNS = [
    name for name in PAYMENT_MASTER_SCHEMA if name not in ("payment_id", "entered_at")
]
# The origin "master" sorts after "feed", so master rows take precedence on ties.
PAYMENT_PRECEDENCE = ["entered_at", "origin", *PAYMENT_VALUE_COLUMNS]


def get_latest_customers(records_df: DataFrame) -> DataFrame:
    """Return the latest version of each customer from typed feed records."""
    valid_df = records_df.select(*CUSTOMER_FEED.fields).dropna(subset="customer_id")
    return deduplicate_by_key(valid_df, ["customer_id"], CUSTOMER_PRECEDENCE)


class FeedMaster(ABC):
    """Base class for a master table updated from a feed. Tracks merged files and rejected records."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: Columns, feed: Feed
    ) -> None:
        self.feed = feed
        self.table = warehouse.snapshot(name, schema)
        self.quarantine = warehouse.log(f"{name}_quarantine", REJECTED_RECORDS_SCHEMA)
        self.merged_files = warehouse.log(f"{name}_files", {"file_path": "string"})

    @abstractmethod
    def merge(self, lines_df: DataFrame) -> DataFrame:
        """Merge the feed's lines into the table and return the updated table."""

    def merge_new_files(self, files_df: DataFrame) -> DataFrame:
        """Merge the feed's new files, identified by path. Previously merged files are not read."""
        feed_files_df = files_df.filter(
            self.feed.takes(col("file_path")) & (col("size_bytes") > 0)
        )
        new_files_df = feed_files_df.join(
            self.merged_files.read(), "file_path", "left_anti"
        )
        merged_df = self.merge(extract_feed_lines(new_files_df, self.feed))
        # If this append fails, the files are merged again, which is safe as merges are idempotent.
        self.merged_files.append(new_files_df)
        return merged_df


class CustomerMaster(FeedMaster):
    """The customer master table. ``action`` records what the last merge did with each row.

    Rows from the feed retain ``when_modified`` for comparison with later loads.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        schema = {**CUSTOMER_FEED.fields, "from_feed": "boolean", "action": "string"}
        super().__init__(warehouse, "customer_master", schema, CUSTOMER_FEED)

    def start_from(self, customers: DataFrame) -> None:
        """Seed the table with existing customers, unless it has already been written."""
        metadata_cols = {
            "when_modified": lit(None).cast("timestamp_ntz"),
            "from_feed": lit(False),
            "action": lit("kept"),
        }
        self.table.replace(customers.withColumns(metadata_cols), version=1)

    def merge(self, lines_df: DataFrame) -> DataFrame:
        """Replace all rows of each incoming customer with its latest record; return the table."""
        with scratch_scope():
            records_df = _parse_and_quarantine(lines_df, CUSTOMER_FEED, self.quarantine)
            incoming_df = materialize(
                get_latest_customers(records_df).withColumn("from_feed", lit(True))
            )
            target_df = self.table.read()
            unchanged_df = lookup(target_df, incoming_df, "customer_id", "left_anti")
            matched_df = target_df.filter("from_feed").join(
                incoming_df, "customer_id", "left_semi"
            )
            candidates_df = incoming_df.unionByName(matched_df.drop("action"))
            existing_ids_df = (
                target_df.select("customer_id")
                .distinct()
                .withColumn("action", lit("replaced"))
            )
            merged_df = (
                deduplicate_by_key(candidates_df, ["customer_id"], CUSTOMER_PRECEDENCE)
                .join(existing_ids_df, "customer_id", "left")
                .fillna({"action": "inserted"})
                .unionByName(unchanged_df.withColumn("action", lit("kept")))
            )
            return self.table.replace(merged_df).select(
                *CUSTOMER_MASTER_SCHEMA, "action"
            )


class PaymentMaster(FeedMaster):
    """The payment master table. ``origin`` indicates whether a row came from the feed."""

    def __init__(self, warehouse: Warehouse) -> None:
        schema = {**PAYMENT_MASTER_SCHEMA, "origin": "string"}
        super().__init__(warehouse, "payment_master", schema, PAYMENT_FEED)

    def start_from(self, payments_df: DataFrame) -> None:
        """Seed the table with each payment's latest record, unless it has already been written."""
        seed_df = payments_df.withColumn("origin", lit("master"))
        self.table.replace(
            deduplicate_by_key(seed_df, ["payment_id"], PAYMENT_PRECEDENCE), version=1
        )

    def merge(self, lines_df: DataFrame) -> DataFrame:
        """Upsert each payment's latest record, preferring master rows on ties; return the table."""
        with scratch_scope():
            records_df = _parse_and_quarantine(lines_df, PAYMENT_FEED, self.quarantine)
            incoming_df = records_df.withColumn("origin", lit("feed"))
            merged_df = upsert(
                self.table.read(), incoming_df, "payment_id", PAYMENT_PRECEDENCE
            )
            return self.table.replace(merged_df)


class CurrentInvoices:
    """The snapshot table holding the latest state of each invoice."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.snapshot("current_invoices", RAW_INVOICES_SCHEMA)

    def merge(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert extract rows by record number, ignoring stale rows, and return the table."""
        incoming_df = incoming_df.select(*RAW_INVOICES_SCHEMA)
        if not self.table.version():
            return self.table.replace(get_latest_invoices(incoming_df))
        return self.table.replace(
            upsert(self.table.read(), incoming_df, "record_number", RECENCY_COLUMNS)
        )


def _parse_and_quarantine(
    lines_df: DataFrame, feed: Feed, quarantine: AppendTable
) -> DataFrame:
    """Parse lines once, quarantine malformed lines and records without an ID, and return the rest."""
    item = col("item")
    items_df = (
        parse_lines(lines_df)
        .withColumn("malformed_line", when(~col("valid"), col("line")))
        .withColumn("item", explode(extract_line_items("variant")))
        .filter(~col("valid") | is_object(item))
        .withColumn(
            "record", try_variant_get(item, "$", build_struct_type(feed.fields))
        )
    )
    has_no_id = col(feed.id_field).isNull()
    reason = when(~col("valid"), "malformed").when(has_no_id, "no_id")
    payload = when(has_no_id, coalesce("malformed_line", to_json(item)))
    validated_df = materialize(
        with_fields(items_df, feed.fields).select(
            "source_file",
            reason.alias("reason"),
            payload.alias("payload"),
            *feed.fields,
        )
    )
    quarantined_files_df = quarantine.read().select("source_file").distinct()
    quarantine.append(
        validated_df.dropna(subset="reason").join(
            quarantined_files_df, "source_file", "left_anti"
        )
    )
    return validated_df.filter(col("reason").isNull()).select(*feed.fields)
