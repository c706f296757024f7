"""Definitions of the three JSON feeds, and routing of staged files to them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from duebook.functions.text import is_full_match
from duebook.schemas import (
    CUSTOMER_MASTER_SCHEMA,
    PAYMENT_MASTER_SCHEMA,
    RAW_INVOICES_SCHEMA,
    Columns,
)


@dataclass(frozen=True)
class Feed:
    """Configuration for one type of staged file: its path pattern, target tables and schema.

    ``pattern`` is a case-sensitive regex that must match the whole path relative to the stage root.
    ``time_field`` names the event-time field: when the source system produced the record.
    """

    feed_type: str
    label: str
    job_name: str
    pattern: str
    landing_table: str
    manifest_table: str
    id_field: str
    time_field: str
    fields: Columns = field(repr=False, hash=False)

    def takes(self, path: Column) -> Column:
        """Return a boolean column that is true where the path matches this feed's pattern."""
        return is_full_match(path, self.pattern)


# Job names, file patterns and table names must match existing run histories and audit logs.
AR_FEED = Feed(
    feed_type="AR_DATA",
    label="AR",
    job_name="AR_DATA_TO_SNOWFLAKE",
    pattern=".*ar_details_.*[.]json",
    landing_table="AR_DETAILS",
    manifest_table="ARDETAILS_AUDIT",
    id_field="record_number",
    time_field="as_of_date",
    fields=RAW_INVOICES_SCHEMA,
)
CUSTOMER_FEED = Feed(
    feed_type="CUSTOMER_DATA",
    label="Customer",
    job_name="CUSTOMER_DATA_TO_SNOWFLAKE",
    pattern=".*customer_details_.*[.]json",
    landing_table="CUSTOMER_DETAILS",
    manifest_table="CUSTOMERDETAILS_AUDIT",
    id_field="customer_id",
    time_field="when_modified",
    fields={**CUSTOMER_MASTER_SCHEMA, "when_modified": "timestamp_ntz"},
)
PAYMENT_FEED = Feed(
    feed_type="PAYMENT_DATA",
    label="Payment",
    job_name="PAYMENT_DATA_TO_SNOWFLAKE",
    pattern=".*PAYMENT_DETAILS_.*[.]json",
    landing_table="PAYMENT_DETAILS",
    manifest_table="PAYMENTDETAILS_AUDIT",
    id_field="payment_id",
    time_field="entered_at",
    fields=PAYMENT_MASTER_SCHEMA,
)
FEEDS = (AR_FEED, CUSTOMER_FEED, PAYMENT_FEED)


def resolve_feed(feed: Feed | str) -> Feed:
    """Resolve a feed or a feed type such as ``AR_DATA``. Raise ``ValueError`` if it is unknown."""
    if isinstance(feed, Feed):
        return feed
    feeds_by_type = {known_feed.feed_type: known_feed for known_feed in FEEDS}
    if feed not in feeds_by_type:
        raise ValueError(
            f"Unknown feed type {feed!r}; choose from {', '.join(feeds_by_type)}"
        )
    return feeds_by_type[feed]


def resolve_feeds(feeds: Iterable[Feed | str]) -> list[Feed]:
    """Resolve and deduplicate feeds, preserving their order."""
    return list(dict.fromkeys(resolve_feed(feed) for feed in feeds))


def combine_patterns(patterns: Iterable[str]) -> str:
    """Combine file patterns into a single regex that matches any of them."""
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def route_to_feeds(
    df: DataFrame, path_col: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add ``feed_type``, emitting each row once per feed that matches its path."""
    matched_types = array(
        *(when(feed.takes(col(path_col)), feed.feed_type) for feed in feeds)
    )
    return df.withColumn("feed_type", explode(matched_types)).dropna(subset="feed_type")
