"""End-to-end pipeline from staged JSON files to the published rating mart."""

from pyspark.sql import DataFrame

from duebook.plans.feed_tables import FeedTables
from duebook.plans.flatten import flatten_feed
from duebook.plans.ingest import ingest_feeds
from duebook.plans.masters import get_latest_customers
from duebook.rating.mart import rebuild_mart
from duebook.rating.scores import get_latest_payments
from duebook.session import run_concurrently
from duebook.sources.feeds import CUSTOMER_FEED, PAYMENT_FEED
from duebook.sources.warehouse import Warehouse


def run_rating_pipeline(
    warehouse: Warehouse,
    stage_folder: str,
    agency: DataFrame,
    view_name: str | None = None,
) -> DataFrame:
    """Ingest and flatten the customer and payment feeds, then rebuild and return the mart.

    Each step resumes where earlier runs stopped, and the mart is replaced last, so a failure at
    any step leaves the previous mart in place.
    """
    feeds = [PAYMENT_FEED, CUSTOMER_FEED]
    ingest_feeds(warehouse, stage_folder, feeds)
    run_concurrently(warehouse.spark, lambda feed: flatten_feed(warehouse, feed), feeds)
    payments_df = get_latest_payments(FeedTables(warehouse, PAYMENT_FEED).typed.read())
    customers_df = get_latest_customers(
        FeedTables(warehouse, CUSTOMER_FEED).typed.read()
    )
    return rebuild_mart(warehouse, payments_df, customers_df, agency, view_name)
