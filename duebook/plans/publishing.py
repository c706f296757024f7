"""Publish the loaded tables as named views, so SQL users don't need storage paths."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from duebook.plans.audit import AuditLog
from duebook.plans.bulk_insert import get_raw_invoice_table
from duebook.plans.feed_tables import FeedTables
from duebook.sources import views
from duebook.sources.feeds import FEEDS, Feed, resolve_feeds
from duebook.sources.warehouse import LOAD_ID, Warehouse

# Existing reports depend on these schema and view names.
STAGING_SCHEMA = "STAGING_SCHEMA"
AUDIT_SCHEMA = "AUDIT_SCHEMA"
AUDIT_VIEW = f"{AUDIT_SCHEMA}.AIRFLOWPIPELINEAUDIT"
RAW_INVOICES_VIEW = "public.loaded_raw_data"


def publish_tables(
    warehouse: Warehouse, feeds: Sequence[Feed | str] = FEEDS
) -> list[str]:
    """Create views of the landing tables, manifests, audit log and raw invoices; return their names.

    Every later commit refreshes the views, which never expose an uncommitted load. Republishing is
    idempotent, and repairs a view whose writer crashed between the commit and the refresh.
    """
    view_names = [AUDIT_VIEW, RAW_INVOICES_VIEW]
    AuditLog(warehouse).table.expose_as(AUDIT_VIEW)
    get_raw_invoice_table(warehouse).expose_as(RAW_INVOICES_VIEW)
    for feed in resolve_feeds(feeds):
        tables = FeedTables(warehouse, feed)
        landing_view = f"{STAGING_SCHEMA}.{feed.landing_table}"
        tables.landing.expose_as(landing_view)
        view_names += [landing_view, _publish_manifest(tables)]
    return view_names


def count_published_rows(spark: SparkSession, view_names: Sequence[str]) -> DataFrame:
    """Count the rows in each published view, plus the flattened files for manifest views."""

    def count_view_rows(view_name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {views.quote_qualified_name(view_name)}")
        flattened_count = (
            count_if("isflattened") if "isflattened" in df.columns else lit(None)
        )
        return df.select(
            *map(lit, view_name.split(".")), count("*"), flattened_count.cast("bigint")
        )

    counts_df = reduce(DataFrame.union, map(count_view_rows, view_names))
    return counts_df.toDF("schema_name", "table_name", "row_count", "flattened_files")


def _publish_manifest(tables: FeedTables) -> str:
    """Publish the SQL equivalent of :meth:`FeedTables.listed_files` over three source views."""
    name = f"{AUDIT_SCHEMA}.{tables.feed.manifest_table}"
    tables.manifest.expose_as(f"{name}_LOADS", views.ViewMode.LOADS)
    tables.set_aside.expose_as(f"{name}_SET_ASIDE")
    tables.typed.expose_as(f"{name}_FLATTENED", views.ViewMode.PROGRESS)
    loads_view, excluded_view, progress_view = (
        views.quote_qualified_name(f"{name}_{suffix}")
        for suffix in ("LOADS", "SET_ASIDE", "FLATTENED")
    )
    query = f"""
        SELECT filename, uploadtime,
            {LOAD_ID} <= (SELECT last_load FROM {progress_view}) AND reason IS NULL AS isflattened
        FROM {loads_view} LEFT JOIN {excluded_view} ON source_file = filename"""
    views.create_or_replace_view(tables.manifest.folder.spark, name, query)
    return name
