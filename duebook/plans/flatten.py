"""Flatten landed JSON into a feed's typed table by applying the feed's schema."""

from duebook.plans.feed_tables import FeedTables
from duebook.plans.landing import landing_to_lines
from duebook.sources.feeds import Feed
from duebook.sources.records import parse_typed_records
from duebook.sources.warehouse import Warehouse


def flatten_feed(warehouse: Warehouse, feed: Feed | str) -> int:
    """Append records from newly landed files to the typed table and return the row count.

    The schema is the feed's ``fields``. Afterwards, :meth:`FeedTables.listed_files` reports these
    files as flattened.
    """
    tables = FeedTables(warehouse, feed)
    typed_load_id = tables.typed.last_load()
    landing_load_id = tables.landing.last_load()
    if typed_load_id == landing_load_id:
        return 0
    lines_df = landing_to_lines(
        tables.landing.read_loads(typed_load_id, landing_load_id)
    )
    return tables.typed.append(
        parse_typed_records(lines_df, tables.feed.fields), load_id=landing_load_id
    )
