"""Per-feed tables, whose load IDs act as high-water marks for incremental processing.

Each listing of new files is appended to the manifest under a new load ID. Landing writes the lines
of all pending files under the manifest's latest load ID, and flattening likewise uses the landing
table's. Pending work is therefore the range between two load IDs, and each step commits its data
and its progress atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.sets import null_safe_isin
from duebook.sources.feeds import Feed, resolve_feed
from duebook.sources.warehouse import LOAD_ID, Warehouse

MANIFEST_SCHEMA = {
    "filename": "string",
    "uploadtime": "timestamp_ntz",
    "isflattened": "boolean",
}
# The payload is the raw JSON text, so no data is lost before a schema is applied.
LANDING_SCHEMA = {
    "source_file": "string",
    "source_modified": "timestamp_ntz",
    "payload": "string",
}
EXCLUDED_FILES_SCHEMA = {"source_file": "string", "reason": "string"}
WITHDRAWN_FILES_SCHEMA = {
    "source_file": "string",
    "rows_removed": "bigint",
    "landed_in": "bigint",
}


class FeedTables:
    """A feed's manifest, landing, quarantine, excluded-file, withdrawn-file and typed tables."""

    def __init__(self, warehouse: Warehouse, feed: Feed | str) -> None:
        self.feed = resolve_feed(feed)
        name = self.feed.landing_table
        self.manifest = warehouse.log(self.feed.manifest_table, MANIFEST_SCHEMA)
        self.landing = warehouse.log(name, LANDING_SCHEMA)
        self.quarantine = warehouse.log(f"{name}_QUARANTINE", LANDING_SCHEMA)
        self.set_aside = warehouse.log(f"{name}_SET_ASIDE", EXCLUDED_FILES_SCHEMA)
        self.withdrawn = warehouse.log(f"{name}_WITHDRAWN", WITHDRAWN_FILES_SCHEMA)
        self.typed = warehouse.log(
            f"{name}_TYPED", {"source_file": "string", **self.feed.fields}
        )

    def listed_files(self) -> DataFrame:
        """Read the manifest, with ``isflattened`` true for files loaded into the typed table."""
        is_flattened = (col(LOAD_ID) <= self.typed.last_load()) & col("reason").isNull()
        excluded_df = self.set_aside.read().withColumnRenamed("source_file", "filename")
        return (
            self.manifest.read_with_load_id()
            .join(excluded_df, "filename", "left")
            .select("filename", "uploadtime", is_flattened.alias("isflattened"))
        )

    def pending_files(self) -> DataFrame:
        """Return the ``source_file`` of each manifest entry that is neither landed nor excluded."""
        entries_df = self.manifest.read_loads(
            self.landing.last_load(), self.manifest.last_load()
        )
        files_df = entries_df.select(col("filename").alias("source_file"))
        return files_df.join(self.set_aside.read(), "source_file", "left_anti")

    def quarantined_lines(self) -> DataFrame:
        """Read the malformed lines of committed loads, ignoring interrupted loads."""
        is_committed = null_safe_isin(LOAD_ID, self.landing.loads())
        return self.quarantine.read_with_load_id().filter(is_committed).drop(LOAD_ID)
