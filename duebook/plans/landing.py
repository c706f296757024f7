"""Load staged JSON lines into landing tables as raw text, without applying a schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from duebook.functions.json_values import build_struct_type
from duebook.plans.feed_tables import FeedTables
from duebook.schemas import subset_schema
from duebook.session import run_concurrently
from duebook.sources.feeds import FEEDS, Feed, resolve_feeds
from duebook.sources.records import (
    check_lines,
    cast_line_value,
    parse_lines,
    with_fields,
)
from duebook.sources.scratch import scratch_scope
from duebook.sources.stage import Stage
from duebook.sources.warehouse import Warehouse, split_draft


class MalformedLinesError(ValueError):
    """Raised when a strict load encounters invalid JSON. No rows are committed."""


@dataclass(frozen=True)
class LineCounts:
    """The number of lines landed and quarantined by a load."""

    landed: int = 0
    quarantined: int = 0


def land_lines(
    lines_df: DataFrame,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    load_id: int,
    *,
    strict: bool = False,
) -> dict[Feed, LineCounts]:
    """Append each line to the landing table for its ``feed_type``, quarantining malformed lines.

    Parses, counts and writes all tables in a single pass with no shuffle. Idempotent per
    ``load_id``. With ``strict``, a malformed line raises an error and no rows are committed.
    """
    validated_df = check_lines(lines_df).select(
        "source_file",
        "source_modified",
        col("line").alias("payload"),
        "feed_type",
        "valid",
    )
    observation = Observation()
    first_invalid_file = F.min(when(~col("valid"), col("source_file"))).alias(
        "first_faulty"
    )
    observed_df = validated_df.observe(
        observation, first_invalid_file, *map(_count_lines, feeds)
    )
    with split_draft(warehouse.folder, observed_df, "feed_type", "valid") as temp_dir:
        counts = {feed: LineCounts(*observation.get[feed.feed_type]) for feed in feeds}
        malformed_count = sum(
            feed_counts.quarantined for feed_counts in counts.values()
        )
        if strict and malformed_count:
            file = observation.get["first_faulty"]
            raise MalformedLinesError(
                f"{malformed_count} lines are not valid JSON, some in {file}"
            )
        for feed in feeds:
            tables, feed_dir = (
                FeedTables(warehouse, feed),
                temp_dir / f"feed_type={feed.feed_type}",
            )
            tables.quarantine.adopt(feed_dir / "valid=false", load_id)
            # Commit the landing table last, because its load ID marks the files as loaded.
            tables.landing.adopt(feed_dir / "valid=true", load_id)
    return counts


def land_pending_files(
    stage: Stage, warehouse: Warehouse, feed: Feed, *, strict: bool = False
) -> LineCounts:
    """Land all pending files in the feed's manifest as a single load."""
    tables = FeedTables(warehouse, feed)
    manifest_load_id = tables.manifest.last_load()
    if manifest_load_id == tables.landing.last_load():
        return LineCounts()
    with scratch_scope():
        lines_df = stage.lines_of(tables.pending_files(), feed.pattern)
        labelled_df = lines_df.withColumn("feed_type", lit(feed.feed_type))
        return land_lines(
            labelled_df, warehouse, [feed], manifest_load_id, strict=strict
        )[feed]


def exclude_invalid_files(
    warehouse: Warehouse,
    stage_folder: str,
    feeds: Sequence[Feed | str] = FEEDS,
    *,
    whole_files: bool = False,
) -> int:
    """Exclude pending files that are malformed or missing from the stage from future loads.

    The files are not modified; their names are appended to their feed's excluded-files table.
    Returns the number of newly excluded files.
    """
    stage = Stage(warehouse.spark, stage_folder, whole_files=whole_files)

    def exclude_for_feed(feed: Feed) -> int:
        tables = FeedTables(warehouse, feed)
        with scratch_scope():
            return tables.set_aside.append(
                _find_invalid_files(stage, feed, tables.pending_files())
            )

    with stage:
        return sum(
            run_concurrently(warehouse.spark, exclude_for_feed, resolve_feeds(feeds))
        )


def landing_to_lines(landing_df: DataFrame) -> DataFrame:
    """Convert landing table rows back to source lines by renaming ``payload`` to ``line``."""
    return landing_df.withColumnRenamed("payload", "line")


def read_landed_fields(
    warehouse: Warehouse, feed: Feed | str, *field_names: str
) -> DataFrame:
    """Read each landed row's source file and given top-level fields, without exploding arrays."""
    tables = FeedTables(warehouse, feed)
    fields = subset_schema(tables.feed.fields, *field_names)
    return (
        parse_lines(landing_to_lines(tables.landing.read()))
        .select(
            "source_file",
            "source_modified",
            cast_line_value(build_struct_type(fields)).alias("record"),
        )
        .transform(with_fields, fields)
    )


def count_lines_per_file(
    warehouse: Warehouse, feeds: Sequence[Feed | str] = FEEDS
) -> DataFrame:
    """Count the lines per source file in the landing and quarantine tables."""
    labelled_dfs = []
    for feed in resolve_feeds(feeds):
        tables = FeedTables(warehouse, feed)
        for df, is_valid in (
            (tables.landing.read(), True),
            (tables.quarantined_lines(), False),
        ):
            labels = {"feed_type": lit(feed.feed_type), "valid": lit(is_valid)}
            labelled_dfs.append(df.withColumns(labels))
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("feed_type", "source_file", "source_modified")
        .agg(
            count_if(col("valid")).alias("rows_landed"),
            count_if(~col("valid")).alias("rows_quarantined"),
        )
    )


def _find_invalid_files(stage: Stage, feed: Feed, pending_df: DataFrame) -> DataFrame:
    staged_df = stage.files(feed.pattern).select(col("file_path").alias("source_file"))
    missing_df = pending_df.join(staged_df, "source_file", "left_anti")
    lines_df = stage.lines_of(
        pending_df.join(staged_df, "source_file", "left_semi"), feed.pattern
    )
    malformed_df = (
        check_lines(lines_df).filter(~col("valid")).select("source_file").distinct()
    )
    return malformed_df.withColumn("reason", lit("malformed")).unionByName(
        missing_df.withColumn("reason", lit("missing"))
    )


def _count_lines(feed: Feed) -> Column:
    in_feed = col("feed_type") == feed.feed_type
    valid = col("valid")
    return array(count_if(in_feed & valid), count_if(in_feed & ~valid)).alias(
        feed.feed_type
    )
