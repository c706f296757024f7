"""Data quality checks on staged files, run before or alongside the loads.

Each check takes *files* from :meth:`duebook.sources.stage.Stage.files` or the ``stage_files``
table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    is_variant_null,
    lit,
    posexplode_outer,
    struct,
    try_variant_get,
    when,
)

from duebook.functions.dates import period_start, whole_seconds_between
from duebook.functions.json_values import json_type, build_struct_type
from duebook.functions.run_states import SUCCESS
from duebook.functions.text import ascii_lower, is_blank, is_full_match
from duebook.operators.asof import as_of_join
from duebook.operators.salting import lookup
from duebook.schemas import to_ddl
from duebook.sources.feeds import FEEDS, Feed, combine_patterns, route_to_feeds
from duebook.sources.records import (
    extract_line_items,
    parse_lines,
    explode_records,
    parse_typed_records,
    with_fields,
)
from duebook.sources.scratch import materialize
from duebook.sources.stage import explode_numbered_lines, with_digests

# A record is late for a threshold if it was uploaded more than that many days after its event time.
LATENESS_THRESHOLDS_DAYS = (7, 30, 90)


def find_unmatched_files(files: DataFrame) -> DataFrame:
    """List files that match no feed pattern, with the likely feed inferred from the path."""
    path = col("file_path")
    candidate_feeds = [
        when(
            ascii_lower(path).contains(f"{feed.landing_table.lower()}_"), feed.feed_type
        )
        for feed in FEEDS
    ]
    return files.filter(
        ~is_full_match(path, combine_patterns(feed.pattern for feed in FEEDS))
    ).select(
        path,
        "last_modified",
        "size_bytes",
        coalesce(*candidate_feeds).alias("likely_feed"),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Count valid lines, malformed lines, records and records without an id per feed file."""
    id_fields = {feed.id_field: "bigint" for feed in FEEDS}
    items = (
        parse_lines(explode_numbered_lines(route_to_feeds(files, "file_path")))
        .withColumn("malformed", ~col("valid") & ~is_blank(col("line")))
        .select(
            "*",
            posexplode_outer(extract_line_items(build_struct_type(id_fields))).alias(
                "item_no", "record"
            ),
        )
        .withColumn("is_record", col("record").isNotNull())
        .transform(with_fields, id_fields)
    )
    is_first_item = col("item_no").isNull() | (col("item_no") == 0)
    is_record = col("is_record")
    record_id = _select_by_feed(lambda feed: col(feed.id_field))
    return items.groupBy("feed_type", "file_path").agg(
        count_if(col("valid") & is_first_item).alias("valid_lines"),
        count_if(col("malformed")).alias("malformed_lines"),
        F.min(when(col("malformed"), col("line_no")))
        .cast("bigint")
        .alias("first_malformed_line"),
        count_if(is_record).alias("record_count"),
        count_if(is_record & record_id.isNull()).alias("records_without_id"),
    )


def profile_field_types(files: DataFrame) -> DataFrame:
    """Count records and files per feed, top-level field and JSON type, with first and last seen."""
    group_keys = ["feed_type", "field_name", "json_type"]
    return (
        explode_records(
            explode_numbered_lines(route_to_feeds(files, "file_path")),
            "map<string,variant>",
        )
        .select("*", explode("record").alias("field_name", "field"))
        .withColumn("json_type", json_type(col("field")))
        .groupBy(*group_keys, "file_path", "last_modified")
        .agg(count("*").alias("records"))
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("file_count"),
            F.min("last_modified").alias("first_seen"),
            F.max("last_modified").alias("last_seen"),
        )
    )


def count_cast_failures(files: DataFrame) -> DataFrame:
    """Count the raw values that flattening would cast to null, per file and field."""
    return (
        _find_cast_failures(files)
        .groupBy("feed_type", "file_path", "field_name")
        .agg(
            count("*").alias("unreadable_values"),
            F.min("line_no").cast("bigint").alias("first_line"),
        )
    )


def compute_arrival_delays(files: DataFrame) -> DataFrame:
    """Summarize the delay between event time and upload, per feed and upload month."""
    time_fields = {feed.time_field: feed.fields[feed.time_field] for feed in FEEDS}
    uploaded_at = col("last_modified")
    delay_days = col("days")
    event_date = _select_by_feed(lambda feed: col(feed.time_field).cast("date"))
    return (
        parse_typed_records(
            explode_numbered_lines(route_to_feeds(files, "file_path")), time_fields
        )
        .withColumn("days", datediff(uploaded_at.cast("date"), event_date))
        .groupBy("feed_type", period_start(uploaded_at, "month").alias("month_start"))
        .agg(
            count("*").alias("record_count"),
            count_if(delay_days.isNull()).alias("undated"),
            *(
                count_if(delay_days > threshold).alias(f"over_{threshold}_days")
                for threshold in LATENESS_THRESHOLDS_DAYS
            ),
            F.max(delay_days).alias("most_days_late"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same content as an earlier file of the same feed.

    Files are compared by size and SHA-256 digest, so their content is never shuffled.
    """
    content_keys = ["feed_type", "size_bytes", "digest"]
    digests = materialize(
        route_to_feeds(files.filter(col("size_bytes") > 0), "file_path")
        .transform(with_digests)
        .select(*content_keys, "file_path", "last_modified")
    )
    duplicate_groups = (
        digests.groupBy(*content_keys)
        .agg(
            F.min(struct("last_modified", "file_path")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    seconds_since_original = whole_seconds_between(
        col("original.last_modified"), col("last_modified")
    )
    return (
        lookup(digests, duplicate_groups, content_keys, "inner")
        .filter(col("file_path") != col("original.file_path"))
        .select(
            "feed_type",
            "file_path",
            col("original.file_path").alias("original_path"),
            seconds_since_original.alias("seconds_later"),
            "copies",
        )
    )


def compute_pickup_delays(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Measure how long each feed file waited for its job's next successful run to start."""
    feed_files = route_to_feeds(
        files.select("file_path", "last_modified"), "file_path"
    ).withColumn("job_name", _select_by_feed(lambda feed: lit(feed.job_name)))
    successful_runs = runs.filter(
        (col("state") == SUCCESS)
        & col("job_name").isin([feed.job_name for feed in FEEDS])
    ).select("job_name", "start_date", "run_id")
    wait_seconds = whole_seconds_between(col("last_modified"), col("start_date"))
    return as_of_join(
        feed_files,
        successful_runs,
        "job_name",
        row_time="last_modified",
        event_time="start_date",
        forward=True,
    ).select(
        "feed_type",
        "file_path",
        "last_modified",
        "run_id",
        wait_seconds.alias("wait_seconds"),
    )


def _find_cast_failures(files: DataFrame) -> DataFrame:
    """Return one row per record field whose non-null value cannot be cast to the field's type."""
    fields = {
        name: data_type for feed in FEEDS for name, data_type in feed.fields.items()
    }
    raw_schema = f"struct<{to_ddl(dict.fromkeys(fields, 'variant'))}>"

    def flag_cast_failure(name: str) -> Column:
        raw_value = col("delivered")[name]
        has_value = raw_value.isNotNull() & ~is_variant_null(raw_value)
        is_feed_field = col("feed_type").isin(
            [feed.feed_type for feed in FEEDS if name in feed.fields]
        )
        return when(is_feed_field & has_value & col(name).isNull(), name)

    return (
        explode_records(
            explode_numbered_lines(route_to_feeds(files, "file_path")), "variant"
        )
        .withColumn("delivered", try_variant_get("record", "$", raw_schema))
        .withColumn("record", try_variant_get("record", "$", build_struct_type(fields)))
        .transform(with_fields, fields)
        .withColumn("field_name", explode(array(*map(flag_cast_failure, fields))))
        .select("feed_type", "file_path", "line_no", "field_name")
        .dropna(subset="field_name")
    )


def _select_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Select the expression for the feed that matches the row's ``feed_type``."""
    branches = (
        when(col("feed_type") == feed.feed_type, build_expr(feed)) for feed in FEEDS
    )
    return coalesce(*branches)
