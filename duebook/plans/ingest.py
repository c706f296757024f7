"""Weekly ingestion job: for each feed, list the new files, land them and audit the run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number

from duebook.functions.money import null_to_zero
from duebook.functions.run_states import FAILED, SUCCESS
from duebook.plans.audit import AuditLog, runs_to_audit_records, job_run_id
from duebook.plans.feed_tables import FeedTables
from duebook.plans.landing import LineCounts, land_pending_files
from duebook.plans.manifest import list_new_files
from duebook.schemas import JOB_RUNS_SCHEMA
from duebook.session import run_concurrently
from duebook.sources.feeds import FEEDS, Feed, resolve_feeds
from duebook.sources.stage import Stage
from duebook.sources.tables import create_df_from_rows
from duebook.sources.warehouse import LOAD_ID, AppendTable, Warehouse

# Source name and load description written to the audit log.
AUDIT_SOURCE = "S3"
AUDIT_DESCRIPTION_TEMPLATE = "{label} data json file load - {rows}rows"

RUN_HISTORY_SCHEMA = {
    **JOB_RUNS_SCHEMA,
    "feed_type": "string",
    "files_listed": "bigint",
    "rows_loaded": "bigint",
    "rows_quarantined": "bigint",
    "landed_through": "bigint",
    "error": "string",
}
_AUDIT_DETAILS_SCHEMA = {
    "source_table": "string",
    "dest_table": "string",
    "description": "string",
}
_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class FeedRun:
    """The result of one ingestion run for a single feed."""

    feed: Feed
    started: datetime
    ended: datetime
    files_listed: int
    lines: LineCounts
    error: Exception | None

    @property
    def state(self) -> str:
        return FAILED if self.error else SUCCESS

    @property
    def description(self) -> str:
        return AUDIT_DESCRIPTION_TEMPLATE.format(
            label=self.feed.label, rows=self.lines.landed
        )


class IngestError(RuntimeError):
    """Raised when at least one feed fails. ``runs`` holds every feed's run, already audited."""

    def __init__(self, runs: Sequence[FeedRun]) -> None:
        self.runs = list(runs)
        self.failed = [run for run in runs if run.error]
        super().__init__(
            "; ".join(f"{run.feed.feed_type}: {run.error}" for run in self.failed)
        )


def ingest_feeds(
    warehouse: Warehouse,
    stage_folder: str,
    feeds: Sequence[Feed | str] = FEEDS,
    *,
    strict: bool = False,
    whole_files: bool = False,
) -> list[FeedRun]:
    """Ingest all new files from the stage and write one audit row per feed.

    A file is new if its name hasn't been loaded, regardless of its modification time. Malformed
    lines are quarantined or, with ``strict``, fail the feed's entire load. Feeds run concurrently
    and fail independently; failures are audited first and then raised as :class:`IngestError`.
    A rerun after any failure resumes from the last committed state.

    See :class:`~duebook.sources.stage.Stage` for ``whole_files``.
    """
    selected_feeds = resolve_feeds(feeds)
    logical_date = _utc_now()
    with Stage(warehouse.spark, stage_folder, whole_files=whole_files) as stage:
        runs = run_concurrently(
            warehouse.spark,
            lambda feed: _run_feed(stage, warehouse, feed, strict),
            selected_feeds,
        )
    _record_and_audit(warehouse, runs, logical_date)
    for run in runs:
        if run.error:
            raise IngestError(runs) from run.error
    return runs


def get_run_history_table(warehouse: Warehouse) -> AppendTable:
    """Return the ingestion run history table, which the run reports can read as ``job_runs``."""
    return warehouse.log("job_runs", RUN_HISTORY_SCHEMA)


def build_ingest_report(
    warehouse: Warehouse, feeds: Sequence[Feed | str] = FEEDS
) -> DataFrame:
    """List each feed's runs in order, with their audit records and the cumulative row count.

    ``table_rows`` is counted directly from the landing tables to reconcile with ``rows_loaded``.
    """
    selected_feeds = resolve_feeds(feeds)
    landing_dfs = [
        FeedTables(warehouse, feed)
        .landing.read_with_load_id()
        .select(
            lit(feed.feed_type).alias("feed_type"), col(LOAD_ID).alias("landed_through")
        )
        for feed in selected_feeds
    ]
    load_counts_df = (
        reduce(DataFrame.unionByName, landing_dfs)
        .groupBy("feed_type", "landed_through")
        .agg(count("*").alias("load_rows"))
    )
    # Window partitions stay small: at most one run and one load per feed and schedule interval.
    feed_window = Window.partitionBy("feed_type")
    cumulative_rows = null_to_zero(
        F.sum("load_rows").over(feed_window.orderBy("landed_through"))
    )
    return (
        get_run_history_table(warehouse)
        .read()
        .filter(col("feed_type").isin([feed.feed_type for feed in selected_feeds]))
        .unionByName(load_counts_df, allowMissingColumns=True)
        .withColumns({"table_rows": cumulative_rows, "job_run_id": job_run_id()})
        .dropna(subset="run_id")
        .join(AuditLog(warehouse).read(), ["job_run_id", "job_name"], "left")
        .select(
            "feed_type",
            row_number().over(feed_window.orderBy("run_id")).alias("run_no"),
            "dest_table",
            "files_listed",
            "rows_loaded",
            "table_rows",
            "status",
            "message",
            "description",
        )
    )


def _run_feed(stage: Stage, warehouse: Warehouse, feed: Feed, strict: bool) -> FeedRun:
    started_at, files_listed = _utc_now(), 0
    try:
        tables = FeedTables(warehouse, feed)
        if tables.landing.last_load() > tables.manifest.last_load():
            raise RuntimeError(f"{feed.landing_table} is filled by the landing stream")
        files_listed = list_new_files(stage.files(feed.pattern), tables)
        line_counts = land_pending_files(stage, warehouse, feed, strict=strict)
    except Exception as error:
        return FeedRun(feed, started_at, _utc_now(), files_listed, LineCounts(), error)
    return FeedRun(feed, started_at, _utc_now(), files_listed, line_counts, None)


def _record_and_audit(
    warehouse: Warehouse, runs: Sequence[FeedRun], logical_date: datetime
) -> None:
    first_run_id = (logical_date - _EPOCH) // timedelta(microseconds=1)
    rows = [
        {
            "run_id": run_id,
            "job_name": run.feed.job_name,
            "logical_date": logical_date,
            "state": run.state,
            "start_date": run.started,
            "end_date": run.ended,
            "feed_type": run.feed.feed_type,
            "files_listed": run.files_listed,
            "rows_loaded": run.lines.landed,
            "rows_quarantined": run.lines.quarantined,
            "landed_through": FeedTables(warehouse, run.feed).landing.last_load(),
            "error": str(run.error) if run.error else None,
            "source_table": AUDIT_SOURCE,
            "dest_table": run.feed.landing_table,
            "description": run.description,
        }
        for run_id, run in enumerate(runs, start=first_run_id)
    ]
    runs_df = create_df_from_rows(
        warehouse.spark, {**RUN_HISTORY_SCHEMA, **_AUDIT_DETAILS_SCHEMA}, rows
    ).coalesce(1)
    get_run_history_table(warehouse).append(runs_df)
    AuditLog(warehouse).append(runs_to_audit_records(runs_df))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
