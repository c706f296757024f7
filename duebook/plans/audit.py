"""Audit job that appends a record of a job's latest run to the audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from duebook.functions.run_states import status_message
from duebook.operators.latest import deduplicate_by_key
from duebook.operators.salting import lookup
from duebook.sources.warehouse import Warehouse

AUDIT_TABLE = "pipeline_audit"

# Storage schema of the audit log.
AUDIT_TABLE_SCHEMA = {
    "sourceTableName": "string",
    "DestinationTableName": "string",
    "jobRunId": "string",
    "jobName": "string",
    "status": "string",
    "message": "string",
    "jobStartTime": "timestamp_ntz",
    "jobEndTime": "timestamp_ntz",
    "desc": "string",
}

# The same columns, in the same order, under the names used by jobs and reports.
RECORD_COLUMNS = (
    "source_table",
    "dest_table",
    "job_run_id",
    "job_name",
    "status",
    "message",
    "job_start_time",
    "job_end_time",
    "description",
)


class AuditLog:
    """The append-only audit table of a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.log(AUDIT_TABLE, AUDIT_TABLE_SCHEMA)

    def append(self, records_df: DataFrame) -> int:
        """Append audit records atomically and return the row count. Raises on failure."""
        return self.table.append(
            records_df.select(*RECORD_COLUMNS).toDF(*AUDIT_TABLE_SCHEMA)
        )

    def serve(self, requests_df: DataFrame, runs_df: DataFrame) -> int:
        """Append the requested audit records from the run history and return the row count."""
        return self.append(build_audit_records(requests_df, runs_df))

    def read(self) -> DataFrame:
        """Read the full audit log."""
        return self.table.read().toDF(*RECORD_COLUMNS)


def get_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return each job's latest run by logical date, using the highest run ID among reruns."""
    return deduplicate_by_key(runs_df, ["job_name"], ["logical_date", "run_id"])


def filter_requests_with_job_id(requests_df: DataFrame) -> DataFrame:
    """Drop audit requests whose job ID is null or empty."""
    return requests_df.filter(col("dag_id") != "")


def build_audit_records(requests_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Build one audit record per request from the job's latest run, skipping unknown jobs."""
    valid_df = filter_requests_with_job_id(requests_df).withColumnRenamed(
        "dag_id", "job_name"
    )
    return runs_to_audit_records(
        lookup(valid_df, get_latest_runs(runs_df), "job_name", "inner")
    )


def runs_to_audit_records(runs_df: DataFrame) -> DataFrame:
    """Convert runs with ``source_table``, ``dest_table`` and ``description`` to audit records."""
    return runs_df.select(
        "source_table",
        "dest_table",
        job_run_id().alias("job_run_id"),
        "job_name",
        col("state").alias("status"),
        status_message(col("state")).alias("message"),
        col("start_date").alias("job_start_time"),
        col("end_date").alias("job_end_time"),
        "description",
    )


def job_run_id() -> Column:
    """Return the ID that identifies a run in the audit log."""
    return concat_ws("_", "job_name", "run_id")
