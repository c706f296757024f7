"""Entry points for the reports on job runs, audit requests and staged files.

Staged files are read from the ``stage`` folder or, by default, from the ``stage_files`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.monitoring import audits, runs, staged_files
from duebook.sources.stage import read_stage_files
from duebook.sources.tables import read_table, read_tables

RUNS, REQUESTS = "job_runs", "audit_requests"


def latest_job_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest run of each job, with its status message and formatted timestamps."""
    return runs.describe_latest_runs(read_table(spark, source, RUNS))


def job_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Report each job's monthly runs, failures and durations."""
    return runs.compute_monthly_reliability(read_table(spark, source, RUNS))


def missed_weekly_runs(spark: SparkSession, source: str) -> DataFrame:
    """List the weeks in which a weekly job had no successful run, as these are not backfilled."""
    return runs.find_weeks_without_success(read_table(spark, source, RUNS))


def job_outages(spark: SparkSession, source: str) -> DataFrame:
    """Group consecutive failed runs into outages and measure the time to recovery."""
    return runs.find_outages(read_table(spark, source, RUNS))


def overlapping_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find runs that started while their job was still running, which risks duplicate loads."""
    return runs.find_overlapping_runs(read_table(spark, source, RUNS))


def audit_request_replay(spark: SparkSession, source: str) -> DataFrame:
    """Match each audit request to the latest run as of request time, or report why none matched."""
    return audits.replay_requests(*read_tables(spark, source, REQUESTS, RUNS))


def load_volume_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Flag audited loads whose row count is missing or far from the job's recent loads."""
    return audits.detect_volume_anomalies(read_table(spark, source, REQUESTS))


def unclaimed_stage_files(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Find staged files that match no feed, and suggest the likely intended feed for each."""
    return staged_files.find_unmatched_files(read_stage_files(spark, source, stage))


def stage_file_validation(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Check every feed file for malformed lines and records with a missing id."""
    return staged_files.validate_files(read_stage_files(spark, source, stage))


def stage_schema_drift(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Report each feed's fields and JSON types, with their frequency and first occurrence."""
    return staged_files.profile_field_types(read_stage_files(spark, source, stage))


def stage_unreadable_values(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Find the files and fields with values that fail to cast and would be loaded as null."""
    return staged_files.count_cast_failures(read_stage_files(spark, source, stage))


def late_arriving_records(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Measure record arrival delays, which show how long a period's figures may still change."""
    return staged_files.compute_arrival_delays(read_stage_files(spark, source, stage))


def resent_stage_files(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Detect files redelivered under a new name, which a filename-based load would double-count."""
    return staged_files.find_duplicate_files(read_stage_files(spark, source, stage))


def file_pickup_delay(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Measure freshness: how long each file waited for its feed's next successful run."""
    files = read_stage_files(spark, source, stage)
    return staged_files.compute_pickup_delays(files, read_table(spark, source, RUNS))
