"""Audit request reports: point-in-time replay and load volume anomaly detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    sort_array,
    when,
)

from duebook.operators.asof import as_of_join
from duebook.operators.ordered import add_trailing_values
from duebook.operators.salting import lookup
from duebook.plans.audit import filter_requests_with_job_id

ROW_COUNT_PATTERN = r"load - (\d{1,15})rows"
# Alert when a load is above or below the median of recent loads by more than this factor.
ALERT_FACTOR = 10
BASELINE_LOAD_COUNT = 5


def replay_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each request to its job's latest run as of request time, or report why none matched."""
    run_history = filter_requests_with_job_id(
        runs.select(col("job_name").alias("dag_id"), "logical_date", "run_id", "state")
    )
    known_jobs = run_history.select("dag_id", lit(True).alias("is_known")).distinct()
    requests_with_runs = as_of_join(
        lookup(
            requests.select("request_id", "dag_id", "requested_at"),
            known_jobs,
            "dag_id",
        ),
        run_history,
        "dag_id",
        row_time="requested_at",
        event_time="logical_date",
    )
    outcome = (
        when(col("dag_id").isNull() | (col("dag_id") == ""), "no_job_id")
        .when(col("is_known").isNull(), "unknown_job")
        .when(col("run_id").isNull(), "no_run_yet")
        .otherwise("served")
    )
    return requests_with_runs.select(
        "request_id", "dag_id", outcome.alias("outcome"), "run_id", "state"
    )


def detect_volume_anomalies(requests: DataFrame) -> DataFrame:
    """Flag loads whose reported row count is missing or far from the job's trailing median."""
    row_count = col("rows_loaded")
    baseline = col("usual_rows")
    loads = filter_requests_with_job_id(requests).select(
        "request_id",
        "dag_id",
        "requested_at",
        nullif(regexp_extract("description", ROW_COUNT_PATTERN, 1), lit(""))
        .cast("bigint")
        .alias("rows_loaded"),
    )
    median = get(sort_array("trailing"), BASELINE_LOAD_COUNT // 2)
    loads_with_baseline = add_trailing_values(
        loads.filter(row_count.isNotNull()),
        ["dag_id"],
        ["requested_at", "request_id"],
        "rows_loaded",
        BASELINE_LOAD_COUNT,
    ).withColumn(
        "usual_rows", when(array_size("trailing") == BASELINE_LOAD_COUNT, median)
    )
    alert = (
        when(row_count.isNull(), "no_count")
        .when(row_count > baseline * ALERT_FACTOR, "high")
        .when(row_count * ALERT_FACTOR < baseline, "low")
    )
    return (
        loads_with_baseline.unionByName(
            loads.filter(row_count.isNull()), allowMissingColumns=True
        )
        .select("request_id", "dag_id", row_count, baseline, alert.alias("alert"))
        .dropna(subset="alert")
    )
