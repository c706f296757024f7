"""Reports on the run history: latest runs, reliability, missed weeks, outages and overlaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from duebook.functions.dates import (
    period_start,
    seconds_between,
    format_utc_timestamp,
    week_start,
    whole_seconds_between,
)
from duebook.functions.money import safe_divide
from duebook.functions.run_states import FAILED, SUCCESS, status_message
from duebook.operators.ordered import max_preceding, sum_preceding, with_running
from duebook.operators.ranks import select_values_at_ranks
from duebook.plans.audit import get_latest_runs

DAYS_PER_WEEK = 7


def describe_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each job's latest run with its status message and UTC-formatted timestamps."""
    return get_latest_runs(runs).select(
        "job_name",
        "run_id",
        "logical_date",
        "state",
        status_message(col("state")).alias("message"),
        format_utc_timestamp(col("start_date")).alias("start_text"),
        format_utc_timestamp(col("end_date")).alias("end_text"),
    )


def compute_monthly_reliability(runs: DataFrame) -> DataFrame:
    """Count runs per job and month by outcome, with the exact median successful run duration."""
    group_keys = ["job_name", "month_start"]
    duration = seconds_between(col("start_date"), col("end_date"))
    run_durations = runs.select(
        "job_name",
        period_start(col("logical_date"), "month").alias("month_start"),
        "state",
        when(_is_successful() & (duration >= 0), duration).alias("seconds"),
    )
    counts = run_durations.groupBy(*group_keys).agg(
        F.count("*").alias("runs"),
        count_if(_is_successful()).alias("succeeded"),
        count_if(_is_failed()).alias("failed"),
        F.max("seconds").cast("double").alias("max_seconds"),
    )
    median_bounds = select_values_at_ranks(
        run_durations,
        group_keys,
        "seconds",
        lower_middle=lambda count: count / 2,
        upper_middle=lambda count: (count + 1) / 2,
    )
    finished_count = col("succeeded") + col("failed")
    median = (col("lower_middle") + col("upper_middle")).cast("double") / 2
    return counts.join(median_bounds, group_keys, "left").select(
        *group_keys,
        "runs",
        "succeeded",
        "failed",
        (col("runs") - finished_count).alias("unfinished"),
        safe_divide(col("succeeded"), finished_count).alias("success_rate"),
        median.alias("median_seconds"),
        "max_seconds",
    )


def find_weeks_without_success(runs: DataFrame) -> DataFrame:
    """List the weeks between a job's first and last run in which no run succeeded."""
    run_week = col("run_week")
    week = col("week_start")
    # Runs are aggregated by week first, so each window partition has at most one row per week.
    job_window = Window.partitionBy("job_name").orderBy(run_week)
    gap_end = coalesce(
        date_sub(lead(run_week).over(job_window), DAYS_PER_WEEK), run_week
    )
    last_success = F.max(when(col("successes") > 0, run_week)).over(job_window)
    day_offsets = sequence(
        lit(0), datediff("quiet_until", run_week), lit(DAYS_PER_WEEK)
    )
    return (
        runs.groupBy("job_name", week_start(col("logical_date")).alias("run_week"))
        .agg(F.count("*").alias("runs"), count_if(_is_successful()).alias("successes"))
        .withColumns({"quiet_until": gap_end, "last_success_week": last_success})
        .withColumn("days_on", explode(day_offsets))
        .withColumn("week_start", date_add(run_week, "days_on"))
        .filter(~week.eqNullSafe(col("last_success_week")))
        .select(
            "job_name",
            week,
            when(week == run_week, col("runs")).otherwise(0).alias("attempts"),
            "last_success_week",
        )
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Group consecutive failed runs into outages, each ended by the job's next success.

    An outage's failed runs and its recovery run share the same count of preceding successes,
    which serves as the grouping key (gaps and islands).
    """
    finished_runs = runs.filter(_is_successful() | _is_failed()).select(
        "job_name", "logical_date", "run_id", "state"
    )
    first_failure = F.min(when(_is_failed(), struct("logical_date", "run_id")))
    outage_start = col("first_failure.logical_date")
    return (
        with_running(
            finished_runs,
            ["job_name"],
            ["logical_date", "run_id"],
            successes_before=sum_preceding(_is_successful().cast("int")),
        )
        .groupBy("job_name", "successes_before")
        .agg(
            first_failure.alias("first_failure"),
            count_if(_is_failed()).alias("failed_runs"),
            F.max(when(_is_successful(), col("logical_date"))).alias("recovered_at"),
        )
        .filter(col("failed_runs") > 0)
        .select(
            col("first_failure.run_id").alias("first_run_id"),
            "job_name",
            outage_start.alias("failed_from"),
            "failed_runs",
            "recovered_at",
            whole_seconds_between(outage_start, col("recovered_at")).alias(
                "outage_seconds"
            ),
        )
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that started while earlier runs of the same job were still in progress.

    A sweep line over start (+1) and end (-1) events counts concurrent runs without a self-join.
    End events sort first on equal timestamps, so back-to-back runs do not count as overlapping.
    """
    is_start = col("change") == 1
    run_events = array(
        struct(col("start_date").alias("time"), lit(1).alias("change")),
        struct(col("end_date").alias("time"), lit(-1).alias("change")),
    )
    events = runs.filter(col("end_date") > col("start_date")).select(
        "job_name", "run_id", "end_date", inline(run_events)
    )
    overlap = whole_seconds_between(col("time"), least("end_date", "busy_until"))
    return (
        with_running(
            events,
            ["job_name"],
            ["time", "change", "run_id"],
            blockers=sum_preceding("change"),
            busy_until=max_preceding("end_date"),
        )
        .filter(is_start & (col("blockers") > 0))
        .select("run_id", "job_name", "blockers", overlap.alias("overlap_seconds"))
    )


def _is_successful() -> Column:
    return col("state") == SUCCESS


def _is_failed() -> Column:
    return col("state") == FAILED
