"""Tests for the job run, audit request and staged file reports, using hand-computed results."""

from datetime import date, datetime

from duebook.monitoring import queries
from duebook.sources.feeds import AR_FEED
from tests.builders import make_staged_file
from tests.compare import collect_sorted_rows


def run(run_id, day, state="success", start_time=None, end_time=None, job="a"):
    """Build a job run with its logical date, start and end on the given day of March 2024."""
    day = f"2024-03-{day:02}"
    return {
        "run_id": run_id,
        "job_name": job,
        "logical_date": day,
        "state": state,
        "start_date": start_time and f"{day} {start_time}",
        "end_date": end_time and f"{day} {end_time}",
    }


def request(request_id, day, job="a", rows=None):
    return {
        "request_id": request_id,
        "dag_id": job,
        "requested_at": f"2024-03-{day:02}",
        "description": f"AR data json file load - {rows}rows",
    }


def test_latest_job_runs_orders_by_logical_date_then_id_and_formats_utc(spark, tables):
    runs = [
        run(9, 3),
        run(1, 10, "failed"),
        run(2, 10, "success", "02:30:00", "02:30:00.120"),
        run(3, 3, "queued", job="b"),
        run(4, 3, None, "00:00:00.000001", job="c"),
    ]
    latest_df = queries.latest_job_runs(spark, tables(job_runs=runs))
    assert collect_sorted_rows(
        latest_df, "run_id", "message", "start_text", "end_text"
    ) == [
        (
            2,
            "DAG succeeded",
            "2024-03-10 02:30:00+00:00",
            "2024-03-10 02:30:00.120000+00:00",
        ),
        (3, "DAG is in queued state", None, None),
        (4, "DAG is in None state", "2024-03-03 00:00:00.000001+00:00", None),
    ]


def test_job_reliability_durations_exclude_unsuccessful_runs_and_negative_values(
    spark, tables
):
    runs = [
        run(1, 3, "success", "01:00:00", "01:00:10"),
        run(2, 10, "success", "01:00:00", "01:00:15"),
        run(3, 17, "success", "01:00:00", "00:59:00"),
        run(4, 24, "failed", "01:00:00", "09:00:00"),
        run(5, 31, None),
        run(6, 3, "running", job="b"),
    ]
    assert collect_sorted_rows(
        queries.job_reliability(spark, tables(job_runs=runs))
    ) == [
        ("a", date(2024, 3, 1), 5, 3, 1, 1, 0.75, 12.5, 15),
        ("b", date(2024, 3, 1), 1, 0, 0, 1, None, None, None),
    ]


def test_missed_weekly_runs_uses_sunday_week_start_and_stops_at_last_run(spark, tables):
    runs = [run(1, 3, "failed"), run(2, 9, None), run(3, 16), run(4, 24, "running")]
    assert collect_sorted_rows(
        queries.missed_weekly_runs(spark, tables(job_runs=runs))
    ) == [
        ("a", date(2024, 3, 3), 2, None),
        ("a", date(2024, 3, 17), 0, date(2024, 3, 10)),
        ("a", date(2024, 3, 24), 1, date(2024, 3, 10)),
    ]


def test_outage_ends_only_on_successful_run(spark, tables):
    state_by_day = {1: "failed", 2: "running", 3: "failed", 4: "success"}
    runs = [run(day, day, state) for day, state in state_by_day.items()] + [
        run(5, 4, "failed")
    ]
    assert collect_sorted_rows(queries.job_outages(spark, tables(job_runs=runs))) == [
        (1, "a", datetime(2024, 3, 1), 2, datetime(2024, 3, 4), 3 * 86400),
        (5, "a", datetime(2024, 3, 4), 1, None, None),
    ]


def test_overlapping_runs_excludes_back_to_back_runs(spark, tables):
    intervals = [
        ("01:00", "02:00"),
        ("01:00", "01:10"),
        ("01:05", "03:00"),
        ("03:00", "04:00"),
    ]
    runs = [
        run(run_id, 3, "success", *interval)
        for run_id, interval in enumerate(intervals)
    ]
    runs.append(run(9, 3, "running", "00:00"))
    overlaps_df = queries.overlapping_runs(spark, tables(job_runs=runs))
    assert collect_sorted_rows(overlaps_df) == [(1, "a", 1, 600), (2, "a", 2, 3300)]


def test_audit_request_replay_matches_latest_run_as_of_request_time(spark, tables):
    requests = [request(1, 2), request(2, 3), request(3, 9), request(4, 10)]
    requests += [request(5, 10, "A"), request(6, 10, ""), request(7, 10, None)]
    source = tables(
        audit_requests=requests, job_runs=[run(1, 3), run(2, 3), run(3, 10)]
    )
    replay_df = queries.audit_request_replay(spark, source)
    assert collect_sorted_rows(replay_df, "request_id", "outcome", "run_id") == [
        (1, "no_run_yet", None),
        (2, "served", 2),
        (3, "served", 2),
        (4, "served", 3),
        (5, "unknown_job", None),
        (6, "no_job_id", None),
        (7, "no_job_id", None),
    ]


def test_load_volume_alerts_require_over_10x_deviation_from_five_load_median(
    spark, tables
):
    row_counts = [100, 100, 100, 100, 9999, None, 1000, 1001, 99, 100]
    requests = [
        request(day, day, rows=row_count)
        for day, row_count in enumerate(row_counts, start=1)
    ]
    assert collect_sorted_rows(
        queries.load_volume_alerts(spark, tables(audit_requests=requests))
    ) == [
        (6, "a", None, None, "no_count"),
        (8, "a", 1001, 100, "high"),
        (9, "a", 99, 1000, "low"),
    ]


def test_staged_file_content_reports(spark, tables):
    # The malformed line and the unparseable value are synthetic test data.
    lines = [
        {"record_number": 1, "as_of_date": "2024-02-23"},
        "",
        "{broken",
        [
            {"record_number": "x", "as_of_date": "2024-02-22"},
            {"record_number": None},
            7,
        ],
    ]
    source = tables(
        stage_files=[
            make_staged_file("ar_details_1.json", *lines, modified="2024-03-01")
        ]
    )
    file_key = "AR_DATA", "ar_details_1.json"
    assert collect_sorted_rows(queries.stage_file_validation(spark, source)) == [
        (*file_key, 2, 1, 3, 3, 2)
    ]
    unreadable_df = queries.stage_unreadable_values(spark, source)
    assert collect_sorted_rows(unreadable_df) == [(*file_key, "record_number", 1, 4)]
    assert collect_sorted_rows(queries.late_arriving_records(spark, source)) == [
        ("AR_DATA", date(2024, 3, 1), 3, 1, 1, 0, 0, 8)
    ]
    drift_df = queries.stage_schema_drift(spark, source)
    assert collect_sorted_rows(drift_df, "field_name", "json_type", "record_count") == [
        ("as_of_date", "string", 2),
        *(
            ("record_number", json_type, 1)
            for json_type in ("null", "number", "string")
        ),
    ]


def test_staged_file_metadata_reports(spark, tables):
    files = [
        make_staged_file("ar_details_b.json", 1, modified="2024-03-03 01:00:00"),
        make_staged_file("ar_details_c.json", 1, modified="2024-03-03 01:00:00"),
        make_staged_file("ar_details_a.json", 1, modified="2024-03-03 01:00:01.900"),
        make_staged_file("AR_DETAILS_1.json", 1),
        make_staged_file("notes.txt"),
    ]
    runs = [
        run(1, 3, "success", "01:00:00", job=AR_FEED.job_name),
        run(2, 3, "failed", "02:00:00", job=AR_FEED.job_name),
    ]
    source = tables(stage_files=files, job_runs=runs)
    assert collect_sorted_rows(
        queries.unclaimed_stage_files(spark, source).drop("last_modified")
    ) == [
        ("AR_DETAILS_1.json", 2, "AR_DATA"),
        ("notes.txt", 0, None),
    ]
    assert collect_sorted_rows(
        queries.resent_stage_files(spark, source).drop("feed_type")
    ) == [
        ("ar_details_a.json", "ar_details_b.json", 1, 3),
        ("ar_details_c.json", "ar_details_b.json", 0, 3),
    ]
    assert collect_sorted_rows(
        queries.file_pickup_delay(spark, source), "file_path", "wait_seconds"
    ) == [
        ("ar_details_a.json", None),
        ("ar_details_b.json", 0),
        ("ar_details_c.json", 0),
    ]
