SELECT
    job_name, run_id, logical_date, state, message,
    replace(strftime(start_date, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS start_text,
    replace(strftime(end_date, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS end_text
FROM {{latest_runs}}
