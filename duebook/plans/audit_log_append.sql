SELECT
    source_table, dest_table, job_name || '_' || run_id AS job_run_id, job_name, state AS status,
    message, start_date AS job_start_time, end_date AS job_end_time, description
FROM audit_requests
JOIN {{latest_runs}} ON dag_id = job_name
WHERE dag_id <> ''
