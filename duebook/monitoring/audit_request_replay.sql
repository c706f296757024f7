SELECT
    request_id, dag_id,
    CASE
        WHEN coalesce(dag_id, '') = '' THEN 'no_job_id'
        WHEN dag_id NOT IN (SELECT job_name FROM job_runs) THEN 'unknown_job'
        WHEN run_id IS NULL THEN 'no_run_yet'
        ELSE 'served'
    END AS outcome,
    run_id, state
FROM audit_requests
LEFT JOIN job_runs ON job_name = nullif(dag_id, '') AND logical_date <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logical_date DESC, run_id DESC) = 1
