-- Each job's latest run with its status message.
SELECT
    *,
    CASE state
        WHEN 'success' THEN 'DAG succeeded'
        WHEN 'failed' THEN 'DAG failed'
        ELSE 'DAG is in ' || coalesce(state, 'None') || ' state'
    END AS message
FROM job_runs
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY logical_date DESC, run_id DESC) = 1
