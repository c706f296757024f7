WITH finished AS (
    SELECT *, row_number() OVER in_order AS place, lead(logical_date) OVER in_order AS next_date
    FROM job_runs
    WHERE state IN ('success', 'failed')
    WINDOW in_order AS (PARTITION BY job_name ORDER BY logical_date, run_id)
)
SELECT
    arg_min(run_id, place) AS first_run_id, job_name, min(logical_date) AS failed_from,
    count(*) AS failed_runs, last(next_date ORDER BY place) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(failed_from)) // 1000000 AS outage_seconds
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY job_name ORDER BY place) AS island
    FROM finished WHERE state = 'failed'
)
GROUP BY job_name, island
