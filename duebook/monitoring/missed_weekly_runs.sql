WITH dated AS (
    SELECT job_name, state, run_id, logical_date::DATE - dayofweek(logical_date)::INT AS week_start
    FROM job_runs
),
expected AS (
    SELECT
        job_name,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM dated
    GROUP BY job_name
),
missed AS (
    SELECT job_name, week_start, count(run_id) AS attempts
    FROM expected LEFT JOIN dated USING (job_name, week_start)
    GROUP BY ALL
    HAVING count(*) FILTER (state = 'success') = 0
)
SELECT *, (
    SELECT max(dated.week_start) FROM dated
    WHERE dated.job_name = missed.job_name AND dated.week_start < missed.week_start
        AND state = 'success'
) AS last_success_week
FROM missed
