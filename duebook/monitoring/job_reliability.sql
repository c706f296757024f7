SELECT
    job_name, date_trunc('month', logical_date)::DATE AS month_start,
    count(*) AS runs,
    count(*) FILTER (state = 'success') AS succeeded,
    count(*) FILTER (state = 'failed') AS failed,
    runs - succeeded - failed AS unfinished,
    succeeded / nullif(succeeded + failed, 0) AS success_rate,
    median(duration) AS median_seconds,
    max(duration) AS max_seconds
FROM (
    SELECT *, CASE
        WHEN state = 'success' AND end_date >= start_date
        THEN (epoch_us(end_date) - epoch_us(start_date)) / 1e6
    END AS duration
    FROM job_runs
)
GROUP BY job_name, month_start
