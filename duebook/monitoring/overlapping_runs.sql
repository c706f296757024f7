WITH timed AS (SELECT * FROM job_runs WHERE end_date > start_date)
SELECT
    run.run_id, job_name, count(*) AS blockers,
    (epoch_us(least(run.end_date, max(blocker.end_date))) - epoch_us(run.start_date)) // 1000000
        AS overlap_seconds
FROM timed AS run JOIN timed AS blocker USING (job_name)
WHERE (blocker.start_date, blocker.run_id) < (run.start_date, run.run_id)
    AND blocker.end_date > run.start_date
GROUP BY run.run_id, job_name, run.start_date, run.end_date
