SELECT
    feed_type, file_path, last_modified, run_id,
    (epoch_us(start_date) - epoch_us(last_modified)) // 1000000 AS wait_seconds
FROM (SELECT feed_type, file_path, last_modified FROM {{feed_files}})
LEFT JOIN job_runs
    ON job_name = feed_type || '_TO_SNOWFLAKE' AND state = 'success' AND start_date >= last_modified
QUALIFY row_number() OVER (PARTITION BY feed_type, file_path ORDER BY start_date, run_id) = 1
