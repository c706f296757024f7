SELECT
    feed_type, file_path,
    first_value(file_path) OVER by_arrival AS original_path,
    (epoch_us(last_modified) - epoch_us(first_value(last_modified) OVER by_arrival)) // 1000000
        AS seconds_later,
    count(*) OVER (PARTITION BY feed_type, content) AS copies
FROM {{feed_files}}
WHERE content <> ''
WINDOW by_arrival AS (PARTITION BY feed_type, content ORDER BY last_modified, file_path)
QUALIFY file_path <> original_path
