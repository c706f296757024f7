WITH lines AS (
    SELECT
        feed_type, file_path,
        count(*) FILTER (valid) AS valid_lines,
        count(*) FILTER (NOT valid) AS malformed_lines,
        min(line_no) FILTER (NOT valid) AS first_malformed_line
    FROM {{feed_files}} LEFT JOIN {{feed_lines}} USING (feed_type, file_path)
    GROUP BY ALL
),
records AS (
    SELECT
        feed_type, file_path, count(*) AS found,
        count(TRY_CAST(integers[id_field] AS BIGINT)) AS identified
    FROM {{feed_values}}
    WHERE is_record
    GROUP BY ALL
)
SELECT
    lines.*, coalesce(found, 0) AS record_count, coalesce(found - identified, 0) AS records_without_id
FROM lines LEFT JOIN records USING (feed_type, file_path)
