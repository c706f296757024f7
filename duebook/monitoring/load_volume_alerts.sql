WITH loads AS (
    SELECT *, TRY_CAST(regexp_extract(description, 'load - (\d{1,15})rows', 1) AS BIGINT) AS rows_loaded
    FROM audit_requests
    WHERE dag_id <> ''
),
compared AS (
    SELECT request_id, dag_id, rows_loaded, CASE
        WHEN count(rows_loaded) OVER recent = 5 THEN quantile_disc(rows_loaded, 0.5) OVER recent
    END AS usual_rows
    FROM loads
    WINDOW recent AS (
        PARTITION BY dag_id, rows_loaded IS NULL ORDER BY requested_at, request_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE
    WHEN rows_loaded IS NULL THEN 'no_count'
    WHEN rows_loaded > 10 * usual_rows THEN 'high'
    WHEN 10 * rows_loaded < usual_rows THEN 'low'
END AS alert
FROM compared
WHERE alert IS NOT NULL
