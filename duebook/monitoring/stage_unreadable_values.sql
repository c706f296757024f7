WITH expected (feed_type, field_name, field_type) AS (
    SELECT 'AR_DATA', column_name, column_type FROM (DESCRIBE raw_invoices)
    UNION ALL SELECT 'PAYMENT_DATA', column_name, column_type FROM (DESCRIBE payment_master)
    UNION ALL SELECT 'CUSTOMER_DATA', column_name, column_type FROM (DESCRIBE customer_master)
    UNION ALL SELECT 'CUSTOMER_DATA', 'when_modified', 'TIMESTAMP'
)
SELECT
    feed_type, file_path, field_name, count(*) AS unreadable_values, min(line_no) AS first_line
FROM {{feed_values}}
JOIN expected USING (feed_type)
WHERE is_record AND json_type(value -> field_name) <> 'NULL' AND CASE field_type
    WHEN 'VARCHAR' THEN texts[field_name] IS NULL
    WHEN 'INTEGER' THEN TRY_CAST(integers[field_name] AS INT) IS NULL
    WHEN 'BIGINT' THEN TRY_CAST(integers[field_name] AS BIGINT) IS NULL
    WHEN 'DECIMAL(18,2)' THEN TRY_CAST(amounts[field_name] AS DECIMAL(18, 2)) IS NULL
    WHEN 'DECIMAL(28,2)' THEN TRY_CAST(amounts[field_name] AS DECIMAL(28, 2)) IS NULL
    WHEN 'DATE' THEN TRY_CAST(dates[field_name] AS DATE) IS NULL
    ELSE TRY_CAST(times[field_name] AS TIMESTAMP) IS NULL
END
GROUP BY ALL
