WITH records AS (
    SELECT feed_type, last_modified, last_modified::DATE - TRY_CAST(CASE feed_type
        WHEN 'AR_DATA' THEN dates['as_of_date']
        WHEN 'CUSTOMER_DATA' THEN times['when_modified']
        ELSE times['entered_at']
    END AS TIMESTAMP)::DATE AS days
    FROM {{feed_values}}
    WHERE is_record
)
SELECT
    feed_type, date_trunc('month', last_modified)::DATE AS month_start, count(*) AS record_count,
    count(*) - count(days) AS undated, count(*) FILTER (days > 7) AS over_7_days,
    count(*) FILTER (days > 30) AS over_30_days, count(*) FILTER (days > 90) AS over_90_days,
    max(days)::INT AS most_days_late
FROM records
GROUP BY ALL
