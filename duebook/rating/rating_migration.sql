WITH counts AS (
    SELECT
        customerid, date_trunc('quarter', payment_date)::DATE AS quarter_start,
        count(*) AS payments, count(*) FILTER (inv_age > term_days) AS late_payments
    FROM payment_master
    WHERE customerid IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY ALL
),
rated AS {{scored_counts}},
moves AS (
    SELECT
        earlier.quarter_start, earlier.rating_bucket AS from_bucket,
        coalesce(later.rating_bucket, 'Inactive') AS to_bucket, count(*) AS customers
    FROM rated AS earlier
    LEFT JOIN rated AS later
        ON later.customerid = earlier.customerid
        AND later.quarter_start = earlier.quarter_start + INTERVAL 3 MONTH
    WHERE earlier.quarter_start < (SELECT max(quarter_start) FROM rated)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY quarter_start, from_bucket) AS share
FROM moves
