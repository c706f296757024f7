WITH used AS (SELECT * FROM payment_master WHERE customerid IS NOT NULL AND payment_date IS NOT NULL),
counts AS (
    SELECT
        customerid, (date_trunc('month', payment_date) + to_months(later::INT))::DATE AS month_start,
        count(*) AS payments, count(*) FILTER (inv_age > term_days) AS late_payments
    FROM (SELECT *, unnest(range(12)) AS later FROM used)
    GROUP BY ALL
)
SELECT * FROM {{scored_counts}} WHERE month_start <= (SELECT max(payment_date) FROM used)
