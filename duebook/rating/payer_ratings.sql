-- Counts, score and bucket per payer.
WITH counts AS (
    SELECT customerid, count(*) AS payments, count(*) FILTER (inv_age > term_days) AS late_payments
    FROM payment_master
    GROUP BY customerid
)
SELECT * FROM {{scored_counts}}
