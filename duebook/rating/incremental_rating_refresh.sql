WITH counts AS (
    SELECT customerid, count(*) AS payments, count(*) FILTER (inv_age > term_days) AS late_payments
    FROM payment_master
    WHERE entered_at < '2024-10-01'
    GROUP BY customerid
)
SELECT
    customerid, rebuilt.payments AS total_invoice_pays, rebuilt.late_payments AS total_delayed_pays,
    earlier.sys_rating AS previous_rating, rebuilt.sys_rating,
    CASE
        WHEN earlier.payments IS NULL THEN 'inserted'
        WHEN earlier.payments = rebuilt.payments THEN 'kept'
        ELSE 'updated'
    END AS action
FROM {{payer_ratings}} AS rebuilt
LEFT JOIN {{scored_counts}} AS earlier USING (customerid)
WHERE customerid IS NOT NULL
