WITH counts AS (
    SELECT
        customerid, count(*) AS payments, count(*) FILTER (inv_age > term_days) AS late_payments,
        sum(transaction_amount_in_usd) AS dollars, avg(inv_age::BIGINT - term_days) AS mean_delay
    FROM payment_master
    GROUP BY customerid
)
SELECT
    customerid, late_payments AS total_delayed_pays, payments AS total_invoice_pays,
    dollars::DECIMAL(28, 2) AS total_transaction_amnt_weightage, sys_rating AS rating,
    mean_delay AS avg_delayed_time, mean_delay * 5 / 270 AS rating1
FROM {{scored_counts}}
