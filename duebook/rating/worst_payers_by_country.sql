WITH late AS (
    SELECT
        customerid, count(*) AS late_payments,
        coalesce(sum(transaction_amount_in_usd), 0)::DECIMAL(28, 2) AS late_amount_usd
    FROM payment_master
    WHERE inv_age > term_days
    GROUP BY customerid
)
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY late_amount_usd DESC, customerid))::INT AS rank_no,
    late.*
FROM late
JOIN (SELECT DISTINCT customer_id, country FROM customer_master) ON customer_id = customerid
WHERE country IS NOT NULL
QUALIFY rank_no <= 10
