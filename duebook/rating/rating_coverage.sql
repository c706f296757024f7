WITH payers AS (
    SELECT
        customerid, count(*) AS payments,
        sum(transaction_amount_in_usd)::DECIMAL(28, 2) AS amount_usd
    FROM payment_master
    GROUP BY customerid
),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM customer_master WHERE customer_id = customerid) AS customer_rows,
        (
            SELECT count(*) FROM customer_master JOIN agency_rating USING (customer_name)
            WHERE customer_id = customerid
        ) AS mart_rows
    FROM payers
)
SELECT *, CASE
    WHEN customerid IS NULL THEN 'no_id'
    WHEN customer_rows = 0 THEN 'no_customer'
    WHEN mart_rows = 0 THEN 'unrated'
    WHEN mart_rows = 1 THEN 'single'
    ELSE 'multiplied'
END AS outcome
FROM counted
