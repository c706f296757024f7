WITH graded AS (
    SELECT *, (
        SELECT rating
        FROM customer_master JOIN agency_rating USING (customer_name)
        WHERE customer_id = customerid AND rating IS NOT NULL AND rated_on <= payment_date
        ORDER BY rated_on DESC, rating DESC
        LIMIT 1
    ) AS grade
    FROM payment_master
    WHERE payment_date IS NOT NULL
)
SELECT
    date_trunc('quarter', payment_date)::DATE AS quarter_start, grade, count(*) AS payments,
    count(*) FILTER (inv_age > term_days) AS late_payments,
    avg(inv_age::BIGINT - term_days) AS mean_delay
FROM graded
GROUP BY ALL
