WITH delays AS (
    SELECT customerid, payment_date, inv_age::BIGINT - term_days AS delay
    FROM payment_master
    WHERE customerid IS NOT NULL AND payment_date IS NOT NULL AND delay IS NOT NULL
),
compared AS (
    SELECT
        early.customerid, count(late.delay) AS pairs,
        count(*) FILTER (late.delay > early.delay) AS slower,
        count(*) FILTER (late.delay < early.delay) AS faster
    FROM delays AS early
    LEFT JOIN delays AS late
        ON late.customerid = early.customerid AND late.payment_date > early.payment_date
    GROUP BY ALL
)
SELECT
    customerid, n AS payments, pairs, slower, faster, (slower - faster) / nullif(pairs, 0) AS trend,
    CASE
        WHEN abs(slower - faster) <= 1.96 * sqrt(n * (n - 1) * (2 * n + 5) / 18) THEN 'none'
        WHEN slower > faster THEN 'worsening'
        ELSE 'improving'
    END AS direction
FROM compared
JOIN (SELECT customerid, count(*) AS n FROM delays GROUP BY ALL) USING (customerid)
