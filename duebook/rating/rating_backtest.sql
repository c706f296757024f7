WITH quarters AS (
    SELECT
        customerid, date_trunc('quarter', payment_date)::DATE AS quarter_start,
        count(*) AS made, count(*) FILTER (inv_age > term_days) AS made_late
    FROM payment_master
    WHERE customerid IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT
        quarters.*, count(payment_id) AS payments,
        count(*) FILTER (inv_age > term_days) AS late_payments
    FROM quarters
    LEFT JOIN payment_master AS earlier
        ON earlier.customerid = quarters.customerid AND payment_date < quarter_start
    GROUP BY ALL
)
SELECT
    quarter_start, if(prior.payments = 0, 'Unrated', rating_bucket) AS prior_bucket,
    count(*) AS customers, sum(made)::BIGINT AS payments, sum(made_late)::BIGINT AS late_payments,
    sum(made_late) / sum(made) AS late_share,
    sum(made * prior.late_payments / nullif(prior.payments, 0)) / sum(made) AS expected_late_share
FROM {{scored_counts}} AS prior
GROUP BY ALL
