WITH winners AS (
    SELECT * FROM payment_master
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY entered_at DESC, customerid DESC, inv_age DESC, term_days DESC
    ) = 1
),
counts AS (
    SELECT customerid, count(*) AS payments, count(*) FILTER (inv_age > term_days) AS late_payments
    FROM winners
    GROUP BY customerid
),
compared AS (
    SELECT
        customerid, coalesce(delivered.payments, 0) AS payments, delivered.sys_rating,
        coalesce(delivered.rating_bucket, 'Unrated') AS rating_bucket,
        coalesce(corrected.payments, 0) AS corrected_payments,
        corrected.sys_rating AS corrected_rating,
        coalesce(corrected.rating_bucket, 'Unrated') AS corrected_bucket
    FROM {{payer_ratings}} AS delivered
    FULL JOIN {{scored_counts}} AS corrected USING (customerid)
)
SELECT * FROM compared WHERE customerid IS NOT NULL AND sys_rating IS DISTINCT FROM corrected_rating
