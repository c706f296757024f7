WITH counts AS (
    SELECT customerid, count(*) AS payments, count(*) FILTER (inv_age > term_days) AS late_payments
    FROM {{derive_payment_facts}}
    GROUP BY customerid
)
SELECT
    customerid, coalesce(master.payments, 0) AS payments, master.sys_rating,
    coalesce(master.rating_bucket, 'Unrated') AS rating_bucket,
    coalesce(ledger.payments, 0) AS ledger_payments, ledger.sys_rating AS ledger_rating,
    coalesce(ledger.rating_bucket, 'Unrated') AS ledger_bucket
FROM {{payer_ratings}} AS master
FULL JOIN {{scored_counts}} AS ledger USING (customerid)
WHERE customerid IS NOT NULL
