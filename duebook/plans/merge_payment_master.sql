SELECT *
FROM (
    SELECT *, 'master' AS origin FROM payment_master
    UNION ALL
    SELECT * EXCLUDE (source_file, applied), 'feed' FROM {{payment_records}}
)
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY entered_at DESC, origin = 'master' DESC, customerid DESC, customername DESC,
        inv_age DESC, term_days DESC, transaction_amount_in_usd DESC, age_weighted_amount DESC,
        term_weighted_amount DESC, before_due DESC, payment_date DESC
) = 1
