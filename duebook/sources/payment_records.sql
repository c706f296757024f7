-- The payment feed's records with typed fields.
SELECT
    file_path AS source_file,
    TRY_CAST(integers['payment_id'] AS BIGINT) AS payment_id,
    TRY_CAST(integers['customerid'] AS BIGINT) AS customerid,
    texts['customername'] AS customername,
    TRY_CAST(integers['inv_age'] AS INT) AS inv_age,
    TRY_CAST(integers['term_days'] AS INT) AS term_days,
    TRY_CAST(amounts['transaction_amount_in_usd'] AS DECIMAL(18, 2)) AS transaction_amount_in_usd,
    TRY_CAST(amounts['age_weighted_amount'] AS DECIMAL(28, 2)) AS age_weighted_amount,
    TRY_CAST(amounts['term_weighted_amount'] AS DECIMAL(28, 2)) AS term_weighted_amount,
    TRY_CAST(integers['before_due'] AS INT) AS before_due,
    TRY_CAST(dates['payment_date'] AS DATE) AS payment_date,
    TRY_CAST(times['entered_at'] AS TIMESTAMP) AS entered_at,
    value -> 'applied' AS applied
FROM {{feed_values}}
WHERE feed_type = 'PAYMENT_DATA' AND is_record
