SELECT
    record_number, customer_id AS customerid, date_fully_paid AS payment_date,
    (date_fully_paid - invoice_date)::INT AS inv_age,
    (due_date - invoice_date)::INT AS term_days,
    TRY_CAST(
        round(total_transaction_amount::DECIMAL(24, 2) * if(transaction_currency = 'USD', 1, usd_rate), 2)
        AS DECIMAL(18, 2)
    ) AS transaction_amount_in_usd,
    TRY_CAST(transaction_amount_in_usd::DECIMAL(28, 2) * inv_age AS DECIMAL(28, 2))
        AS age_weighted_amount,
    TRY_CAST(transaction_amount_in_usd::DECIMAL(28, 2) * term_days AS DECIMAL(28, 2))
        AS term_weighted_amount,
    if(inv_age < term_days, 1, 0) AS before_due
FROM {{latest_invoices}}
ASOF LEFT JOIN fx_rates ON currency = transaction_currency AND date_fully_paid >= rate_date
WHERE date_fully_paid IS NOT NULL
