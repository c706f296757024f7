-- The invoices owed in the newest extract, with their value in dollars.
SELECT
    invoices.*,
    round(total_due_base::DECIMAL(24, 2) * if(base_currency = 'USD', 1, usd_rate), 2) AS due_usd
FROM {{extracts}} AS invoices
ASOF LEFT JOIN fx_rates ON currency = base_currency AND as_of_date >= rate_date
WHERE next_extract IS NULL AND total_due_base > 0
