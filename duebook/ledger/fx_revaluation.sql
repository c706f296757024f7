WITH positions AS (
    SELECT
        as_of_date, base_currency, transaction_currency, count(*) AS invoices,
        sum(total_due)::DECIMAL(28, 2) AS open_amount,
        sum(total_due_base)::DECIMAL(28, 2) AS booked_base
    FROM {{extracts}}
    WHERE transaction_currency <> base_currency AND total_due <> 0 AND total_due_base IS NOT NULL
    GROUP BY ALL
)
SELECT
    positions.*,
    open_amount::DOUBLE * if(transaction_currency = 'USD', 1, billed.usd_rate)
        / nullif(if(base_currency = 'USD', 1, base.usd_rate), 0) AS revalued_base,
    revalued_base - booked_base AS gain_base
FROM positions
ASOF LEFT JOIN fx_rates AS billed
    ON billed.currency = transaction_currency AND as_of_date >= billed.rate_date
ASOF LEFT JOIN fx_rates AS base ON base.currency = base_currency AND as_of_date >= base.rate_date
