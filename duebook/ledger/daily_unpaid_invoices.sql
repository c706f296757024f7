WITH days AS (
    SELECT
        base_currency, total_amount_base AS amount, invoice_date, due_date, date_fully_paid,
        unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM {{latest_invoices}}
    WHERE invoice_date IS NOT NULL AND total_amount_base > 0
        AND coalesce(state, '') NOT IN ('Reversed', 'Written Off')
),
judged AS (
    SELECT
        *,
        day >= invoice_date AND coalesce(day < date_fully_paid, true) AS unpaid,
        unpaid AND day > due_date AS overdue
    FROM days
)
SELECT
    base_currency, day AS calendar_date,
    count(*) FILTER (unpaid) AS unpaid_invoices,
    sum(if(unpaid, amount, 0))::DECIMAL(28, 2) AS unpaid_amount,
    count(*) FILTER (overdue) AS overdue_invoices,
    sum(if(overdue, amount, 0))::DECIMAL(28, 2) AS overdue_amount
FROM judged
GROUP BY ALL
