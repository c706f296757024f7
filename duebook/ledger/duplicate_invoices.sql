SELECT
    record_number, customer_id, total_amount,
    lag(record_number) OVER alike AS previous_record,
    (invoice_date - lag(invoice_date) OVER alike)::INT AS days_apart,
    coalesce(buyers_order = lag(buyers_order) OVER alike, false) AS same_reference
FROM (
    SELECT *, translate(
        trim(reference_number, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS buyers_order
    FROM {{latest_invoices}}
)
WHERE total_amount > 0 AND customer_id IS NOT NULL AND transaction_currency IS NOT NULL
    AND invoice_date IS NOT NULL
WINDOW alike AS (
    PARTITION BY customer_id, transaction_currency, total_amount ORDER BY invoice_date, record_number
)
QUALIFY days_apart <= 7
