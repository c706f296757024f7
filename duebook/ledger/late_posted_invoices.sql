WITH first_rows AS (
    SELECT *, (
        SELECT min(as_of_date) FROM raw_invoices WHERE as_of_date >= listed.invoice_date
    ) AS missing_from
    FROM {{extracts}} AS listed
    QUALIFY row_number() OVER (PARTITION BY record_number ORDER BY as_of_date) = 1
)
SELECT
    record_number, created_at_entity_id, base_currency, total_amount_base, invoice_date,
    missing_from, as_of_date AS first_listed,
    (as_of_date - invoice_date)::INT AS days_unlisted
FROM first_rows
WHERE missing_from < as_of_date
