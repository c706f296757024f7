WITH items AS (
    SELECT
        customer_id, base_currency, record_number, total_due_base < 0 AS is_credit,
        sum(abs(total_due_base)) OVER (
            PARTITION BY customer_id, base_currency, total_due_base < 0
            ORDER BY due_date NULLS FIRST, record_number
        ) AS reaches,
        reaches - abs(total_due_base) AS starts
    FROM {{extracts}}
    WHERE next_extract IS NULL AND total_due_base <> 0
)
SELECT
    customer_id, base_currency,
    credit.record_number AS credit_record, debt.record_number AS invoice_record,
    (least(credit.reaches, debt.reaches) - greatest(credit.starts, debt.starts))::DECIMAL(18, 2) AS amount
FROM items AS credit
JOIN items AS debt USING (customer_id, base_currency)
WHERE credit.is_credit AND NOT debt.is_credit
    AND credit.starts < debt.reaches AND debt.starts < credit.reaches
