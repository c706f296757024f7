SELECT DISTINCT record_number, as_of_date, when_modified, rule_name
FROM (
    UNPIVOT (
        SELECT
            record_number, as_of_date, when_modified,
            customer_id IS NULL AS missing_customer,
            customer_id IS NOT NULL AND NOT EXISTS (
                FROM customer_master WHERE customer_master.customer_id = raw_invoices.customer_id
            ) AS unknown_customer,
            invoice_date IS NULL OR due_date IS NULL AS missing_date,
            total_amount IS NULL OR total_due IS NULL AS missing_amount,
            due_date < invoice_date AS due_before_invoice,
            date_fully_paid < invoice_date AS paid_before_invoice,
            state = 'Paid' AND date_fully_paid IS NULL AS paid_without_date,
            total_amount >= 0 AND total_paid > total_amount AS overpaid,
            state IN ('Posted', 'Partially Paid', 'Paid')
                AND total_due <> total_amount::DECIMAL(28, 2) - coalesce(total_paid, 0)
                AS balance_mismatch
        FROM raw_invoices
    ) ON COLUMNS(* EXCLUDE (record_number, as_of_date, when_modified)) INTO NAME rule_name VALUE broken
)
WHERE broken
