SELECT
    record_number, as_of_date, customer_id, base_currency, total_due_base,
    next_extract AS missing_from,
    (
        SELECT min(later.as_of_date) FROM raw_invoices AS later
        WHERE later.record_number = listed.record_number AND later.as_of_date > listed.as_of_date
    ) AS seen_again
FROM {{extracts}} AS listed
WHERE total_due_base <> 0 AND next_extract IS NOT NULL AND NOT EXISTS (
    FROM raw_invoices AS later
    WHERE later.record_number = listed.record_number AND later.as_of_date = listed.next_extract
)
