-- Each invoice's latest row.
SELECT * FROM raw_invoices
QUALIFY row_number() OVER (PARTITION BY record_number ORDER BY as_of_date DESC, when_modified DESC) = 1
