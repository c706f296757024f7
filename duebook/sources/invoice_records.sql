-- The invoice feed's records with typed fields.
SELECT
    file_path AS source_file,
    TRY_CAST(dates['as_of_date'] AS DATE) AS as_of_date,
    TRY_CAST(dates['eom_date'] AS DATE) AS eom_date,
    texts['created_at_entity_id'] AS created_at_entity_id,
    TRY_CAST(integers['customer_id'] AS BIGINT) AS customer_id,
    TRY_CAST(integers['record_number'] AS BIGINT) AS record_number,
    texts['invoice_number'] AS invoice_number,
    texts['reference_number'] AS reference_number,
    texts['document_name'] AS document_name,
    texts['description'] AS description,
    texts['state'] AS state,
    TRY_CAST(dates['invoice_date'] AS DATE) AS invoice_date,
    TRY_CAST(dates['gl_posting_date'] AS DATE) AS gl_posting_date,
    TRY_CAST(dates['due_date'] AS DATE) AS due_date,
    TRY_CAST(dates['date_fully_paid'] AS DATE) AS date_fully_paid,
    TRY_CAST(times['when_modified'] AS TIMESTAMP) AS when_modified,
    texts['base_currency'] AS base_currency,
    texts['transaction_currency'] AS transaction_currency,
    TRY_CAST(amounts['total_transaction_amount'] AS DECIMAL(18, 2)) AS total_transaction_amount,
    TRY_CAST(amounts['total_amount'] AS DECIMAL(18, 2)) AS total_amount,
    TRY_CAST(amounts['total_paid'] AS DECIMAL(18, 2)) AS total_paid,
    TRY_CAST(amounts['total_due'] AS DECIMAL(18, 2)) AS total_due,
    TRY_CAST(dates['revised_due_date'] AS DATE) AS revised_due_date,
    TRY_CAST(amounts['total_amount_base'] AS DECIMAL(18, 2)) AS total_amount_base,
    TRY_CAST(amounts['total_paid_base'] AS DECIMAL(18, 2)) AS total_paid_base,
    TRY_CAST(amounts['total_due_base'] AS DECIMAL(18, 2)) AS total_due_base
FROM {{feed_values}}
WHERE feed_type = 'AR_DATA' AND is_record
