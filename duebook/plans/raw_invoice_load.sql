SELECT
    TRY_CAST(cells[1] AS DATE) AS as_of_date,
    TRY_CAST(cells[2] AS DATE) AS eom_date,
    cells[3] AS created_at_entity_id,
    TRY_CAST(cells[4] AS BIGINT) AS customer_id,
    TRY_CAST(cells[5] AS BIGINT) AS record_number,
    cells[6] AS invoice_number,
    cells[7] AS reference_number,
    cells[8] AS document_name,
    cells[9] AS description,
    cells[10] AS state,
    TRY_CAST(cells[11] AS DATE) AS invoice_date,
    TRY_CAST(cells[12] AS DATE) AS gl_posting_date,
    TRY_CAST(cells[13] AS DATE) AS due_date,
    TRY_CAST(cells[14] AS DATE) AS date_fully_paid,
    TRY_CAST(cells[15] AS TIMESTAMP) AS when_modified,
    cells[16] AS base_currency,
    cells[17] AS transaction_currency,
    TRY_CAST(cells[18] AS DECIMAL(18, 2)) AS total_transaction_amount,
    TRY_CAST(cells[19] AS DECIMAL(18, 2)) AS total_amount,
    TRY_CAST(cells[20] AS DECIMAL(18, 2)) AS total_paid,
    TRY_CAST(cells[21] AS DECIMAL(18, 2)) AS total_due,
    TRY_CAST(cells[22] AS DATE) AS revised_due_date,
    TRY_CAST(cells[23] AS DECIMAL(18, 2)) AS total_amount_base,
    TRY_CAST(cells[24] AS DECIMAL(18, 2)) AS total_paid_base,
    TRY_CAST(cells[25] AS DECIMAL(18, 2)) AS total_due_base
FROM invoice_batches
WHERE batch_id IN (SELECT batch_id FROM {{invoice_batch_validation}} WHERE accepted)
