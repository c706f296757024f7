WITH typed_columns (place, name, kind) AS (
    VALUES
        (1, 'as_of_date', 'date'),
        (2, 'eom_date', 'date'),
        (4, 'customer_id', 'integer'),
        (5, 'record_number', 'integer'),
        (11, 'invoice_date', 'date'),
        (12, 'gl_posting_date', 'date'),
        (13, 'due_date', 'date'),
        (14, 'date_fully_paid', 'date'),
        (15, 'when_modified', 'time'),
        (18, 'total_transaction_amount', 'amount'),
        (19, 'total_amount', 'amount'),
        (20, 'total_paid', 'amount'),
        (21, 'total_due', 'amount'),
        (22, 'revised_due_date', 'date'),
        (23, 'total_amount_base', 'amount'),
        (24, 'total_paid_base', 'amount'),
        (25, 'total_due_base', 'amount')
),
judged AS (
    SELECT batch_id, row_no, CASE WHEN len(cells) IS DISTINCT FROM 25 THEN 'cell_count' ELSE (
        SELECT arg_min(name, place)
        FROM (SELECT *, cells[place] AS cell FROM typed_columns)
        WHERE cell IS NOT NULL AND NOT CASE kind
            WHEN 'integer' THEN regexp_full_match(cell, '-?\d+')
                AND TRY_CAST(cell AS BIGINT) IS NOT NULL
            WHEN 'amount' THEN regexp_full_match(cell, '-?\d+(\.\d\d?)?')
                AND TRY_CAST(cell AS DECIMAL(18, 2)) IS NOT NULL
            WHEN 'date' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                AND TRY_CAST(cell AS DATE) IS NOT NULL
            WHEN 'time' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL
        END
    ) END AS fault
    FROM invoice_batches
)
SELECT
    batch_id,
    count(*) AS row_count,
    count(fault) AS bad_rows,
    min(row_no) FILTER (fault IS NOT NULL) AS first_bad_row,
    arg_min(fault, row_no) FILTER (fault IS NOT NULL) AS first_error,
    count(fault) = 0 AS accepted
FROM judged
GROUP BY batch_id
