WITH fields AS (
    SELECT DISTINCT
        record_number, as_of_date, when_modified,
        unnest([
            'state', 'due_date', 'revised_due_date', 'date_fully_paid', 'total_amount', 'total_paid',
            'total_due'
        ]) AS field_name,
        unnest([
            state, due_date::VARCHAR, revised_due_date::VARCHAR, date_fully_paid::VARCHAR,
            total_amount::VARCHAR, total_paid::VARCHAR, total_due::VARCHAR
        ]) AS new_value
    FROM raw_invoices
)
SELECT
    record_number, as_of_date, when_modified, field_name, lag(new_value) OVER versions AS old_value,
    new_value
FROM fields
WINDOW versions AS (PARTITION BY record_number, field_name ORDER BY as_of_date, when_modified)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
