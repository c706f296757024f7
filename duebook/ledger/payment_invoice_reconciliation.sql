WITH reported AS (
    SELECT record_number, coalesce(total_paid, 0) AS paid
    FROM {{invoice_records}}
    WHERE record_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_number ORDER BY as_of_date DESC, when_modified DESC, total_paid DESC
    ) = 1
),
entries AS (
    SELECT DISTINCT
        payment_id,
        TRY_CAST(regexp_extract(entry ->> 'record_number', '^-?\d+$') AS BIGINT) AS record_number,
        TRY_CAST(regexp_extract(entry ->> 'amount', '^-?\d+(\.\d\d?)?$') AS DECIMAL(18, 2)) AS amount
    FROM (SELECT payment_id, unnest(json_extract(applied, '$[*]')) AS entry FROM {{payment_records}})
),
applied AS (
    SELECT record_number, sum(amount) AS total, count(*) AS times
    FROM entries
    WHERE payment_id IS NOT NULL AND record_number IS NOT NULL AND amount IS NOT NULL
    GROUP BY record_number
)
SELECT
    record_number,
    coalesce(paid, 0)::DECIMAL(18, 2) AS reported_paid,
    coalesce(total, 0)::DECIMAL(28, 2) AS applied_amount,
    coalesce(times, 0) AS applications,
    (reported_paid - applied_amount)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN paid IS NULL THEN 'unknown_invoice' WHEN difference = 0 THEN 'matched' ELSE 'mismatch'
    END AS outcome
FROM reported FULL JOIN applied USING (record_number)
