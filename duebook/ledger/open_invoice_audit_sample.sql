WITH lined_up AS (
    SELECT
        *,
        (total_due_base::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        sum(cents) OVER (PARTITION BY base_currency ORDER BY record_number) AS last_cent,
        sum(cents) OVER (PARTITION BY base_currency) AS all_cents
    FROM {{extracts}}
    WHERE next_extract IS NULL AND total_due_base > 0
)
SELECT record_number, base_currency, customer_id, total_due_base, count(*)::INT AS hits
FROM (SELECT *, unnest(range(1, 101)) AS draw FROM lined_up)
WHERE (draw * all_cents + 99) // 100 BETWEEN last_cent - cents + 1 AND last_cent
GROUP BY ALL
