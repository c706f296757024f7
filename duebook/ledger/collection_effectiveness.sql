WITH standing AS (
    SELECT listed.* EXCLUDE (as_of_date), listed.as_of_date AS listed_on, calendar.as_of_date
    FROM (SELECT DISTINCT as_of_date FROM raw_invoices) AS calendar
    JOIN {{extracts}} AS listed ON listed.as_of_date <= calendar.as_of_date
    QUALIFY listed_on = max(listed.as_of_date) OVER (PARTITION BY record_number, calendar.as_of_date)
),
month_ends AS (
    SELECT
        created_at_entity_id, base_currency, as_of_date,
        coalesce(sum(total_amount_base) FILTER (as_of_date = first_listed), 0) AS billed,
        coalesce(sum(total_due_base), 0) AS closing,
        coalesce(sum(total_due_base) FILTER (coalesce(revised_due_date, due_date) >= as_of_date), 0)
            AS not_due
    FROM standing
    JOIN (SELECT record_number, min(as_of_date) AS first_listed FROM raw_invoices GROUP BY ALL)
        USING (record_number)
    GROUP BY ALL
    HAVING max(listed_on) = as_of_date
),
with_claims AS (
    SELECT *, billed + lag(closing, 1, 0) OVER (
        PARTITION BY created_at_entity_id, base_currency ORDER BY as_of_date
    ) AS claims
    FROM month_ends
)
SELECT
    created_at_entity_id, base_currency, as_of_date,
    (claims - not_due)::DECIMAL(28, 2) AS collectable, (claims - closing)::DECIMAL(28, 2) AS cleared,
    CASE WHEN collectable > 0 THEN cleared / collectable END AS effectiveness
FROM with_claims
