WITH durations AS (
    SELECT
        created_at_entity_id, date_fully_paid,
        (coalesce(date_fully_paid, as_of_date) - invoice_date)::INT AS age_days
    FROM {{latest_invoices}}
    WHERE total_amount > 0 AND age_days >= 0
),
ages AS (
    SELECT created_at_entity_id, age_days, at_risk, count(date_fully_paid) AS paid
    FROM (
        SELECT *, count(*) OVER (PARTITION BY created_at_entity_id ORDER BY age_days DESC) AS at_risk
        FROM durations
    )
    GROUP BY ALL
)
SELECT
    *,
    product(1 - paid / at_risk) OVER (PARTITION BY created_at_entity_id ORDER BY age_days)
        AS unpaid_share
FROM ages
WHERE paid > 0
