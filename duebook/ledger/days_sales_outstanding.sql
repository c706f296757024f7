WITH balances AS (
    SELECT
        as_of_date, created_at_entity_id, base_currency,
        coalesce(sum(total_due_base), 0)::DECIMAL(28, 2) AS receivables
    FROM {{extracts}}
    GROUP BY ALL
),
with_sales AS (
    SELECT balances.*, coalesce(sum(total_amount_base), 0)::DECIMAL(28, 2) AS billed
    FROM balances
    LEFT JOIN {{latest_invoices}} AS invoices
        ON invoices.created_at_entity_id IS NOT DISTINCT FROM balances.created_at_entity_id
        AND invoices.base_currency IS NOT DISTINCT FROM balances.base_currency
        AND invoice_date BETWEEN balances.as_of_date - 89 AND balances.as_of_date
    GROUP BY ALL
)
SELECT *, CASE WHEN billed > 0 THEN 90 * receivables / billed END AS dso FROM with_sales
