WITH debtors AS (
    SELECT
        customer_id AS customerid, count(*) AS overdue_invoices, max(days)::INT AS most_days_overdue,
        coalesce(sum(due_usd), 0)::DECIMAL(28, 2) AS overdue_usd,
        coalesce(sum(due_usd * days), 0)::DECIMAL(28, 2) AS dollar_days
    FROM (SELECT *, as_of_date - coalesce(revised_due_date, due_date) AS days FROM {{owed_in_dollars}})
    WHERE days > 0 AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_number() OVER ranking AS rank_no, debtors.*, coalesce(rating_bucket, 'Unrated') AS rating_bucket,
    sum(overdue_usd) OVER ranking / nullif(sum(overdue_usd) OVER (), 0) AS cumulative_share
FROM debtors
LEFT JOIN {{payer_ratings}} USING (customerid)
WINDOW ranking AS (ORDER BY dollar_days DESC, customerid)
