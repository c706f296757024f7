SELECT
    coalesce(rating_bucket, 'Unrated') AS rating_bucket,
    count(DISTINCT customer_id) AS customers,
    count(*) AS invoices,
    count(*) - count(due_usd) AS unconverted,
    coalesce(sum(due_usd), 0)::DECIMAL(28, 2) AS open_usd
FROM {{owed_in_dollars}}
LEFT JOIN {{payer_ratings}} ON customerid = customer_id
GROUP BY ALL
