SELECT
    *,
    row_number() OVER ranking AS rank_no,
    amount_usd / sum(amount_usd) OVER () AS share,
    sum(amount_usd) OVER ranking / sum(amount_usd) OVER () AS cumulative_share
FROM (
    SELECT customerid, sum(transaction_amount_in_usd)::DECIMAL(28, 2) AS amount_usd
    FROM payment_master
    GROUP BY customerid
)
WHERE customerid IS NOT NULL AND amount_usd > 0
WINDOW ranking AS (ORDER BY amount_usd DESC, customerid)
