WITH used AS (
    SELECT payment_id, customerid, transaction_amount_in_usd
    FROM payment_master
    WHERE transaction_amount_in_usd > 0
),
quartiles AS (
    SELECT
        customerid,
        list_sort(list(transaction_amount_in_usd))[(count(*) + 3) // 4] AS lower_quartile,
        list_sort(list(transaction_amount_in_usd))[(3 * count(*) + 3) // 4] AS upper_quartile,
        3 * (upper_quartile - lower_quartile)::DECIMAL(28, 2) AS reach
    FROM used
    GROUP BY customerid
    HAVING count(*) >= 8
)
SELECT
    used.*, lower_quartile, upper_quartile,
    if(transaction_amount_in_usd > upper_quartile, 'high', 'low') AS side
FROM used JOIN quartiles USING (customerid)
WHERE transaction_amount_in_usd NOT BETWEEN lower_quartile - reach AND upper_quartile + reach
