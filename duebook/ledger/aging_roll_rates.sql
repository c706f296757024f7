WITH banded AS (
    SELECT *, as_of_date - coalesce(revised_due_date, due_date) AS late, CASE
        WHEN coalesce(total_due_base, 0) <= 0 THEN 'closed'
        WHEN late > 90 THEN 'over_90'
        WHEN late > 60 THEN '61_90'
        WHEN late > 30 THEN '31_60'
        WHEN late > 0 THEN '1_30'
        WHEN late <= 0 THEN 'not_due'
        ELSE 'undated'
    END AS band
    FROM {{extracts}}
),
moves AS (
    SELECT
        earlier.as_of_date, earlier.base_currency, earlier.band AS from_band,
        coalesce(later.band, 'missing') AS to_band, count(*) AS invoices,
        sum(earlier.total_due_base)::DECIMAL(28, 2) AS amount
    FROM banded AS earlier
    LEFT JOIN banded AS later
        ON later.record_number = earlier.record_number AND later.as_of_date = earlier.next_extract
    WHERE earlier.band <> 'closed' AND earlier.next_extract IS NOT NULL
    GROUP BY ALL
)
SELECT *, amount / sum(amount) OVER (PARTITION BY as_of_date, base_currency, from_band) AS roll_rate
FROM moves
