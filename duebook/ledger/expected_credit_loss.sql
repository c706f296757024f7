WITH owed AS (
    SELECT
        created_at_entity_id,
        CASE
            WHEN state = 'Written Off' THEN 'lost'
            WHEN as_of_date - due_date > 90 THEN 'over_90'
            WHEN as_of_date - due_date > 60 THEN '61_90'
            WHEN as_of_date - due_date > 30 THEN '31_60'
            WHEN as_of_date - due_date > 0 THEN '1_30'
            ELSE 'not_due'
        END AS band,
        count(*) AS invoices, count(*) - count(due_usd) AS unconverted,
        coalesce(sum(due_usd), 0)::DECIMAL(28, 2) AS open_usd
    FROM {{owed_in_dollars}}
    GROUP BY ALL
),
priced AS (
    SELECT owed.*, if(owed.band = 'lost', 1, p_lost) AS p_lost
    FROM owed
    LEFT JOIN {{write_off_probabilities}} AS chances
        ON chances.created_at_entity_id IS NOT DISTINCT FROM owed.created_at_entity_id
        AND chances.band = owed.band
)
SELECT *, open_usd * p_lost AS provision_usd FROM priced
