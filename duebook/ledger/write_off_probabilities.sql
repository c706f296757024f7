WITH RECURSIVE banded AS (
    SELECT record_number, as_of_date, created_at_entity_id AS entity, CASE
        WHEN state = 'Written Off' THEN 'lost'
        WHEN coalesce(total_due_base, 0) <= 0 THEN 'closed'
        WHEN as_of_date - due_date > 90 THEN 'over_90'
        WHEN as_of_date - due_date > 60 THEN '61_90'
        WHEN as_of_date - due_date > 30 THEN '31_60'
        WHEN as_of_date - due_date > 0 THEN '1_30'
        ELSE 'not_due'
    END AS band
    FROM {{extracts}}
),
shares AS (
    SELECT
        entity, band, target, sum(count(*)) OVER (PARTITION BY entity, band) AS moves,
        count(*) / moves AS share
    FROM (SELECT *, lead(band) OVER (PARTITION BY record_number ORDER BY as_of_date) AS target FROM banded)
    WHERE band NOT IN ('lost', 'closed') AND target IS NOT NULL
    GROUP BY entity, band, target
),
walks (entity, band, moves, step, reached, chance) AS (
    SELECT DISTINCT entity, band, moves, 0, band, 1::DOUBLE FROM shares
    UNION ALL
    SELECT
        walks.entity, walks.band, walks.moves, step + 1, coalesce(target, reached),
        sum(chance * coalesce(share, 1))
    FROM walks
    LEFT JOIN shares ON shares.entity IS NOT DISTINCT FROM walks.entity AND shares.band = reached
    WHERE step < 24
    GROUP BY ALL
)
SELECT
    entity AS created_at_entity_id, band, moves::BIGINT AS moves,
    sum(if(reached = 'lost', chance, 0)) AS p_lost, sum(if(reached = 'closed', chance, 0)) AS p_closed
FROM walks
WHERE step = 24
GROUP BY ALL
