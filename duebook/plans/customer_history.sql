WITH states AS (
    SELECT *, to_json([customer_name, region, sub_region, country])::VARCHAR AS tracked
    FROM {{customer_records}}
    WHERE customer_id IS NOT NULL AND when_modified IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, when_modified
        ORDER BY customer_name DESC, region DESC, sub_region DESC, country DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY when_modified)
)
SELECT
    customer_id, (row_number() OVER in_order)::INT AS version_no, customer_name, region, sub_region,
    country, when_modified AS valid_from, lead(when_modified) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY when_modified)
