-- The winning record of each customer in the feed.
SELECT customer_id, customer_name, region, sub_region, country, parent_id
FROM {{customer_records}}
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY when_modified DESC, customer_name DESC, region DESC, sub_region DESC, country DESC,
        parent_id DESC
) = 1
