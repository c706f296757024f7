WITH RECURSIVE spellings AS (
    SELECT DISTINCT customer_id, regexp_replace(lower(customer_name), '[ \x{a0}.,]', '', 'g') AS plain
    FROM (
        SELECT customer_id, customer_name FROM customer_master
        UNION SELECT customerid, customername FROM payment_master
    )
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS linked
    FROM spellings AS one JOIN spellings AS other USING (plain)
    WHERE plain <> ''
),
walks AS (
    SELECT customer_id, customer_id AS reached FROM spellings
    UNION
    SELECT walks.customer_id, linked FROM walks JOIN links ON links.customer_id = reached
)
SELECT
    customer_id, min(reached) AS cluster_id, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM walks
GROUP BY customer_id
