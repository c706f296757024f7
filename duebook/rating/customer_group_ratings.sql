WITH RECURSIVE parents AS (
    SELECT customer_id, min(parent_id) FILTER (
        parent_id <> customer_id AND parent_id IN (SELECT customer_id FROM customer_master)
    ) AS parent_id
    FROM customer_master
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
-- A customer without a parent steps to itself, so that every walk ends in a cycle.
steps AS (SELECT customer_id, coalesce(parent_id, customer_id) AS reached FROM parents),
walks AS (
    SELECT * FROM steps
    UNION
    SELECT walks.customer_id, steps.reached FROM walks JOIN steps ON steps.customer_id = walks.reached
),
members AS (
    SELECT customer_id, min(reached) AS group_id
    FROM walks
    WHERE reached IN (SELECT reached FROM walks WHERE reached = customer_id)
    GROUP BY customer_id
),
counts AS (
    SELECT
        group_id, count(DISTINCT customer_id) AS group_size, count(customerid) AS payments,
        count(*) FILTER (inv_age > term_days) AS late_payments
    FROM members LEFT JOIN payment_master ON customerid = customer_id
    GROUP BY group_id
)
SELECT customer_id, group_id, group_size, payments AS group_payments, sys_rating AS group_rating
FROM members JOIN {{scored_counts}} USING (group_id)
