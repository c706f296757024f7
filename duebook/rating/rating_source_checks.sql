WITH cells (join_column, joined_on, value) AS (
    SELECT 'payment_master.customerid', 'id', customerid::VARCHAR FROM payment_master
    UNION ALL SELECT 'customer_master.customer_id', 'id', customer_id::VARCHAR FROM customer_master
    UNION ALL SELECT 'customer_master.customer_name', 'name', customer_name FROM customer_master
    UNION ALL SELECT 'agency_rating.customer_name', 'name', customer_name FROM agency_rating
),
counted AS (
    SELECT
        *,
        count(value) OVER (PARTITION BY join_column, value) AS holders,
        count(DISTINCT join_column) OVER (PARTITION BY joined_on, value) AS sides
    FROM cells
)
SELECT
    join_column,
    count(joined_on) AS total_rows,
    count(joined_on) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values,
    count(DISTINCT value) FILTER (holders > 1) AS repeated_values,
    coalesce(max(holders), 0) AS most_rows,
    count(value) FILTER (sides = 1) AS unmatched_rows
FROM (
    VALUES
        ('payment_master.customerid'), ('customer_master.customer_id'),
        ('customer_master.customer_name'), ('agency_rating.customer_name')
) AS checked (join_column)
LEFT JOIN counted USING (join_column)
GROUP BY join_column
