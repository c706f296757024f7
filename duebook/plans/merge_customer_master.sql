WITH delivered AS {{delivered_customers}}
SELECT *, 'kept' AS action FROM customer_master ANTI JOIN delivered USING (customer_id)
UNION ALL
SELECT *, 'replaced' FROM delivered SEMI JOIN customer_master USING (customer_id)
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN customer_master USING (customer_id)
