SELECT customerid, customer_name, region, sub_region, country, sys_rating, rating_bucket
FROM {{payer_ratings}}
JOIN customer_master ON customer_id = customerid
