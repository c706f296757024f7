SELECT buckets.* EXCLUDE (rating_bucket), rating AS global_rating, rating_bucket
FROM {{customer_buckets}} AS buckets
JOIN agency_rating USING (customer_name)
