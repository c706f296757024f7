WITH rated AS {{customer_buckets}},
members (geo_level, region, sub_region, country, customerid, sys_rating, rating_bucket) AS (
    SELECT 'country', region, sub_region, country, customerid, sys_rating, rating_bucket FROM rated
    UNION SELECT 'sub_region', region, sub_region, NULL, customerid, sys_rating, rating_bucket FROM rated
    UNION SELECT 'region', region, NULL, NULL, customerid, sys_rating, rating_bucket FROM rated
    UNION SELECT 'all', NULL, NULL, NULL, customerid, sys_rating, rating_bucket FROM rated
)
SELECT
    geo_level, region, sub_region, country,
    count(*) AS customers,
    count(*) FILTER (rating_bucket = 'Bad') AS bad,
    count(*) FILTER (rating_bucket = 'Average') AS average,
    count(*) FILTER (rating_bucket = 'Good') AS good,
    avg(sys_rating) AS mean_rating
FROM members
GROUP BY ALL
