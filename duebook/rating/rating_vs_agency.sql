SELECT
    global_rating,
    count(*) AS customers,
    count(*) FILTER (rating_bucket = 'Bad') AS bad,
    count(*) FILTER (rating_bucket = 'Average') AS average,
    count(*) FILTER (rating_bucket = 'Good') AS good,
    avg(sys_rating) AS mean_rating
FROM (SELECT DISTINCT customerid, global_rating, sys_rating, rating_bucket FROM {{customer_ratings}})
GROUP BY global_rating
