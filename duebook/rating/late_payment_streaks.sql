WITH numbered AS (
    SELECT
        customerid, payment_date, coalesce(inv_age > term_days, false) AS late,
        row_number() OVER (PARTITION BY customerid ORDER BY payment_date, payment_id, late) AS place,
        count(*) OVER (PARTITION BY customerid) AS places
    FROM payment_master
    WHERE customerid IS NOT NULL AND payment_date IS NOT NULL
),
streaks AS (
    SELECT
        customerid, count(*) AS size, min(payment_date) AS first_day, max(payment_date) AS last_day,
        min(place) AS first_place, bool_or(place = places) AS is_current
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY customerid ORDER BY place) AS island
        FROM numbered WHERE late
    )
    GROUP BY customerid, island
)
SELECT
    customerid,
    count(size) AS streaks,
    coalesce(max(size), 0) AS longest_streak,
    first(first_day ORDER BY size DESC, first_place) AS longest_from,
    first(last_day ORDER BY size DESC, first_place) AS longest_to,
    coalesce(max(size) FILTER (is_current), 0) AS current_streak
FROM (SELECT DISTINCT customerid FROM numbered)
LEFT JOIN streaks USING (customerid)
GROUP BY customerid
