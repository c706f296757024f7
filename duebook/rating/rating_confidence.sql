WITH intervals AS (
    SELECT
        *, 1 - late_payments / payments AS share, 1.96::DOUBLE ** 2 / payments AS pull,
        (share + pull / 2) / (1 + pull) AS centre,
        sqrt(pull * share * (1 - share) + pull ** 2 / 4) / (1 + pull) AS margin
    FROM {{payer_ratings}}
    WHERE customerid IS NOT NULL
)
SELECT
    customerid, payments, late_payments, sys_rating, rating_bucket,
    5 * (centre - margin) AS lowest_rating, 5 * (centre + margin) AS highest_rating,
    (lowest_rating > 2.5) = (highest_rating > 2.5) AND (lowest_rating > 4) = (highest_rating > 4)
        AS bucket_is_sure
FROM intervals
