-- Score and bucket for the rows of a table "counts" with payments and late_payments.
-- Whole-number arithmetic in millionths rounds half up exactly.
SELECT
    *,
    ((10000000 * (payments - late_payments) + payments) // (2 * nullif(payments, 0)) * 0.000001)
        ::DECIMAL(7, 6) AS sys_rating,
    CASE WHEN sys_rating <= 2.5 THEN 'Bad' WHEN sys_rating <= 4 THEN 'Average' ELSE 'Good' END
        AS rating_bucket
FROM counts
