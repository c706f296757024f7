SELECT
    customerid,
    sum(dollars)::DECIMAL(28, 2) AS amount_usd,
    sum(age_weighted_amount) / amount_usd AS weighted_age,
    sum(term_weighted_amount) / amount_usd AS weighted_term,
    (sum(age_weighted_amount) - sum(term_weighted_amount)) / amount_usd AS weighted_delay,
    5 * sum(if(inv_age > term_days, 0, dollars)) / amount_usd AS weighted_rating,
    sum(if(before_due = 1, dollars, 0)) / amount_usd AS early_share
FROM (SELECT *, transaction_amount_in_usd AS dollars FROM payment_master)
WHERE dollars > 0 AND age_weighted_amount IS NOT NULL AND term_weighted_amount IS NOT NULL
GROUP BY customerid
