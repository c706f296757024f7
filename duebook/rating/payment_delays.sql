SELECT
    payment_id,
    coalesce(inv_age > term_days, false)::INT AS delayed_pay,
    inv_age::BIGINT - term_days AS delayed_time,
    inv_age, term_days, customerid, customername, age_weighted_amount, term_weighted_amount,
    transaction_amount_in_usd, before_due
FROM payment_master
