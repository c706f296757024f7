WITH changes AS (
    SELECT
        first_value(customer_id) OVER backwards AS customer_id,
        first_value(base_currency) OVER backwards AS base_currency,
        as_of_date,
        coalesce(total_amount_base, 0) - coalesce(lag(total_amount_base) OVER forwards, 0) AS billed,
        coalesce(total_paid_base, 0) - coalesce(lag(total_paid_base) OVER forwards, 0) AS collected,
        coalesce(total_due_base, 0) - coalesce(lag(total_due_base) OVER forwards, 0) AS due
    FROM {{extracts}}
    WINDOW
        forwards AS (PARTITION BY record_number ORDER BY as_of_date),
        backwards AS (PARTITION BY record_number ORDER BY as_of_date DESC)
),
months AS (
    SELECT
        customer_id, base_currency, as_of_date, sum(billed) AS billed, sum(collected) AS collected,
        sum(sum(due)) OVER (PARTITION BY customer_id, base_currency ORDER BY as_of_date) AS closing
    FROM changes
    GROUP BY customer_id, base_currency, as_of_date
)
SELECT
    customer_id, base_currency, as_of_date,
    (lag(closing, 1, 0) OVER (PARTITION BY customer_id, base_currency ORDER BY as_of_date))
        ::DECIMAL(28, 2) AS opening_balance,
    billed::DECIMAL(28, 2) AS billed,
    collected::DECIMAL(28, 2) AS collected,
    (closing - opening_balance - billed + collected)::DECIMAL(28, 2) AS adjusted,
    closing::DECIMAL(28, 2) AS closing_balance
FROM months
