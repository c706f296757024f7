WITH followed AS (
    SELECT *, cohort_month + to_months(months_after) AS later_month
    FROM (
        SELECT
            *, date_trunc('month', invoice_date)::DATE AS cohort_month,
            unnest(range(13))::INT AS months_after
        FROM {{latest_invoices}}
        WHERE invoice_date IS NOT NULL AND total_amount_base > 0
    )
)
SELECT
    base_currency, cohort_month, months_after,
    sum(total_amount_base)::DECIMAL(28, 2) AS billed,
    sum(if(date_trunc('month', date_fully_paid) <= later_month, total_amount_base, 0))
        ::DECIMAL(28, 2) AS collected,
    collected / billed AS collected_share
FROM followed
WHERE later_month <= (SELECT max(as_of_date) FROM raw_invoices)
GROUP BY base_currency, cohort_month, months_after
