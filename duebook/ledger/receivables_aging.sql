SELECT
    as_of_date, customer_id, base_currency,
    count(*) AS open_invoices,
    sum(due)::DECIMAL(28, 2) AS total_open,
    sum(if(late <= 0, due, 0))::DECIMAL(28, 2) AS not_due,
    sum(if(late BETWEEN 1 AND 30, due, 0))::DECIMAL(28, 2) AS days_1_30,
    sum(if(late BETWEEN 31 AND 60, due, 0))::DECIMAL(28, 2) AS days_31_60,
    sum(if(late BETWEEN 61 AND 90, due, 0))::DECIMAL(28, 2) AS days_61_90,
    sum(if(late > 90, due, 0))::DECIMAL(28, 2) AS over_90,
    sum(if(late IS NULL, due, 0))::DECIMAL(28, 2) AS undated
FROM (
    SELECT *, total_due_base AS due, as_of_date - coalesce(revised_due_date, due_date) AS late
    FROM {{extracts}}
)
WHERE due <> 0
GROUP BY ALL
