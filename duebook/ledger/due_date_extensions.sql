SELECT
    customer_id, invoices,
    count(*) AS extended_invoices,
    avg(revised_due_date - due_date) AS mean_extension_days,
    count(*) FILTER (date_fully_paid BETWEEN due_date + 1 AND revised_due_date) AS paid_in_extension,
    count(*) FILTER (date_fully_paid > revised_due_date) AS paid_after_extension,
    count(*) FILTER (date_fully_paid IS NULL) AS not_paid
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS invoices FROM {{latest_invoices}})
WHERE revised_due_date > due_date
GROUP BY ALL
