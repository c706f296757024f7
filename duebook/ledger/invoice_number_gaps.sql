WITH used AS (
    SELECT
        regexp_replace(invoice_number, '-\d+$', '') AS series,
        string_split(invoice_number, '-')[-1]::BIGINT AS serial,
        count(*) AS invoices
    FROM {{latest_invoices}}
    WHERE regexp_matches(invoice_number, '-\d{1,18}$')
    GROUP BY ALL
)
SELECT
    series, serial + 1 AS first_serial,
    lead(serial) OVER (PARTITION BY series ORDER BY serial) - 1 AS last_serial,
    'gap' AS finding, 0 AS invoices
FROM used
QUALIFY last_serial >= first_serial
UNION ALL
SELECT series, serial, serial, 'reused', invoices FROM used WHERE invoices > 1
