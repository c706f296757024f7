-- Each invoice's last correction in every extract, with the date of the following extract.
SELECT * EXCLUDE (days), list_min([day FOR day IN days IF day > as_of_date]) AS next_extract
FROM (SELECT *, (SELECT list(DISTINCT as_of_date) FROM raw_invoices) AS days FROM raw_invoices)
QUALIFY row_number() OVER (PARTITION BY record_number, as_of_date ORDER BY when_modified DESC) = 1
