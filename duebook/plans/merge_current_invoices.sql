SELECT * FROM {{latest_invoices}}
