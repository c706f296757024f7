-- Every staged file, once for each feed that takes it.
SELECT feeds.* EXCLUDE (pattern), stage_files.*
FROM stage_files
JOIN (
    VALUES
        ('AR_DATA', 'AR', '.*ar_details_.*[.]json', 'AR_DETAILS', 'record_number'),
        ('CUSTOMER_DATA', 'Customer', '.*customer_details_.*[.]json', 'CUSTOMER_DETAILS', 'customer_id'),
        ('PAYMENT_DATA', 'Payment', '.*PAYMENT_DETAILS_.*[.]json', 'PAYMENT_DETAILS', 'payment_id')
) AS feeds (feed_type, label, pattern, landing_table, id_field)
    ON regexp_full_match(file_path, pattern)
