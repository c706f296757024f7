SELECT file_path, last_modified, strlen(content) AS size_bytes, CASE
    WHEN contains(lower(file_path), 'ar_details_') THEN 'AR_DATA'
    WHEN contains(lower(file_path), 'customer_details_') THEN 'CUSTOMER_DATA'
    WHEN contains(lower(file_path), 'payment_details_') THEN 'PAYMENT_DATA'
END AS likely_feed
FROM stage_files ANTI JOIN {{feed_files}} USING (file_path)
