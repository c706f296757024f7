-- The customer feed's records with typed fields.
SELECT
    file_path AS source_file,
    TRY_CAST(integers['customer_id'] AS BIGINT) AS customer_id,
    texts['customer_name'] AS customer_name,
    texts['region'] AS region,
    texts['sub_region'] AS sub_region,
    texts['country'] AS country,
    TRY_CAST(integers['parent_id'] AS BIGINT) AS parent_id,
    TRY_CAST(times['when_modified'] AS TIMESTAMP) AS when_modified
FROM {{feed_values}}
WHERE feed_type = 'CUSTOMER_DATA' AND is_record
