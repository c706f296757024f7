SELECT
    file_path AS file_name,
    false AS is_flattened,
    upper(string_split(file_path, '.')[-1]) AS file_type,
    last_modified AS last_updated_date
FROM stage_files
WHERE content <> '' AND regexp_full_match(file_path, '.*(AR_DATA_|PAYMENT_DETAILS_).*.json')
