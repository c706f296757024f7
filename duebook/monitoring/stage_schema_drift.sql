SELECT
    feed_type, field.key AS field_name,
    CASE
        WHEN field.kind = 'VARCHAR' THEN 'string'
        WHEN field.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.kind)
    END AS json_type,
    count(*) AS record_count, count(DISTINCT file_path) AS file_count,
    min(last_modified) AS first_seen, max(last_modified) AS last_seen
FROM (SELECT feed_type, file_path, last_modified, unnest(fields) AS field FROM {{feed_values}})
GROUP BY ALL
