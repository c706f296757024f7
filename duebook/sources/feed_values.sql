-- Every valid line and every element of an array line, with its fields sorted by written form.
WITH lines AS (SELECT *, line::JSON AS value FROM {{feed_lines}} WHERE valid),
items AS (
    SELECT *, true AS is_line FROM lines
    UNION ALL
    SELECT * REPLACE (unnest(json_extract(value, '$[*]')) AS value), false FROM lines
),
fields AS (
    SELECT *, [
        {'key': name, 'value': value ->> name, 'kind': json_type(value -> name)}
        FOR name IN json_keys(value)
    ] AS fields
    FROM items
)
SELECT
    *,
    json_type(value) = 'OBJECT' AS is_record,
    map_from_entries([(f.key, f.value) FOR f IN fields IF f.kind = 'VARCHAR']) AS texts,
    map_from_entries(
        [(f.key, f.value) FOR f IN fields IF regexp_full_match(f.value, '-?\d+')]
    ) AS integers,
    map_from_entries(
        [(f.key, f.value) FOR f IN fields IF regexp_full_match(f.value, '-?\d+(\.\d\d?)?')]
    ) AS amounts,
    map_from_entries(
        [(f.key, f.value) FOR f IN fields IF regexp_full_match(f.value, '\d{4}-\d\d-\d\d')]
    ) AS dates,
    map_from_entries([
        (f.key, f.value) FOR f IN fields
        IF regexp_full_match(f.value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    ]) AS times
FROM fields
