WITH unmatched AS (
    SELECT DISTINCT customer_name, regexp_replace(lower(customer_name), '[ \x{a0}.,]', '', 'g') AS plain
    FROM customer_master ANTI JOIN agency_rating USING (customer_name)
    WHERE customer_name IS NOT NULL
),
rated AS (
    SELECT DISTINCT customer_name, regexp_replace(lower(customer_name), '[ \x{a0}.,]', '', 'g') AS plain
    FROM agency_rating
),
-- DuckDB counts edits in bytes. Plain forms have no capitals, so those can stand in for up to 26
-- characters outside ASCII.
wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, '' ORDER BY letter), '') AS letters
    FROM (
        SELECT unnest(regexp_extract_all(plain, '[^\x00-\x7f]')) AS letter
        FROM (FROM unmatched UNION ALL FROM rated)
    )
),
narrowed AS (
    SELECT *, translate(plain, (SELECT letters FROM wide), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS narrow
    FROM (SELECT *, false AS is_rated FROM unmatched UNION ALL SELECT *, true FROM rated)
    WHERE plain <> ''
),
closest AS (
    SELECT
        own.customer_name, agency.customer_name AS agency_name,
        levenshtein(own.narrow, agency.narrow)::INT AS distance
    FROM narrowed AS own
    JOIN narrowed AS agency ON abs(length(own.narrow) - length(agency.narrow)) <= 2
    WHERE agency.is_rated AND NOT own.is_rated AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY own.customer_name ORDER BY distance, agency_name) = 1
)
SELECT customer_name, agency_name, distance FROM unmatched LEFT JOIN closest USING (customer_name)
