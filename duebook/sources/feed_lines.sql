-- The non-blank lines of the feeds' files.
SELECT *, json_valid(line) AS valid
FROM (
    SELECT * EXCLUDE (content, lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM {{feed_files}})
)
WHERE NOT regexp_full_match(line, '[ \t]*')
