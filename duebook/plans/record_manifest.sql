SELECT file_path AS filename, last_modified AS uploadtime, false AS isflattened, line_no::INT AS line_no
FROM (
    SELECT file_path, last_modified, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(content, chr(10)) AS lines FROM stage_files)
    WHERE regexp_full_match(file_path, '.*ar_details_.*[.]json')
)
WHERE json_valid(line)
