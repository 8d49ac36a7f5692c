-- Every non-empty line of every file with its fields; the header is line 0.
WITH files AS (
    SELECT file_name, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines
    FROM stat_files
),
numbered AS (
    SELECT file_name, (generate_subscripts(lines, 1) - 1)::INTEGER AS line_no, unnest(lines) AS line FROM files
)
SELECT *,
    [if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field)
     FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
FROM numbered
