-- uses: stat_file_lines
-- Every data line as maps from header to text, to number and to whole number.
WITH headers AS (
    SELECT file_name, if(starts_with(file_name, 'pitcher_'), header, replace(lower(header), ' ', '_')) AS header,
        min(position) AS position
    FROM (
        SELECT file_name, unnest(fields) AS header, generate_subscripts(fields, 1) AS position
        FROM stat_file_lines WHERE line_no = 0
    )
    GROUP BY 1, 2
),
cells AS (
    SELECT file_name, line_no, header, nullif(fields[position], '') AS text,
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf')
            THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS whole
    FROM stat_file_lines JOIN headers USING (file_name)
    WHERE line_no > 0
)
SELECT file_name, line_no, any_value(text) FILTER (header = 'name') AS name,
    map_from_entries(list((header, text))) AS texts,
    map_from_entries(list((header, number))) AS numbers,
    map_from_entries(list((header, whole))) AS wholes
FROM cells
GROUP BY file_name, line_no
