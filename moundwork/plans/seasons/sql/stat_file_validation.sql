-- uses: stat_file_lines
WITH files AS (
    SELECT f.file_name, coalesce(h.fields, []) AS header,
        CASE
            WHEN regexp_full_match(f.file_name, 'basic_\d{4}_.*\.csv') THEN 'basic'
            WHEN regexp_full_match(f.file_name, 'advanced_\d{4}_.*\.csv') THEN 'advanced'
            WHEN regexp_full_match(f.file_name, 'pitcher_training_data_.*\.csv') THEN 'training'
            ELSE 'other'
        END AS kind
    FROM stat_files f LEFT JOIN stat_file_lines h ON h.file_name = f.file_name AND h.line_no = 0
),
described AS (
    SELECT *, if(kind = 'training', header, [replace(lower(field), ' ', '_') FOR field IN header]) AS given,
        CASE kind
            WHEN 'basic' THEN ['age', 'era', 'name', 'whip']
            WHEN 'advanced' THEN ['name']
            WHEN 'training' THEN ['games', 'strikeouts']
            ELSE []
        END AS required
    FROM files
),
counted AS (
    SELECT d.file_name, kind, [name FOR name IN required IF NOT list_contains(given, name)] AS missing_columns,
        len(header)::INTEGER AS column_count, count(line) AS data_lines,
        count(*) FILTER (len(fields) <> len(header)) AS ragged_lines,
        count(line) - count(DISTINCT line) AS repeated_lines
    FROM described d LEFT JOIN stat_file_lines l ON l.file_name = d.file_name AND l.line_no > 0
    GROUP BY d.file_name, kind, header, given, required
)
SELECT file_name, kind,
    CASE
        WHEN kind = 'other' THEN 'ignored'
        WHEN data_lines = 0 THEN 'empty'
        WHEN len(missing_columns) > 0 THEN 'missing_columns'
        WHEN ragged_lines > 0 THEN 'ragged'
        ELSE 'ok'
    END AS status,
    missing_columns, column_count, data_lines, ragged_lines, repeated_lines
FROM counted
