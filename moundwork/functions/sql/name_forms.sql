-- The clean form of each name in raw_names, which the using statement provides; null counts as ''.
-- DuckDB has no NFKD, so no-break spaces, ligatures and full-width letters are mapped here.
WITH unescaped AS (
    SELECT raw_name,
        replace(replace(replace(replace(replace(replace(replace(raw_name,
            '\xc3\xa1', 'a'), '\xc3\xa9', 'e'), '\xc3\xad', 'i'), '\xc3\xb3', 'o'),
            '\xc3\xba', 'u'), '\xc3\xb1', 'n'), '\xc3\xa7', 'c') AS text
    FROM (SELECT DISTINCT coalesce(name, '') AS raw_name FROM raw_names)
),
plain AS (
    SELECT raw_name,
        array_to_string([
            CASE
                WHEN unicode(letter) < 128 THEN letter
                WHEN unicode(letter) = 160 THEN ' '
                WHEN letter = 'ﬁ' THEN 'fi'
                WHEN letter = 'ﬂ' THEN 'fl'
                WHEN unicode(letter) BETWEEN 65281 AND 65374 THEN chr(unicode(letter) - 65248)
                ELSE ''
            END
            FOR letter IN regexp_extract_all(strip_accents(text), '(?s).')
        ], '') AS text
    FROM unescaped
)
SELECT raw_name, trim(regexp_replace(coalesce(text, ''), '[\x09-\x0D\x1C-\x20]+', ' ', 'g'), ' ') AS clean_name
FROM plain
