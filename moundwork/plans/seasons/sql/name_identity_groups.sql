-- uses: standard_basic, standard_advanced
WITH RECURSIVE spelt AS (
    SELECT lower(name) AS spelling, team FROM standard_basic WHERE name <> ''
    UNION ALL SELECT lower(name), team FROM standard_advanced WHERE name <> ''
),
counts AS (SELECT spelling, count(*) AS row_count FROM spelt GROUP BY spelling),
stints AS (SELECT DISTINCT * FROM spelt),
links AS (
    SELECT DISTINCT a.spelling, b.spelling AS other
    FROM stints a JOIN stints b USING (team)
    WHERE CASE WHEN abs(length(a.spelling) - length(b.spelling)) <= 1 AND a.spelling <> b.spelling
        THEN levenshtein(a.spelling, b.spelling) = 1 END
),
connected (spelling, member) AS (
    SELECT spelling, spelling FROM counts
    UNION SELECT c.spelling, l.other FROM connected c JOIN links l ON l.spelling = c.member
)
SELECT c.spelling, first(member ORDER BY theirs.row_count DESC, member) AS canonical, own.row_count,
    count(*) AS group_size
FROM connected c JOIN counts own ON own.spelling = c.spelling JOIN counts theirs ON theirs.spelling = member
GROUP BY c.spelling, own.row_count
