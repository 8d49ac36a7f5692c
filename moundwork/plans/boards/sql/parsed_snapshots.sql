-- Every snapshot once, with its status and, if it is valid, its time and JSON data.
WITH documents AS (
    SELECT snapshot_id, board_id, received_at, CASE WHEN json_valid(json_text) THEN json_text END AS document
    FROM (SELECT DISTINCT * FROM prop_snapshots)
),
parts AS (
    SELECT *, json_extract_string(document, '$.timestamp') AS stamp,
        json_extract(document, '$.data.strikeout_props') AS props,
        json_extract(document, '$.data.all_pitchers') AS listed
    FROM documents
),
classified AS (
    SELECT *,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN stamp IS NULL THEN 'no_timestamp'
            WHEN NOT regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                OR try_cast(stamp AS TIMESTAMP) IS NULL THEN 'bad_timestamp'
            WHEN json_type(props) = 'OBJECT' AND json_type(listed) = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(props, '$.*') || json_type(listed, '$[*]')) THEN 'valid'
            ELSE 'bad_data'
        END AS status
    FROM parts
)
SELECT snapshot_id, board_id, received_at, status,
    CASE WHEN status = 'valid' THEN try_cast(stamp AS TIMESTAMP) END AS snapshot_time,
    CASE WHEN status = 'valid' THEN json_extract_string(listed, '$[*]') END AS listed,
    CASE WHEN status = 'valid' THEN props END AS props
FROM classified
