, ids AS (
    SELECT CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.watchlist_id') = 'VARCHAR'
                THEN content->>'$.watchlist_id' END AS wid
    FROM watchlist_drops
),
num AS (
    SELECT wid, CASE WHEN regexp_full_match(wid, '[Ww][Ll][0-9]+') THEN try_cast(substr(wid, 3) AS BIGINT) END AS n FROM ids
)
SELECT max(n) AS high_water_mark, arg_min(wid, (-n, wid)) FILTER (WHERE n IS NOT NULL) AS latest_watchlist_id,
       count(*) AS files_scanned, count(n) AS files_used
FROM num
