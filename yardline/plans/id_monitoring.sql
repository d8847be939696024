-- Per season: normalized ids of regular-season stat lines also present in the crosswalk.
WITH stat_ids AS (
    SELECT DISTINCT season,
           regexp_replace(regexp_replace(replace(gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g') AS nid
    FROM stat_lines WHERE week BETWEEN 1 AND 18
), xw_ids AS (
    SELECT DISTINCT season,
           regexp_replace(regexp_replace(replace(gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g') AS nid
    FROM crosswalk
), common AS (
    SELECT * FROM stat_ids INTERSECT SELECT * FROM xw_ids
)
SELECT s.season, CAST(count(c.nid) AS BIGINT) AS common_ids
FROM (SELECT DISTINCT season FROM stat_lines) s LEFT JOIN common c ON c.season = s.season
GROUP BY s.season
