-- Regular-season stats ids with no crosswalk entry: line counts and raw spellings.
WITH lines AS (
    SELECT DISTINCT line_id, gsis_id, season,
           regexp_replace(regexp_replace(replace(gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g') AS nid
    FROM stat_lines WHERE week BETWEEN 1 AND 18
), xw_ids AS (
    SELECT DISTINCT season,
           regexp_replace(regexp_replace(replace(gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g') AS nid
    FROM crosswalk
)
SELECT l.season, l.nid AS normalized_id, CAST(count(*) AS BIGINT) AS n_lines,
       list_sort(list_distinct(list(l.gsis_id))) AS raw_ids
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM xw_ids x WHERE x.season = l.season AND x.nid = l.nid)
GROUP BY l.season, l.nid
