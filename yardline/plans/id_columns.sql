-- The chosen id column of each feed as gsis_id: one row per distinct line, one per roster (season, id).
SELECT 'stat_lines' AS source_table, line_id, season, gsis_id
FROM (SELECT DISTINCT line_id, season, gsis_id FROM stat_lines)
UNION ALL
SELECT 'roster_seasons' AS source_table, CAST(NULL AS BIGINT) AS line_id, season, gsis_id
FROM (SELECT DISTINCT season, gsis_id FROM roster_seasons)
