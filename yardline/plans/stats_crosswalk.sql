-- Every distinct stat line with its normalized id and the crosswalk's league-host id.
WITH norm AS (
    SELECT season, sleeper_id,
           regexp_replace(regexp_replace(replace(gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g') AS nid,
           row_number() OVER (PARTITION BY season,
               regexp_replace(regexp_replace(replace(gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g')
               ORDER BY gsis_id NULLS LAST, sleeper_id NULLS LAST, full_name NULLS LAST, position NULLS LAST) AS rn
    FROM crosswalk
), lines AS (
    SELECT DISTINCT line_id, gsis_id, season, week FROM stat_lines
)
SELECT l.line_id, l.season, l.week,
       regexp_replace(regexp_replace(replace(l.gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g') AS normalized_id,
       n.sleeper_id AS player_id
FROM lines l
LEFT JOIN norm n
  ON n.rn = 1 AND n.season = l.season
 AND n.nid = regexp_replace(regexp_replace(replace(l.gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g')
