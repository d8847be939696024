-- actual_weekly rows: distinct lines of weeks 1-18, canonical stat names,
-- league-host id from the season's crosswalk by normalized stats-feed id.
WITH lines AS (
    SELECT DISTINCT * FROM stat_lines WHERE week BETWEEN 1 AND 18
), xw_rows AS (
    SELECT season, CAST(gsis_id AS VARCHAR) AS gsis_id, CAST(sleeper_id AS VARCHAR) AS sleeper_id,
           display_name AS full_name, position
    FROM roster_seasons WHERE gsis_id IS NOT NULL AND sleeper_id IS NOT NULL
), xw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY season, gsis_id
            ORDER BY sleeper_id NULLS LAST, full_name NULLS LAST, position NULLS LAST) AS rn
        FROM xw_rows) WHERE rn = 1
), xw_norm AS (
    SELECT season, nid, sleeper_id FROM (
        SELECT *, row_number() OVER (PARTITION BY season, nid
            ORDER BY gsis_id NULLS LAST, sleeper_id NULLS LAST, full_name NULLS LAST, position NULLS LAST) AS rn
        FROM (SELECT *, regexp_replace(regexp_replace(replace(gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g') AS nid
              FROM xw)) WHERE rn = 1
)
SELECT x.sleeper_id AS player_id, CAST(l.season AS SMALLINT) AS season, CAST(l.week AS TINYINT) AS week,
       l.passing_yards AS pass_yds, l.passing_tds AS pass_tds, l.interceptions AS pass_ints,
       l.rushing_yards AS rush_yds, l.rushing_tds AS rush_tds, l.receptions AS rec_rec,
       l.receiving_yards AS rec_yds, l.receiving_tds AS rec_tds, l.fumbles_lost AS fumbles_lost
FROM lines l
LEFT JOIN xw_norm x
  ON x.season = l.season
 AND x.nid = regexp_replace(regexp_replace(replace(l.gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g')
