-- vor rows for a 12-team league with QB 1, RB 2, WR 2, TE 1 starters and
-- quantile tiers (q = 0.2, five bins), from season totals and the crosswalk.
WITH xw_rows AS (
    SELECT season, CAST(gsis_id AS VARCHAR) AS gsis_id, CAST(sleeper_id AS VARCHAR) AS sleeper_id,
           display_name AS full_name, position
    FROM roster_seasons WHERE gsis_id IS NOT NULL AND sleeper_id IS NOT NULL
), xw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY season, gsis_id
            ORDER BY sleeper_id NULLS LAST, full_name NULLS LAST, position NULLS LAST) AS rn
        FROM xw_rows) WHERE rn = 1
), xw_sleeper AS (
    SELECT season, sleeper_id, position FROM (
        SELECT *, row_number() OVER (PARTITION BY season, sleeper_id
            ORDER BY gsis_id NULLS LAST, sleeper_id NULLS LAST, full_name NULLS LAST, position NULLS LAST) AS rn
        FROM xw) WHERE rn = 1
), settings(position, k) AS (
    VALUES ('QB', 12), ('RB', 24), ('WR', 24), ('TE', 12)
), positioned AS (
    SELECT t.player_id, t.season, t.fantasy_pts_season, x.position
    FROM totals t LEFT JOIN xw_sleeper x ON x.season = t.season AND x.sleeper_id = t.player_id
), ranked AS (
    SELECT p.season, p.position, p.fantasy_pts_season AS pts, s.k,
           row_number() OVER (PARTITION BY p.season, p.position ORDER BY p.fantasy_pts_season DESC) AS rn
    FROM positioned p JOIN settings s ON s.position = p.position
    WHERE p.fantasy_pts_season IS NOT NULL
), rep AS (
    SELECT g.season, s.position, min(r.pts) AS replacement_pts
    FROM (SELECT DISTINCT season FROM totals) g CROSS JOIN settings s
    LEFT JOIN ranked r ON r.season = g.season AND r.position = s.position AND r.rn <= r.k + 1
    GROUP BY g.season, s.position
), valued AS (
    SELECT p.*, r.replacement_pts,
           CAST(CAST(p.fantasy_pts_season AS DECIMAL(38, 6)) - CAST(r.replacement_pts AS DECIMAL(38, 6)) AS DOUBLE) AS vor
    FROM positioned p LEFT JOIN rep r ON r.season = p.season AND r.position = p.position
), pos_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season, position ORDER BY vor DESC, player_id ASC NULLS LAST) AS r,
           count(*) OVER (PARTITION BY season, position) AS n
    FROM valued WHERE vor > 0 AND position IS NOT NULL
)
SELECT player_id, season, fantasy_pts_season, position, replacement_pts, vor,
       CAST(CASE WHEN n < 5 OR n = 1 THEN 1 ELSE greatest(1, ((r - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS tier
FROM pos_ranked
UNION ALL
SELECT player_id, season, fantasy_pts_season, position, replacement_pts, vor,
       CAST(CASE WHEN position IS NULL THEN NULL ELSE 99 END AS INTEGER) AS tier
FROM valued WHERE NOT (COALESCE(vor > 0, FALSE) AND position IS NOT NULL)
