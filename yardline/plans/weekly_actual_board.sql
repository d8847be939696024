-- Actual weekly points valued above weekly replacement level (12 teams,
-- QB 1, RB 2, WR 2, TE 1) with quantile tiers, pools (season, week, position).
WITH weekly AS (
    SELECT player_id, season, week,
           CAST(SUM(0.04 * COALESCE(pass_yds, 0) + 4 * COALESCE(pass_tds, 0) - 2 * COALESCE(pass_ints, 0)
              + 0.1 * COALESCE(rush_yds, 0) + 6 * COALESCE(rush_tds, 0) + 0.5 * COALESCE(rec_rec, 0)
              + 0.1 * COALESCE(rec_yds, 0) + 6 * COALESCE(rec_tds, 0) - 2 * COALESCE(fumbles_lost, 0))
                AS DOUBLE) AS fantasy_pts
    FROM actual_weekly WHERE player_id IS NOT NULL GROUP BY player_id, season, week
), xw_sleeper AS (
    SELECT season, sleeper_id, position FROM (
        SELECT *, row_number() OVER (PARTITION BY season, sleeper_id
            ORDER BY gsis_id NULLS LAST, sleeper_id NULLS LAST, full_name NULLS LAST, position NULLS LAST) AS rn
        FROM crosswalk) WHERE rn = 1
), settings(position, k) AS (
    VALUES ('QB', 12), ('RB', 24), ('WR', 24), ('TE', 12)
), positioned AS (
    SELECT w.*, x.position FROM weekly w
    LEFT JOIN xw_sleeper x ON x.season = w.season AND x.sleeper_id = w.player_id
), ranked AS (
    SELECT p.season, p.week, p.position, p.fantasy_pts AS pts, s.k,
           row_number() OVER (PARTITION BY p.season, p.week, p.position ORDER BY p.fantasy_pts DESC) AS rn
    FROM positioned p JOIN settings s ON s.position = p.position
), rep AS (
    SELECT g.season, g.week, s.position, min(r.pts) AS replacement_pts
    FROM (SELECT DISTINCT season, week FROM weekly) g CROSS JOIN settings s
    LEFT JOIN ranked r ON r.season = g.season AND r.week = g.week AND r.position = s.position AND r.rn <= r.k + 1
    GROUP BY g.season, g.week, s.position
), valued AS (
    SELECT p.*, r.replacement_pts,
           CAST(CAST(p.fantasy_pts AS DECIMAL(38, 6)) - CAST(r.replacement_pts AS DECIMAL(38, 6)) AS DOUBLE) AS vor
    FROM positioned p LEFT JOIN rep r ON r.season = p.season AND r.week = p.week AND r.position = p.position
), pos_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season, week, position ORDER BY vor DESC, player_id ASC NULLS LAST) AS r,
           count(*) OVER (PARTITION BY season, week, position) AS n
    FROM valued WHERE vor > 0 AND position IS NOT NULL
)
SELECT player_id, season, week, position, fantasy_pts, replacement_pts, vor,
       CAST(CASE WHEN n < 5 OR n = 1 THEN 1 ELSE greatest(1, ((r - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS tier
FROM pos_ranked
UNION ALL
SELECT player_id, season, week, position, fantasy_pts, replacement_pts, vor,
       CAST(CASE WHEN position IS NULL THEN NULL ELSE 99 END AS INTEGER) AS tier
FROM valued WHERE NOT (COALESCE(vor > 0, FALSE) AND position IS NOT NULL)
