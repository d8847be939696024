-- Replacement points per season and settings position for 12 teams, QB 1, RB 2, WR 2, TE 1.
WITH settings(position, k) AS (
    VALUES ('QB', 12), ('RB', 24), ('WR', 24), ('TE', 12)
), ranked AS (
    SELECT p.season, p.position, p.fantasy_pts_season AS pts, s.k,
           row_number() OVER (PARTITION BY p.season, p.position ORDER BY p.fantasy_pts_season DESC) AS rn
    FROM positioned p JOIN settings s ON s.position = p.position
    WHERE p.fantasy_pts_season IS NOT NULL
)
SELECT CAST(g.season AS SMALLINT) AS season, s.position, min(r.pts) AS replacement_pts
FROM (SELECT DISTINCT season FROM positioned) g CROSS JOIN settings s
LEFT JOIN ranked r ON r.season = g.season AND r.position = s.position AND r.rn <= r.k + 1
GROUP BY g.season, s.position
