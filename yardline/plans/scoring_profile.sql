-- Per season: rows, distinct players and the half-PPR points range of actual_weekly.
WITH scored AS (
    SELECT *, 0.04 * COALESCE(pass_yds, 0) + 4 * COALESCE(pass_tds, 0) - 2 * COALESCE(pass_ints, 0)
            + 0.1 * COALESCE(rush_yds, 0) + 6 * COALESCE(rush_tds, 0) + 0.5 * COALESCE(rec_rec, 0)
            + 0.1 * COALESCE(rec_yds, 0) + 6 * COALESCE(rec_tds, 0) - 2 * COALESCE(fumbles_lost, 0) AS pts
    FROM actual_weekly
)
SELECT season, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT player_id) AS BIGINT) AS players,
       CAST(min(pts) AS DOUBLE) AS min_pts, CAST(max(pts) AS DOUBLE) AS max_pts
FROM scored GROUP BY season
