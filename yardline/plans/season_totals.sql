-- Season totals per (player_id, season): exact half-PPR sum of actual_weekly rows.
SELECT player_id, season,
       CAST(SUM(0.04 * COALESCE(pass_yds, 0) + 4 * COALESCE(pass_tds, 0) - 2 * COALESCE(pass_ints, 0)
              + 0.1 * COALESCE(rush_yds, 0) + 6 * COALESCE(rush_tds, 0) + 0.5 * COALESCE(rec_rec, 0)
              + 0.1 * COALESCE(rec_yds, 0) + 6 * COALESCE(rec_tds, 0) - 2 * COALESCE(fumbles_lost, 0))
            AS DOUBLE) AS fantasy_pts_season
FROM actual_weekly
WHERE player_id IS NOT NULL
GROUP BY player_id, season
