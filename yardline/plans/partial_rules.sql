-- Scoring with pass yards, pass touchdowns and an absent two-point stat (zeros); scored stats dropped.
SELECT player_id, season, week, pass_ints, rush_yds, rush_tds, rec_rec, rec_yds, rec_tds, fumbles_lost,
       CAST(0 AS INTEGER) AS two_pt_conversions,
       CAST(0.04 * COALESCE(pass_yds, 0) + 4 * COALESCE(pass_tds, 0) AS DOUBLE) AS fantasy_pts
FROM actual_weekly
