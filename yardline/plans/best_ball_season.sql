-- Per player and season: mean weekly points, summed rush yards and the best reception count.
SELECT player_id, season, avg(fantasy_pts) AS fantasy_pts_season,
       COALESCE(sum(rush_yds), 0) AS rush_yds, max(rec_rec) AS rec_rec
FROM weekly_points WHERE player_id IS NOT NULL
GROUP BY player_id, season
