-- Season totals with the position of the first crosswalk row of the player's league-host id.
SELECT t.player_id, t.season, t.fantasy_pts_season, x.position
FROM totals t
LEFT JOIN (
    SELECT season, sleeper_id, position FROM (
        SELECT *, row_number() OVER (PARTITION BY season, sleeper_id
            ORDER BY gsis_id NULLS LAST, sleeper_id NULLS LAST, full_name NULLS LAST, position NULLS LAST) AS rn
        FROM crosswalk) WHERE rn = 1
) x ON x.season = t.season AND x.sleeper_id = t.player_id
