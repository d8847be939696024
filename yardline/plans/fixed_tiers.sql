-- Fixed-width tiers, 20 points wide, by points below replacement.
SELECT player_id, season, vor,
       CAST(CASE WHEN vor IS NULL THEN NULL ELSE greatest(1, floor(-vor / 20)) END AS INTEGER) AS tier
FROM vor
