-- Valued players numbered within (season, position) by tier, vor and player id.
SELECT season, position,
       CAST(row_number() OVER (PARTITION BY season, position
           ORDER BY tier ASC NULLS LAST, vor DESC NULLS LAST, player_id ASC NULLS LAST) AS INTEGER) AS pos_rank,
       player_id, tier, vor
FROM vor
