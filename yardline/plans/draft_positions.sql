-- Valued players without defensive and punter positions; null positions stay.
SELECT player_id, season, position FROM vor WHERE position IS NULL OR position NOT IN ('DB', 'DL', 'LB', 'P')
