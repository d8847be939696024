-- Each roster row's full name: the roster has display_name, so that column is the name.
SELECT season, gsis_id, display_name AS full_name FROM roster_seasons
