-- The seasonal crosswalk: one row per (season, gsis_id), first by
-- (sleeper_id, full_name, position), nulls last; rows missing an id dropped.
SELECT * EXCLUDE (rn) FROM (
    SELECT season, CAST(gsis_id AS VARCHAR) AS gsis_id, CAST(sleeper_id AS VARCHAR) AS sleeper_id,
           display_name AS full_name, position,
           row_number() OVER (PARTITION BY season, gsis_id
               ORDER BY sleeper_id NULLS LAST, display_name NULLS LAST, position NULLS LAST) AS rn
    FROM roster_seasons WHERE gsis_id IS NOT NULL AND sleeper_id IS NOT NULL)
WHERE rn = 1
