-- Stat lines of weeks 1 to 18, replays included.
SELECT line_id, gsis_id, season, week FROM stat_lines WHERE week BETWEEN 1 AND 18
