-- Every distinct stats-feed id spelling of stats and rosters with its normalized form.
SELECT gsis_id, regexp_replace(regexp_replace(replace(gsis_id, '-', ''), '^0+', ''), '^\s+|\s+$', '', 'g') AS normalized_id
FROM (SELECT gsis_id FROM stat_lines UNION SELECT gsis_id FROM roster_seasons)
