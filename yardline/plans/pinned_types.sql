-- The stats feed with season as smallint and week as tinyint, every other column unchanged.
SELECT line_id, gsis_id, CAST(season AS SMALLINT) AS season, CAST(week AS TINYINT) AS week, recent_team,
       position, player_display_name, passing_yards, passing_tds, interceptions, rushing_yards, rushing_tds,
       receptions, receiving_yards, receiving_tds, fumbles_lost, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM stat_lines
