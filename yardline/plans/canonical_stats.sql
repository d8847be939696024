-- One row per distinct stat line with the nine canonical stat names.
SELECT DISTINCT line_id, passing_yards AS pass_yds, passing_tds AS pass_tds, interceptions AS pass_ints,
       rushing_yards AS rush_yds, rushing_tds AS rush_tds, receptions AS rec_rec,
       receiving_yards AS rec_yds, receiving_tds AS rec_tds, fumbles_lost
FROM stat_lines
