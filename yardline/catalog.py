"""Every query by name, for the command line: each is a function of (spark, data_dir)."""

from __future__ import annotations

from yardline.plans import (
    adp,
    boards,
    directory,
    drafts,
    form,
    identity,
    leagues,
    scoring,
    season,
    storage,
    valuation,
)

QUERIES = {
    "scan_partitioned": storage.scan_partitioned,
    "write_partitioned": storage.write_partitioned,
    "adp_from_csv": adp.adp_from_csv,
    "adp_from_keyed_json": adp.adp_from_keyed_json,
    "adp_from_grouped_json": adp.adp_from_grouped_json,
    "union_weeks": leagues.union_weeks,
    "conform_types": identity.conform_types,
    "resolve_id_column": identity.resolve_id_column,
    "canonical_stats": identity.canonical_stats,
    "filter_weeks": identity.filter_weeks,
    "normalize_id": identity.normalize_id,
    "full_name": identity.full_name,
    "build_crosswalk": identity.build_crosswalk,
    "join_stats_crosswalk": identity.join_stats_crosswalk,
    "match_adp_by_name": adp.match_adp_by_name,
    "attach_position": valuation.attach_position,
    "id_overlap": identity.id_overlap,
    "unmatched_stat_ids": identity.unmatched_stat_ids,
    "ingest_weekly_stats": identity.ingest_weekly_stats,
    "ingest_adp": adp.ingest_adp,
    "ingest_league_settings": leagues.ingest_league_settings,
    "ingest_league_teams": leagues.ingest_league_teams,
    "ingest_league_matchups": leagues.ingest_league_matchups,
    "ingest_player_directory": directory.ingest_player_directory,
    "score_weekly": scoring.score_weekly,
    "score_partial_rules": scoring.score_partial_rules,
    "season_custom_agg": scoring.season_custom_agg,
    "scoring_profile": scoring.scoring_profile,
    "dedup_players": directory.dedup_players,
    "replacement_level": valuation.replacement_level,
    "value_over_replacement": valuation.value_over_replacement,
    "tier_quantile": valuation.tier_quantile,
    "tier_fixed": valuation.tier_fixed,
    "calc_season_totals": season.calc_season_totals,
    "calc_season_vor": season.calc_season_vor,
    "exclude_positions": boards.exclude_positions,
    "attach_adp": adp.attach_adp,
    "attach_names": boards.attach_names,
    "value_vs_adp": adp.value_vs_adp,
    "round_board": boards.round_board,
    "draft_order_topk": boards.draft_order_topk,
    "weekly_order_topk": boards.weekly_order_topk,
    "positional_order": boards.positional_order,
    "draft_board": boards.draft_board,
    "weekly_board": boards.weekly_board,
    "season_board": boards.season_board,
    "vor_league_size_sweep": season.vor_league_size_sweep,
    "projected_vor": boards.projected_vor,
    "weekly_actual_board": boards.weekly_actual_board,
    "league_rostered_points": leagues.league_rostered_points,
    "weekly_optimal_lineup": leagues.weekly_optimal_lineup,
    "matchup_results": leagues.matchup_results,
    "league_standings": leagues.league_standings,
    "player_start_share": leagues.player_start_share,
    "adp_source_consensus": adp.adp_source_consensus,
    "approx_top_started": leagues.approx_top_started,
    "league_rostered_vor": leagues.league_rostered_vor,
    "weekly_league_lineup": leagues.weekly_league_lineup,
    "adp_movement": adp.adp_movement,
    "league_scored_vor": leagues.league_scored_vor,
    "leagues_without_rules": leagues.leagues_without_rules,
    "adp_name_candidates": adp.adp_name_candidates,
    "adp_value_curve": adp.adp_value_curve,
    "league_power_ratings": leagues.league_power_ratings,
    "player_master": identity.player_master,
    "next_season_projection": drafts.next_season_projection,
    "draft_backtest": drafts.draft_backtest,
    "totals_as_of": form.totals_as_of,
    "role_changes": form.role_changes,
    "teammate_correlation": form.teammate_correlation,
}
