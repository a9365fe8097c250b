"""Reference SQL of the deterministic jobs, keyed by job name.

Each statement runs in DuckDB over the archive tables registered as views
under their own names, and states what the Spark job of the same name in
`tourneycast.jobs` returns. The tests compare the two.
"""

from __future__ import annotations

from tourneycast.operators import careers, mending, quality, rollups, squads
from tourneycast.operators.scope import ED_SQL, EDITION_SCOPE_SQL, SCOPED_FEEDS_SQL
from tourneycast.plans import panel


def all_sql() -> dict[str, str]:
    r = rollups.with_rollups_sql
    out = {
        "edition_scope": EDITION_SCOPE_SQL,
        "team_edition_totals": r(rollups.TEAM_EDITION_TOTALS_SQL),
        "opponent_scoring": r(rollups.OPPONENT_SCORING_SQL),
        "opponent_conceded_lookup": r(rollups.OPPONENT_CONCEDED_LOOKUP_SQL),
        "schedule_difficulty": r(rollups.SCHEDULE_DIFFICULTY_SQL),
        "goal_profile": r(rollups.GOAL_PROFILE_SQL),
        "shootout_stats": r(rollups.SHOOTOUT_STATS_SQL),
        "stage_reached": r(rollups.STAGE_REACHED_SQL),
    }
    p = panel.with_panel_sql
    out.update({
        "prior_means": p(panel.PRIOR_MEANS_SQL),
        "previous_values": p(panel.PREVIOUS_VALUES_SQL),
        "prior_appearances": p(panel.PRIOR_APPEARANCES_SQL),
        "prior_best_stage": p(panel.PRIOR_BEST_STAGE_SQL),
        "prior_consistency": p(panel.PRIOR_CONSISTENCY_SQL),
        "history_features": p(panel.HISTORY_FEATURES_SQL),
        "point_in_time_features": p(panel.HISTORY_FEATURES_SQL, panel.POINT_IN_TIME_PANEL_SQL),
        "feature_vector": p(panel.FEATURE_VECTOR_SQL),
        "career_snapshot": p(careers.CAREER_SNAPSHOT_SQL),
        "career_snapshot_by_code": p(careers.CAREER_SNAPSHOT_BY_CODE_SQL),
        "latest_values": p(careers.LATEST_VALUES_SQL),
        "forecast_feature_rows": p(careers.FORECAST_FEATURE_ROWS_SQL),
        "template_align": p(careers.TEMPLATE_ALIGN_SQL),
    })
    out["temporal_split_summary"] = p(panel.TEMPORAL_SPLIT_SUMMARY_SQL)
    out["label_codec"] = p(panel.LABEL_CODEC_SQL)
    out["balanced_weights"] = p(panel.BALANCED_WEIGHTS_SQL)
    out["edition_stage_distribution"] = r(quality.EDITION_STAGE_DISTRIBUTION_SQL)
    out["stage_ordinal"] = (
        "SELECT appearance_id, stage_name, CAST(" + rollups.STAGE_NUM_SQL + " AS INTEGER) AS stage_num, "
        "CASE " + rollups.STAGE_NUM_SQL + " WHEN 0 THEN 'group' WHEN 1 THEN 'roundof32' "
        "WHEN 2 THEN 'roundof16' WHEN 3 THEN 'qf' WHEN 4 THEN 'sf' WHEN 5 THEN 'runnerup' "
        "WHEN 6 THEN 'champion' END AS stage_label FROM apps")
    out["stage_ordinal"] = f"WITH {SCOPED_FEEDS_SQL}\n" + out["stage_ordinal"]
    out["era_bins"] = (
        "SELECT tournament_id, year, CASE WHEN year BETWEEN 1 AND 1970 THEN 0 "
        "WHEN year BETWEEN 1971 AND 1990 THEN 1 WHEN year BETWEEN 1991 AND 2006 THEN 2 "
        "WHEN year BETWEEN 2007 AND 2030 THEN 3 ELSE error('year outside era bins') END AS era "
        f"FROM tournaments WHERE tournament_id IN (SELECT tournament_id FROM ({ED_SQL}))")
    out["edition_year_parse"] = (
        "SELECT tournament_id, CAST(NULLIF(regexp_extract(tournament_id, '([0-9]{4})', 1), '') "
        "AS INTEGER) AS year, regexp_extract(tournament_id, '([0-9]{4})', 1) <> '' AS parse_ok "
        "FROM (SELECT tournament_id FROM team_appearances UNION SELECT tournament_id FROM goals "
        "UNION SELECT tournament_id FROM penalty_kicks) WHERE tournament_id IS NOT NULL")
    out["roster_row_ids"] = careers.ROSTER_ROW_IDS_SQL
    out["input_validation_report"] = quality.INPUT_VALIDATION_REPORT_SQL
    out["mirror_consistency"] = quality.MIRROR_CONSISTENCY_SQL
    out["goal_reconciliation"] = quality.GOAL_RECONCILIATION_SQL
    out["squad_scoring_features"] = squads.SQUAD_SCORING_FEATURES_SQL
    out["mended_appearances"] = mending.MENDED_APPEARANCES_SQL
    out["team_name_history"] = quality.TEAM_NAME_HISTORY_SQL
    out["team_code_conflicts"] = quality.TEAM_CODE_CONFLICTS_SQL
    out["era_scoring_summary"] = r(quality.ERA_SCORING_SUMMARY_SQL)
    return out
