"""Physical plans of the data jobs stay on the fast path.

No Python evaluation, no cartesian or nested-loop joins, and scans read
only the columns a job needs.
"""

from __future__ import annotations

import pytest

from tests.helpers import same_rows
from tourneycast import jobs
from tourneycast.sources.tables import open_feeds

DATA_JOBS = [
    "edition_scope", "edition_year_parse", "stage_ordinal", "era_bins", "team_edition_totals",
    "opponent_scoring", "opponent_conceded_lookup", "schedule_difficulty", "goal_profile",
    "shootout_stats", "stage_reached", "prior_means", "previous_values", "prior_appearances",
    "prior_best_stage", "prior_consistency", "history_features", "point_in_time_features",
    "feature_vector", "temporal_split_summary", "label_codec", "balanced_weights",
    "career_snapshot", "career_snapshot_by_code", "latest_values", "forecast_feature_rows",
    "template_align", "roster_row_ids", "input_validation_report", "mirror_consistency",
    "goal_reconciliation", "team_name_history", "team_code_conflicts",
    "edition_stage_distribution", "era_scoring_summary",
]

SLOW_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
              "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DATA_JOBS)
def test_no_slow_nodes(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert [n for n in SLOW_NODES if n in plan] == []


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.team_edition_totals(spark, sf0001))
    scans = [line for line in plan.splitlines() if "team_appearances.parquet" in line]
    assert scans
    for unused in ("group_name", "match_date", "stage_name", "recorded_at"):
        assert all(unused not in line for line in scans), unused


def test_panel_dedupes_by_hash_without_checkpoint(spark, sf0001):
    df = jobs.career_snapshot(spark, sf0001)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert plan.count("goals.parquet") == plan.count("penalty_kicks.parquet") == 1
    assert "SortAggregate" not in plan and "first(" not in plan and "Scan ExistingRDD" not in plan


def test_model_rows_find_the_distinct_appearances_once(spark, sf0001, monkeypatch):
    panel, plans = jobs.P.feature_panel, []

    def seen(apps, goals, kicks):
        plans.append(_plan(apps))
        return panel(apps, goals, kicks)

    monkeypatch.setattr(jobs.P, "feature_panel", seen)
    rows = jobs._model_rows(open_feeds(spark, sf0001))
    assert len(plans) == 1 and "team_appearances.parquet" not in plans[0] and "Aggregate" not in plans[0]
    plain = jobs.P.history_features(open_feeds(spark, sf0001))
    assert rows.columns == plain.columns and same_rows(rows.collect(), plain.collect())
