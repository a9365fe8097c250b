"""Hand-worked cases for data-quality reports, edition summaries and careers."""

from __future__ import annotations

from tests.helpers import make, men_editions, same_rows
from tourneycast import jobs
from tourneycast.functions.columns import STAGE_LABELS
from tourneycast.operators import quality
from tourneycast.plans.panel import HISTORY_COLUMNS


def _pair(key, match, one, other, scored, conceded, **more):
    """The two mirrored appearance rows of a match."""
    return [dict(appearance_id=key, match_id=match, team_id=one, opponent_id=other,
                 goals_for=scored, goals_against=conceded, **more),
            dict(appearance_id=key + 1, match_id=match, team_id=other, opponent_id=one,
                 goals_for=conceded, goals_against=scored, **more)]


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_mirror_consistency_names_the_first_fault(spark):
    listed = [("right", "A", "B", 2, 1), ("one row", "A", "B", 2, 1), ("no row", "A", "B", 0, 0),
              ("other score", "C", "D", 0, 0), ("other team", "A", "C", 1, 0)]
    names = ("match_id", "home_team_id", "away_team_id", "home_team_score", "away_team_score")
    matches = make(spark, "matches", [dict(zip(names, m)) for m in listed])
    apps = (_pair(1, "right", "A", "B", 2, 1) + _pair(3, "one row", "A", "B", 2, 1)[:1]
            + _pair(5, "other score", "C", "D", 1, 0) + _pair(7, "other team", "A", "B", 1, 0)
            + _pair(9, "not listed", "A", "B", 1, 0))
    apps.append(apps[0])  # a copy is no third row
    assert _rows(quality.mirror_consistency(matches, make(spark, "team_appearances", apps))) == {
        ("one row", "row_count", 1), ("no row", "row_count", 0), ("other score", "score", 2),
        ("other team", "teams", 2), ("not listed", "unknown_match", 2)}


def test_goal_reconciliation_counts_each_goal_once(spark):
    apps = make(spark, "team_appearances", _pair(1, "M", "A", "B", 2, 1))
    goals = make(spark, "goals", [dict(goal_id=g, match_id="M", team_id="A") for g in (1, 2, 2)])
    assert _rows(quality.goal_reconciliation(apps, goals)) == {("M", "A", 2, 2, True), ("M", "B", 1, 0, False)}


def test_team_names_and_codes(spark):
    used = [("WCX-1970", "Old"), ("WCX-1970", "Old"), ("WCX-1974", "Old"), ("WCX-1990", "New"), ("WCX-1990", None)]
    apps = make(spark, "team_appearances", [dict(appearance_id=i, tournament_id=t, team_id="A", team_name=n)
                                            for i, (t, n) in enumerate(used)])
    assert _rows(quality.team_name_history(apps)) == {("A", "Old", 1970, 1974, 2, 3, 2), ("A", "New", 1990, 1990, 1, 1, 2)}

    held = [("B", "Two", "XX"), ("A", "One", "XX"), ("C", "Three", "YY"), ("D", "Four", None), ("E", "Five", None)]
    teams = make(spark, "teams", [dict(team_id=i, team_name=n, team_code=c) for i, n, c in held])
    assert [tuple(r) for r in quality.team_code_conflicts(teams).collect()] == [("XX", ["A", "B"], ["One", "Two"])]


def test_edition_and_era_summaries(spark):
    reached = spark.createDataFrame([("E1", s) for s in ("champion", "runnerup", "group", "group")],
                                    "tournament_id string, stage_label string")
    editions = spark.createDataFrame([("E1", 1970), ("E2", 1974)], "tournament_id string, year int")
    spread = {r.tournament_id: [r.teams, *(r[s] for s in STAGE_LABELS)]
              for r in quality.edition_stage_distribution(reached, editions).collect()}
    assert spread == {"E1": [4, 2, 0, 0, 0, 0, 1, 1], "E2": [0] * 8}

    played = [(1970, "M1", 2, 0), (1970, "M1", 1, 0), (1970, "M2", 0, 1), (1970, "M2", 0, 1), (1974, "M3", 4, 0), (1974, "M3", 1, 0)]
    apps = spark.createDataFrame([(f"WCX-{y}", *rest, y) for y, *rest in played],
                                 "tournament_id string, match_id string, goals_for int, extra_time int, year int")
    assert _rows(quality.era_scoring_summary(apps)) == {(0, 1, 2, 3, 1.5, 0.5), (1, 1, 1, 5, 5.0, 0.0)}


def test_feature_shift_report_builds_one_panel(spark, tmp_path, monkeypatch):
    """One panel serves both sides, with null teams and names, copies and a newcomer as in the single jobs."""
    editions = ["WCX-1990", "WCX-1994", "WCX-1998"]
    apps = [row for i, t in enumerate(editions) for a, b, scored in (("A", "B", i + 1), ("A", None, 2), ("B", "C", i))
            for row in _pair(0, f"M{i}{b}", a, b, scored, 1, tournament_id=t, win=1)]
    apps = [dict(r, appearance_id=i, team_name=None if r["team_id"] == "C" else f"Team {r['team_id']}") for i, r in enumerate(apps)]
    goals = [dict(goal_id=g, tournament_id=editions[0], team_id=t, own_goal=0, minute_regulation=80) for g, t in ((1, "A"), (1, "A"), (2, None))]
    kicks = [dict(kick_id=k, tournament_id=editions[1], team_id=t, converted=c) for k, t, c in ((1, "B", 1), (2, "B", None), (3, None, 1))]
    roster = [dict(row_pos=i, team_name=n) for i, n in enumerate(["Team A", "Team B", "Newcomer", None])]
    men_editions(spark, editions).write.parquet(f"{tmp_path}/tournaments.parquet")
    for name, rows in (("team_appearances", apps + apps[:3]), ("goals", goals), ("penalty_kicks", kicks), ("forecast_roster", roster)):
        make(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    folder, build, built = str(tmp_path), jobs.P.feature_panel, []
    apart = quality.feature_shift_report(jobs.history_features(spark, folder), jobs.forecast_feature_rows(spark, folder),
                                         jobs.P.FEATURE_COLUMNS).collect()
    monkeypatch.setattr(jobs.P, "feature_panel", lambda *feeds: built.append(1) or build(*feeds))
    report = jobs.feature_shift_report(spark, folder)
    assert len(built) == 1 and "team_appearances" not in report._jdf.queryExecution().executedPlan().toString()
    assert len(apart) == 32 and same_rows(report.collect(), apart)
