"""Hand-worked cases for scope, per-edition rollups and stage resolution."""

from __future__ import annotations

from tests.helpers import make, men_editions
from tourneycast.operators import rollups
from tourneycast.operators.scope import scope_rows

T = "WCX-1970"


def _match(mid, stage, home, away, hg, ag, shootout_winner=None, aid=0):
    """Two mirrored appearance rows of one knockout match."""
    rows = []
    for side, (team, opp, gf, ga) in enumerate([(home, away, hg, ag), (away, home, ag, hg)]):
        so = shootout_winner is not None
        won = gf > ga or (so and shootout_winner == team)
        lost = gf < ga or (so and shootout_winner != team)
        rows.append(dict(appearance_id=aid + side, tournament_id=T, match_id=mid, stage_name=stage,
                         team_id=team, team_name=f"Team {team}", opponent_id=opp,
                         goals_for=gf, goals_against=ga, goal_differential=gf - ga,
                         extra_time=0, penalty_shootout=int(so), home_team=1 - side,
                         knockout_stage=1, win=int(won), lose=int(lost),
                         draw=int(gf == ga and not so)))
    return rows


def _mini(spark):
    rows = (_match("M1", "semi-final", "A", "B", 3, 1, aid=0)
            + _match("M2", "semi-final", "C", "D", 1, 1, shootout_winner="C", aid=2)
            + _match("M3", "third-place match", "B", "D", 2, 0, aid=4)
            + _match("M4", "final", "A", "C", 0, 1, aid=6))
    return scope_rows(make(spark, "team_appearances", rows), men_editions(spark, [T]),
                      "appearance_id")


def test_mini_tournament(spark):
    apps = _mini(spark)
    totals = {r.team_id: (r.total_goals, r.wins) for r in rollups.team_edition_totals(apps).collect()}
    assert totals == {"A": (3, 1), "B": (3, 1), "C": (2, 2), "D": (1, 0)}
    opp = {r.team_id: r.opponent_avg_goals_scored for r in rollups.opponent_scoring(apps).collect()}
    assert opp == {"A": 1.0, "B": 1.5, "C": 0.5, "D": 1.5}
    sched = {r.team_id: r.schedule_difficulty for r in rollups.schedule_difficulty(apps).collect()}
    assert sched == {"A": 1.0, "B": 1.25, "C": 1.25, "D": 1.0}
    stages = {r.team_id: r.stage_label for r in rollups.stage_reached(apps).collect()}
    assert stages == {"A": "runnerup", "B": "runnerup", "C": "champion", "D": "runnerup"}


def test_opponent_scoring_equals_conceded_on_mirrored_rows(spark):
    apps = _mini(spark)
    opp = {r.team_id: r.opponent_avg_goals_scored for r in rollups.opponent_scoring(apps).collect()}
    conceded = {r.team_id: r.avg_conceded for r in rollups.team_edition_totals(apps).collect()}
    assert opp == conceded


def test_scope_drops_unlisted_women_and_copies(spark):
    base = dict(team_id="A", team_name="Team A", opponent_id="B", goals_for=1, goals_against=0,
                goal_differential=1, extra_time=0, penalty_shootout=0, knockout_stage=0)
    rows = [dict(base, appearance_id=1, tournament_id=T, match_id="M1"),
            dict(base, appearance_id=1, tournament_id=T, match_id="M1"),   # copy
            dict(base, appearance_id=2, tournament_id="WCX-Q1", match_id="M2"),  # unlisted, no year
            dict(base, appearance_id=3, tournament_id="WWX-1991", match_id="M3"),
            dict(base, appearance_id=4, tournament_id="WCX-2026", match_id="M4")]
    editions = men_editions(spark, [T, "WCX-2026"]).unionByName(
        make(spark, "tournaments", [dict(tournament_id="WWX-1991", gender="women", year=1991)]))
    kept = scope_rows(make(spark, "team_appearances", rows), editions, "appearance_id").collect()
    assert [(r.appearance_id, r.year) for r in kept] == [(1, 1970)]


def test_totals_skip_null_names_and_sum_nulls_to_zero(spark):
    rows = [dict(appearance_id=1, tournament_id=T, match_id="M1", team_id="A", team_name="Team A",
                 opponent_id="B", goals_for=2, goals_against=1, goal_differential=1,
                 extra_time=0, penalty_shootout=0, knockout_stage=0),
            dict(appearance_id=2, tournament_id=T, match_id=None, team_id="A", team_name=None,
                 opponent_id="B", goals_for=5, goals_against=0, goal_differential=5,
                 extra_time=0, penalty_shootout=0, knockout_stage=0)]
    apps = scope_rows(make(spark, "team_appearances", rows), men_editions(spark, [T]), "appearance_id")
    [row] = rollups.team_edition_totals(apps).collect()
    assert (row.total_goals, row.wins, row.matches_played, row.home_matches) == (2, 0, 1, 0)


def test_goal_profile_buckets(spark):
    def goal(i, minute, penalty=0, own=0, period="second half"):
        return dict(goal_id=i, tournament_id=T, match_id="M1", team_id="A", team_name="Team A",
                    minute_regulation=minute, match_period=period, own_goal=own, penalty=penalty)
    rows = [goal(1, 20, period="first half"), goal(2, 21, penalty=1, period="first half"),
            goal(3, 74), goal(4, 75), goal(5, 110, period="extra time, second half"),
            goal(6, 10, own=1, period="first half"), goal(6, 10, own=1, period="first half")]
    goals = scope_rows(make(spark, "goals", rows), men_editions(spark, [T]), "goal_id")
    [r] = rollups.goal_profile(goals).collect()
    assert (r.open_play_goals, r.pen_goals, r.late_goals, r.early_goals, r.et_goals,
            r.avg_goal_minute) == (4, 1, 2, 1, 1, 60.0)


def test_shootout_rates(spark):
    def kick(i, team, converted):
        return dict(kick_id=i, tournament_id=T, match_id="M1", team_id=team, team_name=team,
                    kick_order=i, converted=converted)
    rows = [kick(1, "A", 1), kick(2, "A", 1), kick(3, "A", 0), kick(4, "A", 1), kick(5, "A", None),
            kick(6, "B", None)]
    kicks = scope_rows(make(spark, "penalty_kicks", rows), men_editions(spark, [T]), "kick_id")
    got = {r.team_id: (r.pk_attempts, r.pk_rate) for r in rollups.shootout_stats(kicks).collect()}
    assert got == {"A": (4, 0.75), "B": (0, None)}


def test_odd_stage_names_and_unflagged_final(spark):
    base = dict(tournament_id=T, opponent_id="Z", goals_for=1, goals_against=1, goal_differential=0,
                extra_time=0, penalty_shootout=0, knockout_stage=1)
    rows = [dict(base, appearance_id=1, team_id="A", team_name="A", stage_name="Final"),
            dict(base, appearance_id=2, team_id="B", team_name="B", stage_name="play-off"),
            dict(base, appearance_id=3, team_id="C", team_name="C", stage_name=None),
            dict(base, appearance_id=4, team_id="D", team_name="D", stage_name="final"),
            dict(base, appearance_id=5, team_id="E", team_name="E", stage_name="final", win=0, lose=0)]
    apps = scope_rows(make(spark, "team_appearances", rows), men_editions(spark, [T]), "appearance_id")
    got = {r.team_id: r.stage_num for r in rollups.stage_reached(apps).collect()}
    assert got == {"A": 0, "B": 0, "C": 0, "D": 6, "E": 6}
