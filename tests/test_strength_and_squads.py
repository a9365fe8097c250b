"""Ratings, scorers and feature shifts on hand-worked cases and against their own equations."""

from __future__ import annotations

import math

import pytest

from tests.helpers import make
from tourneycast import jobs
from tourneycast.operators.ratings import team_strength_ratings
from tourneycast.operators.squads import squad_scoring_features


def _result(k: int, team: str, other: str, goals: int) -> dict:
    return dict(appearance_id=k, tournament_id="WCX-1990", team_id=team, opponent_id=other, goals_for=goals)


def test_one_match_gives_the_golden_ratio(spark):
    got = {r.team_id: r for r in team_strength_ratings(make(spark, "team_appearances", [_result(1, "A", "B", 3), _result(2, "B", "A", 0)])).collect()}
    assert (got["A"].matches, round(got["A"].attack, 4), round(got["A"].concede, 4)) == (1, 1.5616, 0.6180)
    assert (round(got["B"].attack, 4), round(got["B"].concede, 4)) == (0.6180, 1.5616)


def test_a_team_seen_only_as_opponent_and_no_rows(spark):
    got = {r.team_id: r for r in team_strength_ratings(make(spark, "team_appearances", [_result(1, "A", "B", 1)])).collect()}
    assert (got["B"].matches, got["B"].attack, got["A"].concede) == (0, 1.0, 1.0)
    assert math.isclose(got["A"].attack * (1 + got["B"].concede), 2, rel_tol=1e-8)
    assert team_strength_ratings(make(spark, "team_appearances", [])).count() == 0


def test_steps_do_not_multiply_the_size_that_the_planner_expects(spark):
    rows = [_result(k, a, b, k % 4) for k, (a, b) in enumerate(["AB", "BA", "AC", "CB", "CD", "DA"])]
    ratings = team_strength_ratings(make(spark, "team_appearances", rows))
    size = ratings._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert len(str(size)) < 60


def test_ratings_satisfy_both_equations(spark, sf001):
    got = {r.team_id: r for r in jobs.team_strength_ratings(spark, sf001).collect()}
    met, faced, scored, allowed = ({t: 1.0 for t in got} for _ in range(4))
    for r in jobs.edition_scope(spark, sf001).select("team_id", "opponent_id", "goals_for").collect():
        met[r.team_id] += got[r.opponent_id].concede
        faced[r.opponent_id] += got[r.team_id].attack
        scored[r.team_id] += r.goals_for
        allowed[r.opponent_id] += r.goals_for
    for team, r in got.items():
        assert math.isclose(r.attack * met[team], scored[team], rel_tol=1e-8)
        assert math.isclose(r.concede * faced[team], allowed[team], rel_tol=1e-8)
    assert sum(r.attack for r in got.values()) == pytest.approx(sum(r.concede for r in got.values()), rel=1e-7)


def test_scorers_bring_goals_of_earlier_years_only(spark):
    goals = [("X-1990", 1990, "A", "p"), ("X-1990", 1990, "A", "p"), ("Y-1990", 1990, "B", "p"), ("X-1994", 1994, "B", "p"),
             ("X-1994", 1994, "B", "q"), ("X-1994", 1994, "B", None)]
    rows = spark.createDataFrame([(k, t, y, team, who, 0) for k, (t, y, team, who) in enumerate(goals)],
                                 "goal_id int, tournament_id string, year int, team_id string, player_id string, own_goal int")
    got = {(r.tournament_id, r.team_id): tuple(r)[3:] for r in squad_scoring_features(rows).collect()}
    assert got == {("X-1990", "A"): (2, 1, 2, 1.0, 0, 0), ("Y-1990", "B"): (1, 1, 1, 1.0, 0, 0), ("X-1994", "B"): (2, 2, 1, 0.5, 1, 3)}


def test_feature_shift(spark, sf0001):
    got = {r.feature: r for r in jobs.feature_shift_report(spark, sf0001).collect()}
    assert sorted(r.position for r in got.values()) == list(range(1, 33))
    assert (got["year"].forecast_mean, got["year"].forecast_std, got["hist_consistency"].forecast_zero_share) == (2026, 0, 1)
    train = [float(r.hist_wins) for r in jobs.history_features(spark, sf0001).collect()]
    mean = sum(train) / len(train)
    assert math.isclose(got["hist_wins"].train_mean, mean)
    deviation = math.sqrt(sum((x - mean) ** 2 for x in train) / (len(train) - 1))
    assert math.isclose(got["hist_wins"].shift, (got["hist_wins"].forecast_mean - mean) / deviation, rel_tol=1e-9)
