"""Mended appearances on hand-worked rows, and mended twice."""

from __future__ import annotations

from datetime import date

from tests.helpers import make
from tourneycast import jobs
from tourneycast.operators.mending import mended_appearances
from tourneycast.sources.tables import open_feeds, typed

DAY = date(2022, 12, 18)


def test_gaps_and_misspellings_are_mended(spark):
    match = {"match_id": "M1", "tournament_id": "WC-2022", "match_date": DAY, "stage_name": "final", "home_team_id": "T1",
             "away_team_id": "T2", "home_team_name": "Reds", "away_team_name": "Blues", "home_team_score": 3,
             "away_team_score": 3, "extra_time": 1, "penalty_shootout": 1, "home_team_score_penalties": 4,
             "away_team_score_penalties": 2}
    level = match | {"match_id": "M2", "match_date": date(2022, 12, 1), "penalty_shootout": 0, "home_team_score_penalties": 0,
                     "away_team_score_penalties": 0}
    twice = [level | {"match_id": m, "match_date": date(2022, 12, 2)} for m in ("M3", "M4")]
    row = {"appearance_id": 1, "tournament_id": "WC-2022", "match_date": DAY, "team_id": "T2", "opponent_id": "T1",
           "team_name": "Bluse", "group_name": "kept", "result": "win", "win": 1}
    apps = make(spark, "team_appearances", [
        row, row, row | {"appearance_id": 2, "match_id": "M2", "penalties_for": 5},
        row | {"appearance_id": 3, "match_date": date(2022, 12, 2)},          # two matches on that day
        row | {"appearance_id": 4, "match_id": "M1", "opponent_id": "T9"}])   # not the teams of M1
    teams = make(spark, "teams", [{"team_id": "T2", "team_code": "BLU"}])
    got = {r.appearance_id: r for r in mended_appearances(apps, make(spark, "matches", [match, level, *twice]), teams).collect()}
    assert sorted(got) == [1, 2, 3, 4] and [got[i].matched for i in range(1, 5)] == [True, True, False, False]
    final = got[1]
    assert (final.match_id, final.stage_name, final.team_name, final.opponent_name) == ("M1", "final", "Blues", "Reds")
    assert (final.result, final.win, final.lose, final.draw, final.penalties_for) == ("lose", 0, 1, 0, 2)
    assert final.group_name == "kept" and "group_name" not in final.changed and final.changed == sorted(final.changed)
    assert got[2].result == "draw" and got[2].penalties_for is None
    assert got[3].changed == got[4].changed == ["team_code"] and got[3].team_name == "Bluse"


def test_mended_rows_stay_as_they_are(spark, sf0001):
    feeds = open_feeds(spark, sf0001)
    once = jobs.mended_appearances(spark, sf0001)
    again = mended_appearances(typed(once, "team_appearances"), feeds.matches, feeds.teams)
    assert once.filter("size(changed) > 0").count() > 0 and again.filter("size(changed) > 0").count() == 0
