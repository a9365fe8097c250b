"""Roster entries linked to team ids, on hand-worked cases and by brute force."""

from __future__ import annotations

from collections import Counter

from tests.helpers import make
from tourneycast import jobs
from tourneycast.operators.roster import roster_team_link
from tourneycast.sources.tables import open_feeds


def test_names_codes_and_ambiguity(spark):
    teams = make(spark, "teams", [
        dict(team_id="1", team_name="Österland", team_code="OST", former_names=["Old Land"]),
        dict(team_id="2", team_name="Twin", team_code="TWA"),
        dict(team_id="3", team_name="Twin", team_code="TWB", former_names=[]),
        dict(team_id="3", team_name="Twin", team_code="TWB", former_names=[])])
    wanted = [("  öSTERLAND ", "OST"), ("old land", None), ("Twin", "TWB"), ("Twin", None),
              ("Nobody", "TWA"), ("Österland", "TWA"), (None, None), ("O sterland", "ost")]
    roster = make(spark, "forecast_roster", [dict(row_pos=i, team_name=n, team_code=c) for i, (n, c) in enumerate(wanted)])
    got = {r.row_pos: (r.team_id, r.matched_on, r.candidates) for r in roster_team_link(roster, teams).collect()}
    assert got == {0: ("1", "both", 1), 1: ("1", "name", 1), 2: ("3", "both", 1), 3: (None, None, 2),
                   4: ("2", "code", 1), 5: (None, None, 2), 6: (None, None, 0), 7: (None, None, 0)}


def test_equals_brute_force(spark, sf001):
    feeds = open_feeds(spark, sf001)
    fold = lambda name: name.strip(" ").upper().lower()
    teams = [(t.team_id, {fold(n) for n in [t.team_name, *(t.former_names or [])] if n}, t.team_code)
             for t in feeds.teams.collect()]
    want = Counter()
    for r in feeds.roster.collect():
        name = {i for i, names, _ in teams if r.team_name and fold(r.team_name) in names}
        code = {i for i, _, c in teams if c is not None and c == r.team_code}
        fits = name & code or name | code
        how = "both" if name & code else "name" if name else "code"
        one = len(fits) == 1
        want[(r.row_pos, r.entry_id, min(fits) if one else None, how if one else None, len(fits))] += 1
    assert Counter(tuple(r) for r in jobs.roster_team_link(spark, sf001).collect()) == want
