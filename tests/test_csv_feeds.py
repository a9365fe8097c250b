"""Headed CSV feeds: exact round trip, header binding, missing values, quarantine."""

from __future__ import annotations

from tests.helpers import make
from tourneycast.sources.csv_feeds import ingest_csv, ingest_feeds
from tourneycast.sources.tables import SCHEMAS


def _kick(kid, converted, name="Team A"):
    return dict(kick_id=kid, tournament_id="WCX-1990", match_id="M1", team_id="A",
                team_name=name, kick_order=kid, converted=converted)


def test_round_trip_through_csv(spark, tmp_path):
    rows = [_kick(1, 1), _kick(2, 0, name='Côte "d" Ivoire, Rep.'), _kick(3, None), _kick(4, 1, name=" Two\nlines, one name ")]
    table = make(spark, "penalty_kicks", rows)
    path = str(tmp_path / "kicks_csv")
    (table.write.option("header", True).option("nullValue", "NaN").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    got = ingest_csv(spark, path, "penalty_kicks")
    assert got.loaded.columns == list(SCHEMAS["penalty_kicks"])
    assert sorted(map(tuple, got.loaded.collect()), key=str) == sorted(
        map(tuple, table.collect()), key=str)
    assert got.quarantined.count() == 0


def test_header_binding_missing_text_and_quarantine(spark, tmp_path):
    cols = list(SCHEMAS["penalty_kicks"])
    header = ["note"] + cols[::-1]             # reordered, with an extra column
    lines = [",".join(header)]

    def line(values: dict, note="x"):
        return ",".join([note] + [values[c] for c in cols[::-1]])
    base = {c: "" for c in cols}
    base.update(kick_id="1", tournament_id="WCX-1990", match_id="M1", team_id="A",
                team_name="Team A", kick_order="1", converted="1", recorded_at="NaN")
    lines.append(line(base))
    lines.append(line(dict(base, kick_id="2", converted="NaN")))               # missing value
    lines.append(line(dict(base, kick_id="3", converted="yes")))               # not an int
    lines.append(line(dict(base, kick_id="4", team_name='"Korea, South"')))    # quoted comma
    path = tmp_path / "kicks.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")

    got = ingest_csv(spark, str(path), "penalty_kicks")
    loaded = {r.kick_id: r for r in got.loaded.collect()}
    assert sorted(loaded) == [1, 2, 4]
    assert loaded[1].converted == 1 and loaded[2].converted is None
    assert loaded[4].team_name == "Korea, South"
    bad = got.quarantined.collect()
    assert [(r.table_name, r.reason) for r in bad] == [("penalty_kicks", "converted is not int: yes")]
    report = ingest_feeds(spark, {"penalty_kicks": str(path)}, str(tmp_path / "out")).first()
    assert (report.rows_read, report.rows_loaded, report.rows_quarantined) == (4, 3, 1)


def test_quoted_header_and_truncated_line(spark, tmp_path):
    from tourneycast.sources.csv_feeds import ingest_csv
    from tourneycast.sources.tables import SCHEMAS
    columns = list(SCHEMAS["penalty_kicks"])
    good = ["" for _ in columns]
    good[columns.index("kick_id")] = "5"
    path = tmp_path / "kicks.csv"
    path.write_text(",".join(f'"{c}"' for c in columns) + "\n" + ",".join(good) + "\n6,WCX-1990\n")
    got = ingest_csv(spark, str(path), "penalty_kicks")
    assert [r.kick_id for r in got.loaded.collect()] == [5]
    assert [(r.raw_text, "wrong number of fields" in r.reason) for r in got.quarantined.collect()] == [("6,WCX-1990", True)]


def test_refused_record_keeps_the_text_of_all_its_lines(spark, tmp_path):
    columns = ["converted", "team_name", *(c for c in SCHEMAS["penalty_kicks"] if c not in ("converted", "team_name"))]
    path = tmp_path / "kicks.csv"
    rest = "," * (len(columns) - 2)
    path.write_text(",".join(columns) + f'\nmaybe,"Team\nA"{rest}\n1,"Team\nB"{rest}\n')
    got = ingest_csv(spark, str(path), "penalty_kicks")
    assert [r.team_name for r in got.loaded.collect()] == ["Team\nB"]
    assert [(r.reason, r.raw_text) for r in got.quarantined.collect()] == [("converted is not int: maybe", f'maybe,"Team\nA"{rest}')]
