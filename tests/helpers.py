"""Comparison helpers for Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb

TABLES = ["tournaments", "teams", "matches", "team_appearances", "goals",
          "penalty_kicks", "forecast_roster"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    na = sorted(repr(tuple(_norm(x) for x in r)) for r in a)
    nb = sorted(repr(tuple(_norm(x) for x in r)) for r in b)
    if na == nb:
        return True
    # Allow last-digit float differences from summation order.
    if len(na) != len(nb):
        return False
    def key(r):
        return tuple(x for x in r if not isinstance(x, float))
    sa = sorted((tuple(r) for r in a), key=lambda r: repr(key(r)))
    sb = sorted((tuple(r) for r in b), key=lambda r: repr(key(r)))
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
                if any(not math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9) for p, q in zip(x, y)):
                    return False
            elif x != y:
                return False
    return True


def make(spark, table: str, rows: list[dict]):
    """A typed feed DataFrame from dicts; columns not given are null."""
    from pyspark.sql.types import StructType

    from tourneycast.sources.tables import SCHEMAS
    schema = StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in SCHEMAS[table].items()))
    cols = list(SCHEMAS[table])
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def men_editions(spark, ids: list[str]):
    """A tournaments table listing each id as a men's edition of its year."""
    rows = []
    for tid in ids:
        year = int(tid.split("-")[-1])
        rows.append({"tournament_id": tid, "tournament_name": tid, "competition_code": tid[:3],
                     "gender": "men", "year": year})
    return make(spark, "tournaments", rows)
