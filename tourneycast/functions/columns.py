"""Column expressions shared by every job.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Men's editions that form the history: 1930, 1934, 1938, then every fourth
# year from 1950 to 2022 (no editions in 1942 and 1946).
IN_SCOPE_YEARS: tuple[int, ...] = (1930, 1934, 1938) + tuple(range(1950, 2023, 4))
IN_SCOPE_GENDER = "men"

# Stage name (exact spelling) -> ordinal. Anything else, or null, is 0.
STAGE_ORDINALS: dict[str, int] = {
    "group stage": 0,
    "second group stage": 1,
    "final round": 1,
    "round of 16": 2,
    "quarter-final": 3,
    "quarter-finals": 3,
    "semi-final": 4,
    "semi-finals": 4,
    "third-place match": 5,
    "final": 6,
}

# Ordinal 0..6 -> stage label.
STAGE_LABELS: tuple[str, ...] = (
    "group", "roundof32", "roundof16", "qf", "sf", "runnerup", "champion",
)

CHAMPION_ORDINAL = 6
RUNNER_UP_ORDINAL = 5
FINAL_STAGE_NAME = "final"

# Right-closed era bins: (0, 1970] -> 0, (1970, 1990] -> 1,
# (1990, 2006] -> 2, (2006, 2030] -> 3.
ERA_UPPER_EDGES: tuple[int, ...] = (1970, 1990, 2006, 2030)
ERA_LOWER_BOUND = 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edition_year(tournament_id: Column | str) -> Column:
    """First run of four ASCII digits in the id, as int; null when absent."""
    digits = F.regexp_extract(_col(tournament_id), r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def stage_ordinal(stage_name: Column | str) -> Column:
    """Exact, case-sensitive stage name -> ordinal; unknown and null give 0."""
    name = _col(stage_name)
    expr = None
    for label, num in STAGE_ORDINALS.items():
        if num == 0:
            continue
        expr = (F.when(name == label, F.lit(num)) if expr is None
                else expr.when(name == label, F.lit(num)))
    return expr.otherwise(F.lit(0)).cast("int")


def stage_label(ordinal: Column | str) -> Column:
    """Ordinal 0..6 -> label; anything else gives null."""
    num = _col(ordinal)
    expr = None
    for i, label in enumerate(STAGE_LABELS):
        expr = (F.when(num == i, F.lit(label)) if expr is None
                else expr.when(num == i, F.lit(label)))
    return expr


def era_bin(year: Column | str) -> Column:
    """Right-closed era bins; a year outside 1..2030 (or null) fails the job."""
    y = _col(year)
    expr = F.when(y.isNull() | (y < ERA_LOWER_BOUND) | (y > ERA_UPPER_EDGES[-1]),
                  F.raise_error(F.concat(F.lit("year outside era bins: "),
                                         F.coalesce(y.cast("string"), F.lit("null")))))
    for i, edge in enumerate(ERA_UPPER_EDGES):
        expr = expr.when(y <= edge, F.lit(i))
    return expr.cast("int")


def is_extra_time(match_period: Column | str) -> Column:
    """Case-sensitive search for 'extra time' in the period text."""
    return _col(match_period).contains("extra time")


def guarded_rate(numerator: Column | str, count: Column | str) -> Column:
    """numerator / max(count, 1)."""
    return _col(numerator) / F.greatest(_col(count), F.lit(1))


def debut_flag(prior_count: Column | str) -> Column:
    """1 when the team has no earlier edition, else 0."""
    return (F.coalesce(_col(prior_count), F.lit(0)) == 0).cast("int")


def recency_blend(last: Column | str, mean: Column | str) -> Column:
    """(2 x last + mean) / 3; nulls propagate."""
    return (_col(last) * 2 + _col(mean)) / 3


def count_round(x: Column | str) -> Column:
    """Clamp at 0, round half to even, cast to int."""
    return F.bround(F.greatest(_col(x).cast("double"), F.lit(0.0)), 0).cast("int")


def row_id(name: Column | str) -> Column:
    """'ROW_' + first 12 hex digits, upper case, of MD5 of the UTF-8 name."""
    return F.concat(F.lit("ROW_"),
                    F.upper(F.substring(F.md5(F.encode(_col(name), "UTF-8")), 1, 12)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields null instead of failing on a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
