"""Scalar helpers on hand-picked values, including boundaries and odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tourneycast import functions as fn


def _one(spark, expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_count_round_clamps_and_rounds_half_even(spark):
    assert _one(spark, fn.count_round, [-1.2, 0.5, 2.5, 3.5], "double") == [0, 0, 2, 4]


def test_row_id_hashes_utf8_names(spark):
    assert _one(spark, fn.row_id, ["Alpha", "Curaçao"], "string") == [
        "ROW_6132295FCF55", "ROW_9DC527B1D62A"]


def test_edition_year_takes_first_four_digit_run(spark):
    assert _one(spark, fn.edition_year, ["U20ABCDE-1990", "ABC-Q1", "X-2022", None], "string") == [
        1990, None, 2022, None]


def test_era_bins_are_right_closed(spark):
    assert _one(spark, fn.era_bin, [1930, 1970, 1971, 1990, 2006, 2007, 2030], "int") == [
        0, 0, 1, 1, 2, 3, 3]


def test_era_bin_fails_outside_range(spark):
    with pytest.raises(Exception):
        _one(spark, fn.era_bin, [2031], "int")


def test_stage_ordinal_is_exact(spark):
    names = ["group stage", "final round", "round of 16", "quarter-finals", "semi-final",
             "third-place match", "final", "Final", "play-off", None]
    assert _one(spark, fn.stage_ordinal, names, "string") == [0, 1, 2, 3, 4, 5, 6, 0, 0, 0]


def test_extra_time_search_is_case_sensitive(spark):
    got = _one(spark, fn.is_extra_time, ["extra time, first half", "Extra Time", None], "string")
    assert got == [True, False, None]
