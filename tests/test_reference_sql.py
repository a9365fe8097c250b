"""Every job that has reference SQL returns the same rows and columns."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duck_rows, same_rows
from tourneycast import jobs
from tourneycast.reference_sql import all_sql

SQL = all_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    """sf0.01 and the small tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables next to the scale-factor folders")
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(folder, SQL[name])
    assert df.columns == cols
    assert same_rows([tuple(r) for r in df.collect()], expected)
