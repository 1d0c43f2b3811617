"""Every query that has expected-result SQL returns the same rows as that SQL run by DuckDB.

The comparison ignores row order (ordered queries are checked in their own tests) and treats -0.0 as 0.0.
Both the regular tables and the odd tables (nulls, repeated rows and keys) are used.
"""

from __future__ import annotations

import math

import pytest
from conftest import data_dir, duck_for, rows_of

from skyledger import expected_sql
from skyledger.plans import jobs

SQL = expected_sql.statements()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_for(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, folder, duck, name):
    got = rows_of(getattr(jobs, name)(spark, folder).collect())
    want = rows_of(duck.execute(SQL[name]).fetchall())
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if not same(g, w)]
    assert not mismatches, mismatches[:3]


def same(a, b) -> bool:
    """Equal, except that unrounded doubles may differ in their last bits."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b
