"""Every catalogued query against its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from storefront.plans.catalog import QUERIES
from storefront.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CHECKED = [n for n in reference_sql_names() if n in QUERIES]


_CONNECTIONS: dict[str, object] = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


def _check(spark, folder, name):
    con = _con(folder)
    got = QUERIES[name](spark, folder)
    want = con.execute(reference_sql(name))
    want_cols = [d[0] for d in want.description]
    assert got.columns == want_cols
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, reference_sql(name)))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference(spark, sf_dir, name):
    _check(spark, sf_dir, name)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The odd tables carry NULLs, repeated rows and repeated keys."""
    _check(spark, odd_dir, name)
