"""Queries over the folder with nulls, repeated rows and repeated keys, against reference SQL.

Builders of star tables are left out here: that folder holds null names and
play times that a star insert must reject, which tests of the guards cover.
"""

import os

import pytest

from tests.conftest import bag, duck
from tests.test_reference_sql import CASES

FAILS_BY_DESIGN = {
    "build_users", "build_songs", "build_artists", "append_rows", "write_replicated", "write_colocated",
    "load_star",
}


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(set(CASES) - FAILS_BY_DESIGN))
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    got = bag(job(spark, odd).collect())
    want = bag(duck(odd).execute(sql).fetchall())
    assert got == want, f"{name}: only in Spark {list((got - want).items())[:3]}, only in SQL {list((want - got).items())[:3]}"


@pytest.mark.parametrize("name", sorted(FAILS_BY_DESIGN))
def test_star_inserts_reject_odd_rows(spark, odd, name):
    job, _ = CASES[name]
    with pytest.raises(Exception, match="null in required column"):
        job(spark, odd).collect()
