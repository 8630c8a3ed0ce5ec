"""Every batch job equals its expected SQL, run in DuckDB over the same tables."""

import os

import pytest

from postlens.plans import jobs
from postlens.plans import expected_sql as R
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(R) if n.endswith("_SQL"))
ORDERED = {"order_matches"}


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [f"{base}/sf0.001", f"{base}/odd"] if os.path.isdir(f"{base}/odd") else [f"{base}/sf0.001"]


@pytest.fixture(scope="module", params=_folders())
def tables(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_sql(con, getattr(R, name.upper() + "_SQL"))
    assert diff(got, want, name in ORDERED) is None, diff(got, want, name in ORDERED)
