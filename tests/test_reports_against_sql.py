"""Every report that has a SQL statement returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

import pytest

from mailtrail.plans import report_sql, reports
from tests.conftest import duck, duck_rows, scale_dir, spark_rows

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(report_sql)
    if name.endswith("_SQL") and hasattr(reports, name[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", PAIRS)
def test_report_matches_sql(spark, folder, con, name):
    got = spark_rows(getattr(reports, name)(spark, folder))
    want = duck_rows(con, getattr(report_sql, name.upper() + "_SQL"))
    assert len(got) == len(want)
    assert got == want
