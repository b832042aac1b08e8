"""Jobs against the DuckDB SQL that states their result, on the sf0.01 tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tradesift import jobs, sql

ORDERED = {"rejections_by_reason", "active_notional_by_currency", "active_notional_after_build"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.available())
def test_job_matches_its_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, sql.load(name), tables_dir, ordered=name in ORDERED)
