"""Every job with reference SQL returns the same rows as that SQL.

Run on the sf0.01 tables and on the small tables with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from marketfold.plans.catalog import JOBS
from marketfold.plans.reference_sql import ORACLE_SQL

from compare import assert_same, duckdb_result

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = JOBS[name](spark, root)
    want = duckdb_result(root, ORACLE_SQL[name])
    assert_same(got, want, f"{name}@{folder}")
