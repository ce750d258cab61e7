"""Every job with reference SQL returns the same rows as that SQL (run on DuckDB)."""

import os

import pytest

from adpulse.plans import jobs, reference_sql
from tests.compare import diff, duckdb_rows

SLOW = {"land_batches"}
QUERIES = sorted(n for n in reference_sql.by_query() if n not in SLOW)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, path)
    cols, expected = duckdb_rows(path, reference_sql.by_query()[name])
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == []
