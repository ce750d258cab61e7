"""A full build publishes all 18 results with the row counts their SQL gives."""

import os

from adpulse.plans import jobs, reference_sql
from tests.compare import diff, duckdb_rows


def test_build_models_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = [tuple(r) for r in jobs.build_models(spark, folder).collect()]
    _, expected = duckdb_rows(folder, reference_sql.BUILD_MODELS)
    assert diff(got, expected) == []
