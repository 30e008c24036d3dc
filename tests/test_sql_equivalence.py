"""Every job that has an SQL statement of its result returns exactly what DuckDB returns for it."""

import pytest

from headline_engine.plans import analysis, ingest, marts, refinement, streams, warehouse
from headline_engine.plans.oracles import ORACLES
from tests.compare import assert_same, duckdb_rows

MODULES = [marts, refinement, analysis, ingest, streams, warehouse]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    got = job(name)(spark, tables_dir)
    want = duckdb_rows(tables_dir, ORACLES[name])
    assert_same(got.collect(), want)
