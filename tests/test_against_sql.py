"""Each job with an independent SQL statement returns the same rows as DuckDB over the same tables."""

import importlib
import os

import duckdb
import pytest

from compare import assert_same_rows
from tempora.jobs.duckdb_sql import STATEMENTS
from tempora.sources.tables import FEED_NAMES

JOB_MODULES = ["market", "operations", "quality", "statements", "reference", "research", "staging", "pipeline",
               "comparisons", "audits", "studies"]


def _job(name):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"tempora.jobs.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


# Two scales, and a small copy with NULLs, repeated rows and repeated keys.
DATASETS = ["sf0.01", "odd", "sf0.1"]


@pytest.fixture(scope="module", params=DATASETS)
def sf_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sf_dir, duck, name):
    df = _job(name)(spark, sf_dir)
    actual = [tuple(r) for r in df.collect()]
    cur = duck.execute(STATEMENTS[name])
    got_cols = [d[0] for d in cur.description]
    expected_rows = cur.fetchall()
    order = [got_cols.index(c) for c in df.columns]
    expected = [tuple(r[i] for i in order) for r in expected_rows]
    assert_same_rows(actual, expected, df.columns)
