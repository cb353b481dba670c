"""Every job with a DuckDB restatement returns the same rows as DuckDB over the same tables."""

import importlib

import pytest

from tests.helpers import assert_same_rows, data_dir, duck

MODULES = ["projection", "log", "mutations", "reports", "summaries", "audits", "authors", "streaming", "recovery", "search"]


def _cases():
    cases = []
    for name in MODULES:
        module = importlib.import_module(f"eventfold.jobs.{name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_") and not attr.endswith("_EXACT_SQL"):
                job = attr[:-4].lower()
                if getattr(getattr(module, job, None), "__module__", None) == module.__name__:
                    cases.append(pytest.param(module, job, attr, id=job))
    return cases


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("module,job,sql", _cases())
def test_job_matches_sql(spark, scale, module, job, sql):
    folder, con = scale
    assert_same_rows(getattr(module, job)(spark, folder), con.sql(getattr(module, sql)).df())
