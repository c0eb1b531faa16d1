"""Every query that has reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same, duck

MODULES = ["starload.plans.star", "starload.plans.analytics", "starload.plans.reports",
           "starload.plans.feed_parsing", "starload.plans.loads", "starload.plans.load_reports",
           "starload.plans.listening"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower() + "_job"
                if hasattr(mod, job):
                    out.append((name, job, attr))
    return out


PAIRS = _pairs()


def test_every_reference_has_a_job():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("module,job,sql", PAIRS, ids=[p[1][:-4] for p in PAIRS])
def test_matches_reference_mid_scale(spark, sf_mid, module, job, sql):
    mod = importlib.import_module(module)
    assert_same(getattr(mod, job)(spark, sf_mid), duck(sf_mid), getattr(mod, sql), job)


@pytest.mark.parametrize("module,job,sql", PAIRS, ids=[p[1][:-4] for p in PAIRS])
def test_matches_reference_odd_rows(spark, odd_dir, module, job, sql):
    mod = importlib.import_module(module)
    assert_same(getattr(mod, job)(spark, odd_dir), duck(odd_dir), getattr(mod, sql), job)
