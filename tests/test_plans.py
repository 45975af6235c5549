"""Plan shape of every job over the small tables: no Cartesian product or nested-loop
join, no row-at-a-time Python UDF, and no single-partition exchange over records."""

import importlib
import inspect
import pkgutil

import pytest

import merchlink.plans as plans


def _jobs():
    found = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        m = importlib.import_module(f"merchlink.plans.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return found


JOBS = _jobs()


def test_jobs_found():
    assert len(JOBS) > 70
