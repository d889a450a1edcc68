"""Every named query runs on the odd copy of the tables (nulls, repeated
rows, repeated keys) and returns rows of a stable schema."""

from __future__ import annotations

import inspect

import pytest

from towerscope.plans import batch, streams


def _queries():
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[f"{module.__name__.rsplit('.', 1)[-1]}.{name}"] = fn
    return found


QUERIES = _queries()


def test_queries_found():
    assert len(QUERIES) >= 70


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_on_odd_tables(spark, odd, name):
    df = QUERIES[name](spark, odd)
    df.collect()
    assert len(set(df.columns)) == len(df.columns)
