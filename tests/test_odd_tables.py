"""Every job runs over the odd tables (NULLs, repeated rows, repeated keys) with distinct column names."""

import inspect
import os

import pytest

from shopkeep.plans import (
    customers,
    estimates,
    forecast,
    fulfilment,
    integrity,
    loads,
    maintenance,
    merging,
    orders,
    prices,
    recommend,
    reviews,
    sections,
    shop_reports,
    snapshot,
    stock,
    storage,
    views,
)
from shopkeep.sources import tables
from shopkeep.streaming import jobs

MODULES = [customers, estimates, integrity, loads, maintenance, orders, recommend, reviews, sections, shop_reports,
           stock, storage, views, tables, jobs, forecast, merging, snapshot, fulfilment, prices]
JOBS = [
    f
    for m in MODULES
    for _, f in inspect.getmembers(m, inspect.isfunction)
    if f.__module__ == m.__name__
    and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
    and all(p.default is not inspect.Parameter.empty for p in list(inspect.signature(f).parameters.values())[2:])
]


def test_every_job_is_found():
    assert len(JOBS) >= 80


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in JOBS])
def test_job_runs_on_odd_tables(spark, data_root, job):
    result = job(spark, os.path.join(data_root, "odd"))
    result.collect()
    assert result.columns and len(set(result.columns)) == len(result.columns)
