"""Taste groups and return forecasts: the quality they promise, and small made-up cases."""

import datetime
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopkeep.plans.forecast import customer_return_forecast, return_probabilities
from shopkeep.plans.taste import customer_taste_groups, tastes
from shopkeep.sources.tables import Shop
from tests.shopdata import write_shop

ORDERS = "id bigint, user_id bigint, created_at timestamp_ntz"


def spread(points, groups):
    centres = {g: points[groups == g].mean(axis=0) for g in set(groups)}
    return sum(((points[groups == g] - c) ** 2).sum() for g, c in centres.items()), centres


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_groups_are_tighter_than_favourite_sections(spark, data_root, workdir, size):
    folder = os.path.join(data_root, size)
    group = {r.user_id: r.group_id for r in customer_taste_groups(spark, folder, out=workdir).collect()}
    shop = Shop(spark, folder)
    customers, sections = tastes(shop.purchases, shop.products)
    rows = customers.collect()
    assert set(group) == {r.user_id for r in rows} and set(group.values()) == set(range(1, 9))
    points, own = np.array([r.taste for r in rows]), np.array([group[r.user_id] for r in rows])
    error, centres = spread(points, own)
    favourite = points.argmax(axis=1)
    common = [s for s, _ in sorted(Counter(favourite.tolist()).items(), key=lambda x: (-x[1], x[0]))[:7]]
    assert error <= spread(points, np.array([common.index(f) if f in common else 7 for f in favourite]))[0]
    distances = np.stack([((points - centres[g]) ** 2).sum(axis=1) for g in range(1, 9)], axis=1)
    assert (distances[np.arange(len(own)), own - 1] > distances.min(axis=1) + 1e-12).mean() <= 0.01
    listed = defaultdict(float)
    for r in spark.read.parquet(f"{workdir}/groups").collect():
        assert r.customers == (own == r.group_id).sum() and r.section_id in sections
        listed[r.group_id] += r.mean_share
    assert all(abs(total - 1) < 1e-9 for total in listed.values())


def test_few_tastes_make_few_groups(spark, workdir):
    products = [{"id": i, "catalog_id": c} for i, c in [(1, 5), (2, 6), (3, None)]]
    bought = [(1, 1), (2, 1), (3, 2), (4, 3), (5, 1), (5, 2), (5, 3), (6, 1), (6, 2), (6, 3), (7, 99)]
    purchases = [{"id": i, "user_id": u, "product_id": p, "pickup_point_id": 1} for i, (u, p) in enumerate(bought)]
    shop = write_shop(spark, f"{workdir}/shop", products=products, purchases=purchases)
    group = {r.user_id: r.group_id for r in customer_taste_groups(spark, shop, out=f"{workdir}/out").collect()}
    assert set(group) == {1, 2, 3, 4, 5, 6}
    assert group[1] == group[2] and group[5] == group[6] and len(set(group.values())) == 4
    empty = write_shop(spark, f"{workdir}/empty")
    assert customer_taste_groups(spark, empty, out=f"{workdir}/none").collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_return_forecast_beats_plain_ones(spark, data_root, workdir, size):
    got = customer_return_forecast(spark, os.path.join(data_root, size), out=workdir).collect()
    assert len({r.user_id for r in got}) == len(got) and all(0 <= r.probability <= 1 for r in got)
    errors = spark.read.parquet(f"{workdir}/errors").first()
    assert errors.forecast_error < errors.same_for_all_error < errors.repeating_error


def test_return_forecast_ignores_later_orders_and_copies(spark):
    def at(month):
        return datetime.datetime(2024, month, 3)

    known = [(i, i % 9, at(1 + i * 7 % 11)) for i in range(60)]
    later = [(100 + i, i, at(12)) for i in range(20)]
    a, b = (
        {r.user_id: r.probability for r in return_probabilities(spark.createDataFrame(rows, ORDERS), "2024-12-01").collect()}
        for rows in (known, known + known[:30] + later)
    )
    assert set(a) == set(b) == set(range(9)) and all(abs(a[u] - b[u]) < 1e-9 for u in a)
    new = spark.createDataFrame([(1, 1, at(11)), (2, 2, at(11))], ORDERS)
    assert {tuple(r) for r in return_probabilities(new, "2024-12-01").collect()} == {(1, 0.5), (2, 0.5)}
    assert return_probabilities(new, "2024-11-01").collect() == []
