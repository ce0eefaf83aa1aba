"""Stock shared out and moved, orders taken in, and running totals, against plain walks over small made-up rows."""

import datetime
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shopkeep.operators.running import with_earlier_total
from shopkeep.plans.fulfilment import allocate, allocate_stock, monthly_order_intake, stock_transfers, transfers
from tests.helpers import duck
from tests.shopdata import write_shop

JANUARY = datetime.datetime(2024, 1, 1)


def test_earlier_totals_same_as_a_walk(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 1, 2]), rng.randrange(40), rng.choice([None, 3, 7])) for i in range(300)]
    frame = spark.createDataFrame(rows, "id bigint, key bigint, at bigint, n bigint")
    got = {r.id: r.earlier for r in with_earlier_total(frame, ["key"], ["at", "id"], "n", F.floor(F.col("at") / 7)).collect()}
    sums, want = defaultdict(int), {}
    for i, key, _, n in sorted(rows, key=lambda r: (r[2], r[0])):
        want[i] = sums[key]
        sums[key] += n or 0
    assert got == want


def test_lines_are_served_in_order_of_time(spark):
    rng = random.Random(6)
    lines = [(i, rng.choice([None, 1, 1, 1, 2]), rng.randrange(3), JANUARY + datetime.timedelta(minutes=rng.randrange(400)), rng.randrange(5))
             for i in range(300)]
    stock = {(1, 0): 150, (1, 1): 0, (2, 2): 9}
    got = allocate(
        spark.createDataFrame(lines, "line_id bigint, storehouse_id bigint, product_id bigint, at timestamp_ntz, units bigint"),
        spark.createDataFrame([(*k, v) for k, v in stock.items()], "storehouse_id bigint, product_id bigint, held bigint"),
    )
    left, want = dict(stock), set()
    for i, house, product, _, units in sorted(lines, key=lambda r: (r[3], r[0])):
        shipped = min(units, left.get((house, product), 0))
        if shipped:
            left[house, product] -= shipped
        want.add((i, house, shipped, units - shipped))
    assert {tuple(r) for r in got.collect()} == want and len(want) == 300


def test_stock_left_and_stock_shipped_add_up(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.001")
    shipped = allocate_stock(spark, folder, workdir).agg(F.sum("shipped")).first()[0]
    left = spark.read.parquet(f"{workdir}/stock_left").agg(F.sum("units")).first()[0]
    held = duck(folder).execute("SELECT sum(value) FROM storehouses_products WHERE value BETWEEN 0 AND 4294967295").fetchone()[0]
    assert shipped + left == held and shipped > 0


def check_transfers(moves, balance):
    sent, received, pairs = defaultdict(int), defaultdict(int), defaultdict(set)
    for product, giver, receiver, units in moves:
        assert units > 0 and (giver, receiver) not in pairs[product]
        sent[product, giver] += units
        received[product, receiver] += units
        pairs[product].add((giver, receiver))
    assert all(n <= balance[k] for k, n in sent.items()) and all(n <= -balance[k] for k, n in received.items())
    for product in {p for p, _ in balance}:
        surplus = sum(n for (p, _), n in balance.items() if p == product and n > 0)
        shortage = -sum(n for (p, _), n in balance.items() if p == product and n < 0)
        assert sum(n for (p, _), n in sent.items() if p == product) == min(surplus, shortage)
        part = {(0, a) for a, _ in pairs[product]} | {(1, b) for _, b in pairs[product]}
        assert len(pairs[product]) < max(len(part), 1)


def test_transfers_even_out_what_they_can(spark):
    rng = random.Random(7)
    balance = {(p, w): rng.randrange(-6, 7) for p in range(60) for w in range(rng.randrange(1, 9))}
    frame = spark.createDataFrame([(*k, n) for k, n in balance.items()], "product_id bigint, storehouse_id bigint, units bigint")
    check_transfers([tuple(r) for r in transfers(frame).collect()], balance)


def test_transfers_of_the_shop(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = duck(folder).execute("""
        WITH b AS (
            SELECT storehouse_id, product_id, value AS units FROM storehouses_products WHERE value BETWEEN 0 AND 4294967295
            UNION ALL
            SELECT storehouse_id, product_id, -total FROM orders_products JOIN (SELECT DISTINCT * FROM orders_storehouses) USING (order_id)
            WHERE total BETWEEN 0 AND 4294967295 AND created_at >= '2024-12-01' AND created_at < '2025-01-01')
        SELECT product_id, storehouse_id, CAST(sum(units) AS BIGINT) FROM b
        WHERE storehouse_id IN (SELECT id FROM storehouses) GROUP BY 1, 2""").fetchall()
    moves = [tuple(r) for r in stock_transfers(spark, folder).collect()]
    assert moves
    check_transfers(moves, {(p, w): n for p, w, n in rows})


def test_orders_wait_for_their_customer_and_products(spark, workdir):
    def month(n):
        return datetime.datetime(2024, n, 15)

    shop = write_shop(
        spark, f"{workdir}/shop",
        users=[{"id": 1, "created_at": month(1)}, {"id": 2, "created_at": month(3)}, {"id": 0, "created_at": month(1)}],
        products=[{"id": 7, "created_at": month(1)}, {"id": 8, "created_at": month(4)}, {"id": None, "created_at": month(6)}],
        shop_orders=[{"id": i, "user_id": u, "created_at": month(m)} for i, u, m in [(1, 1, 1), (1, 1, 1), (2, 2, 1), (3, 1, 2), (4, 0, 2), (5, 1, 3)]],
        orders_products=[{"id": i, "order_id": o, "product_id": p} for i, (o, p) in enumerate([(1, 7), (2, 7), (3, 7), (3, 8), (5, 9), (77, 7)])],
    )
    got = [(r.month.month, r.arrived, r.stored, r.lines, r.waiting) for r in monthly_order_intake(spark, shop, f"{workdir}/out").orderBy("month").collect()]
    assert got == [(1, 2, 1, 1, 1), (2, 2, 0, 0, 3), (3, 1, 1, 1, 3), (4, 0, 1, 2, 2), (6, 0, 0, 0, 2)]
    kept = {r.id: (r.stored and r.stored.month, len(r.lines)) for r in spark.read.parquet(f"{workdir}/out/orders").collect()}
    assert kept == {1: (1, 1), 2: (3, 1), 3: (4, 2), 4: (None, 0), 5: (None, 1)}
