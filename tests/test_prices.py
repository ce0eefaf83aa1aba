"""Price periods on small logs, checked by hand and against a plain walk over the log."""

import datetime
import decimal
import random

from shopkeep.plans.prices import price_periods

SCHEMA = "id bigint, product_id bigint, price decimal(11,2), changed_at timestamp_ntz"


def day(n):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)


def periods(spark, rows):
    return sorted((tuple(r) for r in price_periods(spark.createDataFrame(rows, SCHEMA)).collect()), key=lambda r: r[:2])


def walk(rows):
    out = []
    for product in sorted({r[1] for r in rows}):
        log = {at: price for _, _, price, at in sorted((r for r in rows if r[1] == product), key=lambda r: (r[3], r[0]))}
        starts = []
        for at, price in log.items():
            if not starts or starts[-1][1] != price:
                starts.append((at, price))
        ends = [at for at, _ in starts[1:]] + [None]
        out += [(product, at, end, price) for (at, price), end in zip(starts, ends)]
    return out


def test_unknown_prices_and_repeats_across_months(spark):
    one, two = decimal.Decimal("1.00"), decimal.Decimal("2.00")
    rows = [
        (1, 5, None, day(0)), (2, 5, None, day(40)), (3, 5, one, day(80)), (4, 5, one, day(200)),
        (6, 5, two, day(201)), (5, 5, one, day(201)), (6, 5, two, day(201)), (7, 5, None, day(300)),
    ]
    assert periods(spark, rows) == [
        (5, day(0), day(80), None), (5, day(80), day(201), one), (5, day(201), day(300), two), (5, day(300), None, None),
    ]


def test_same_as_a_walk_over_the_log(spark):
    rng = random.Random(3)
    choices = [None, decimal.Decimal("0.00"), decimal.Decimal("9.50")]
    rows = [(i, rng.randrange(6), rng.choice(choices), day(rng.randrange(150))) for i in range(400)]
    assert periods(spark, rows) == walk(rows)


def test_empty_log(spark):
    assert periods(spark, []) == []
