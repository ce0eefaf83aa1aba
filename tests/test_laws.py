"""Reports checked against each other and against row-by-row versions built from the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from shopkeep.plans import customers, integrity, loads
from shopkeep.schema import TABLES, U32_MAX


def _rows(folder, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_summary_agrees_with_the_single_checks(spark, data_root, workdir, scale):
    folder = os.path.join(data_root, scale)
    audit = {(r.table_name, r.rule): r.violations for r in integrity.integrity_audit(spark, folder, out=workdir).collect()}
    want = Counter()
    for r in integrity.check_required_columns(spark, folder).collect():
        want[(r.table_name, "not_null")] += r.null_rows
    for r in integrity.check_column_domains(spark, folder).collect():
        want[(r.table_name, "domain")] += r.bad_rows
    for r in integrity.check_primary_keys(spark, folder).collect():
        want[(r.table_name, "primary_key")] += r.rows
    for r in integrity.check_unique_contacts(spark, folder).collect():
        want[(r.table_name, "unique")] += 1
    want[("catalogs", "unique")] += integrity.check_section_name_prefix(spark, folder).count()
    for r in integrity.check_foreign_keys(spark, folder).collect():
        want[(r.child_table, "foreign_key")] += r.orphan_rows
    want[("products", "price_cap")] += integrity.check_section_price_cap(spark, folder).count()
    assert audit == {k: v for k, v in want.items() if v}
    listed = spark.read.parquet(workdir + "/violations")
    assert listed.count() == sum(audit.values())


def test_link_value_report_row_by_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    buyers = {}
    for r in _rows(folder, "purchases"):
        buyers.setdefault(r["id"], set()).add(r["user_id"])
    groups = {}
    for r in _rows(folder, "users_purchases"):
        groups.setdefault((r["user_id"], r["purchase_id"]), []).append(r["value"])
    want = []
    for (u, p), values in groups.items():
        valid = [v for v in values if v is not None and 0 <= v <= U32_MAX]
        b = buyers.get(p)
        want.append((u, p, len(values), len({v for v in values if v is not None}), sum(valid),
                     min(valid) if valid else None, max(valid) if valid else None, len(values) - len(valid),
                     b is not None and None not in b if b is not None else False,
                     b == {u} if b is not None else False))
    got = [tuple(r) for r in customers.users_purchases_value_report(spark, folder).collect()]
    assert sorted((g[:8] + (g[9],) for g in got), key=repr) == sorted((w[:8] + (w[9],) for w in want), key=repr)
    assert all(g[8] == (g[1] in buyers) for g in got)


def _load_violations(rows, key, required, domain, links, row_key):
    out = []
    counts = Counter(tuple(r[k] for k in key) for r in rows if all(r[k] is not None for k in key))
    for r in rows:
        rk = row_key(r)
        for c in required:
            if r[c] is None:
                out.append(("not_null", c, rk, None))
        for c, lo, hi in domain:
            v = r[c]
            if v is not None and (v < lo or (hi is not None and v > hi)):
                out.append(("domain", c, rk, str(v)))
        k = tuple(r[c] for c in key)
        if None not in k and counts[k] >= 2:
            out.append(("primary_key", ",".join(key), rk, ",".join(str(x) for x in k)))
        for c, parent in links:
            if r[c] is not None and r[c] not in parent:
                out.append(("foreign_key", c, rk, str(r[c])))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purchase_and_stock_loads_row_by_row(spark, data_root, workdir, scale):
    folder = os.path.join(data_root, scale)

    def ids(table):
        return {r["id"] for r in _rows(folder, table)}

    purchases = _rows(folder, "purchases")
    want = _load_violations(
        purchases, ["id"], ["user_id", "pickup_point_id", "product_id"],
        [(c, 0, None) for c in ("id", "user_id", "pickup_point_id", "product_id")],
        [("user_id", ids("users")), ("pickup_point_id", ids("pickup_points")), ("product_id", ids("products"))],
        lambda r: None if r["id"] is None else str(r["id"]),
    )
    got = sorted((tuple(r) for r in loads.load_purchases_batch(spark, folder, out=workdir + "/p").collect()), key=repr)
    assert got == want
    stock = _rows(folder, "storehouses_products")
    want = _load_violations(
        stock, ["storehouse_id", "product_id"], ["storehouse_id", "product_id"],
        [("storehouse_id", 0, None), ("product_id", 0, None), ("value", 0, U32_MAX)],
        [("product_id", ids("products"))],
        lambda r: None if r["storehouse_id"] is None or r["product_id"] is None
        else f"{r['storehouse_id']},{r['product_id']}",
    )
    got = sorted((tuple(r) for r in loads.load_stock_batch(spark, folder, out=workdir + "/s").collect()), key=repr)
    assert got == want
    assert TABLES["storehouses_products"].key == ("storehouse_id", "product_id")
