"""Property tests: the fused KPI aggregate against a plain-Python computation of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storepulse.operators import kpis
from tests.fixtures import LINE_SCHEMA, PRODUCT_SCHEMA

AS_OF = dt.date(2024, 3, 15)
DAYS = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 3, 14), AS_OF, dt.date(2024, 3, 16)]

# Made-up lines over a few stores, products (P9 unknown, P3 listed twice) and days.
line = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(DAYS)),
    st.one_of(st.none(), st.sampled_from(["S1", "S2", "s1"])),
    st.one_of(st.none(), st.sampled_from(["P1", "P2", "P3", "P9"])),
    st.one_of(st.none(), st.integers(-3, 5)),
)
PRODUCTS = [("P1", "a", Decimal("10.00")), ("P2", "b", None), ("P3", "c", Decimal("2.50")), ("P3", "c", Decimal("1.25"))]


def expected(rows):
    prices = {}
    for pid, _, price in PRODUCTS:
        prices.setdefault(pid, []).append(price)
    out = {}
    for code, day, store, pid, qty in rows:
        if store is None or day is None or not (dt.date(2024, 1, 1) <= day <= AS_OF):
            continue
        for period in (["daily", "ytd"] if day == AS_OF else ["ytd"]):
            acc = out.setdefault((period, store), {"rev": Decimal(0), "priced": 0, "p": set(), "s": set()})
            if pid in prices:
                acc["priced"] += 1
                for price in prices[pid]:
                    if price is not None and qty is not None:
                        acc["rev"] += qty * price
            if pid is not None:
                acc["p"].add(pid)
            if code is not None:
                acc["s"].add(code)
    result = []
    for (period, store), acc in out.items():
        if acc["priced"] == 0:
            continue
        sales = len(acc["s"])
        rev = acc["rev"].quantize(Decimal("0.01"))
        result.append((period, store, rev, len(acc["p"]), sales, float(rev) / sales if sales else None))
    return sorted(result, key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=0, max_size=25))
def test_period_kpis_follow_the_rules(spark, rows):
    loaded = dt.datetime(2024, 3, 17)
    data = [(c, dt.datetime.combine(d, dt.time(10, 30)) if d else None, s, p, q, loaded) for c, d, s, p, q in rows]
    lines = spark.createDataFrame(data, LINE_SCHEMA)
    products = spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)
    got = sorted((tuple(r) for r in kpis.period_kpis(lines, products, AS_OF).collect()), key=str)
    assert got == expected(rows)
