import datetime as dt
import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tillpoint.operators import approx as A
from tillpoint.operators import baskets as B
from tillpoint.operators import models as M
from tillpoint.operators import store as ST
from tillpoint.plans import analytics_jobs as J


def _store(spark, scale="odd"):
    return ST.store_lines(spark.read.parquet(f"{data_dir(scale)}/order_lines_raw.parquet"))


def test_frequent_pairs_match_reference(spark):
    folder = data_dir("odd")
    sql = B.FREQUENT_SUB_CATEGORY_PAIRS_TEMPLATE.format(store=ST.STORE_LINES_SQL)
    assert assert_same(J.frequent_sub_category_pairs_job(spark, folder), duck(folder), sql) > 0


def test_quantiles_within_rank_bound(spark):
    store = _store(spark).cache()
    got = {r.region: r for r in A.approx_sales_quantiles(store).collect()}
    values = store.select("region", F.col("sales").cast("double").alias("s")).toPandas()
    for key, row in got.items():
        grp = values[values["region"].isna()] if key is None else values[values["region"] == key]
        s = sorted(grp["s"])
        n = len(s)
        for q, col in [(0.5, "p50_sales"), (0.9, "p90_sales"), (0.99, "p99_sales")]:
            v = getattr(row, col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_customers_meet_bounds(spark):
    store = _store(spark, "sf0.01").cache()
    n = store.count()
    exact = {r.customer_id: r["count"] for r in store.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r for r in A.approx_heavy_customers(store).collect()}
    for cid, c in exact.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.005 * n:
            assert cid not in got
    for cid, r in got.items():
        assert abs(r.est_lines - exact[cid]) <= 0.005 * n


def test_components_match_union_find(spark):
    # Made-up orders: products a-b-c chained through two orders, d alone, e-f together.
    rows = [("o1", "a"), ("o1", "b"), ("o2", "b"), ("o2", "c"), ("o3", "d"), ("o4", "e"), ("o4", "f"), ("o4", "e")]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r.product_id: (r.component_id, r.component_size) for r in B.product_co_purchase_components(df).collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 2), "f": ("e", 2)
    }


def test_components_on_store_match_brute_force(spark):
    store = _store(spark, "sf0.001")
    got = {r.product_id: r.component_id for r in B.product_co_purchase_components(store).collect()}
    edges = store.select("order_id", "product_id").where("product_id IS NOT NULL").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for e in edges:
        find(e.product_id)
        if e.order_id in first:
            a, b = find(first[e.order_id]), find(e.product_id)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[e.order_id] = e.product_id
    comps = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    want = {p: min(members) for members in comps.values() for p in members}
    assert got == want


def test_long_chain_is_one_component(spark):
    # Made-up orders that each hold two neighbouring products of a chain of 500.
    rows = [(f"O{i:03d}", f"P{i + k:03d}") for i in range(499) for k in (0, 1)]
    got = B.product_co_purchase_components(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    assert {(r.component_id, r.component_size) for r in got} == {("P000", 500)} and len(got) == 500


def test_sampled_estimate_is_close_in_total(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/order_lines_raw.parquet")
    est = A.sampled_summary_estimate(raw, fraction=0.5, seed=3).agg(F.sum("est_lines")).first()[0]
    n = ST.store_lines(raw).count()
    assert abs(est - n) <= 0.05 * n


def test_forecast_continues_a_line_from_one_shared_month(spark):
    # Made-up sales: region A grows by 10 a month; region B sold once, in the first month.
    rows = [("A", dt.date(2024 + m // 12, m % 12 + 1, 5), 100.0 + 10 * m) for m in range(24)]
    rows.append(("B", dt.date(2024, 1, 9), 50.0))
    store = spark.createDataFrame(rows, "region string, order_date date, sales double")
    got = {(r.region, r.year, r.month): r.forecast_sales for r in M.monthly_sales_forecast(store).collect()}
    assert set(got) == {(region, 2026, month) for region in "AB" for month in range(1, 7)}
    for month in range(1, 7):
        assert math.isclose(got["A", 2026, month], 340.0 + 10 * (month - 1), rel_tol=1e-9)
        assert got["B", 2026, month] < 30


def test_segments_cover_every_customer_once(spark):
    store = _store(spark)
    got = M.customer_segments_kmeans(store)
    assert got.count() == got.select("customer_id").distinct().count() == store.select("customer_id").distinct().count()
