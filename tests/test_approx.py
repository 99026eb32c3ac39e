"""Approximate aggregates and samples against exact computations."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx
from tillroll.plans.model import LineModel

from .oracle import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return LineModel.from_tables(spark, data_dir("sf0.01"))


def test_monthly_distinct_estimates(model):
    exact = {r.month: r for r in model.monthly_performance.collect()}
    est = approx.approx_monthly_customers(model.fact).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[r.month]
        for got, want in ((r.approx_active_customers, e.active_customers), (r.approx_orders, e.orders)):
            if want < 100:
                assert got == want
            assert abs(got - want) <= 0.05 * want


def test_median_price_is_a_near_middle_price(model):
    staged = model.staged.where(F.col("product_id").isNotNull() & (F.col("unit_price") > 0))
    prices = {}
    for r in staged.select("product_id", F.col("unit_price").cast("double").alias("p")).collect():
        prices.setdefault(r.product_id, []).append(r.p)
    for r in approx.approx_product_median_price(model.staged).collect():
        values = sorted(prices[r.product_id])
        n = len(values)
        slack = max(1, int(0.01 * n))
        ranks = [i for i, v in enumerate(values) if v == r.approx_median_price]
        assert ranks, r
        middle = (n - 1) / 2
        assert min(abs(i - middle) for i in ranks) <= slack + 0.5


def test_quintile_edges(model):
    metrics = model.rfm_metrics.collect()
    n = len(metrics)
    for r in approx.approx_rfm_quintile_edges(model.rfm_metrics).collect():
        values = sorted(float(getattr(m, r.measure)) for m in metrics)
        lo = sum(v < r.edge for v in values)
        hi = sum(v <= r.edge for v in values)
        target = r.q * n / 5
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_never_undercount(model):
    sales = model.fact.where(F.col("is_sale") & F.col("product_id").isNotNull())
    total = sales.count()
    exact = {r.product_id: r["count"] for r in sales.groupBy("product_id").count().collect()}
    # A small counter budget forces evictions, so the error bound is exercised.
    est = approx.approx_top_products(sales, n=50, counters=200).collect()
    assert len(est) <= 50
    for r in est:
        assert exact[r.product_id] <= r.approx_lines <= exact[r.product_id] + 0.02 * total
    found = {r.product_id for r in est}
    heavy = [p for p, c in exact.items() if c > 0.005 * total]
    top50 = sorted(exact.items(), key=lambda kv: -kv[1])[:50]
    assert all(p in found for p in heavy if (p, exact[p]) in top50)


def test_default_budget_error_bound(model):
    sales = model.fact.where(F.col("is_sale") & F.col("product_id").isNotNull())
    total = sales.count()
    exact = {r.product_id: r["count"] for r in sales.groupBy("product_id").count().collect()}
    for r in approx.approx_top_products(sales).collect():
        assert exact[r.product_id] <= r.approx_lines <= exact[r.product_id] + 0.001 * total


def test_sample_keeps_whole_invoices(spark, model):
    sample = approx.sample_invoices(model.fact, model.dim_country)
    again = approx.sample_invoices(model.fact, model.dim_country)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    chosen = {r.invoice_id for r in sample.select("invoice_id").distinct().collect()}
    lines = model.fact.where(F.col("invoice_id").isin(list(chosen))).count() if chosen else 0
    assert sample.count() == lines
    invoices = model.fact.select("invoice_id").distinct().count()
    assert 0.5 * 0.01 * invoices <= len(chosen) <= 1.5 * 0.01 * invoices + 5


def test_sample_stratum_sizes(spark, model):
    # Made-up invoices: countries of any size, and lines that name no country.
    rows = spark.range(33000).select(
        F.format_string("%07d", "id").alias("invoice_id"),
        F.expr("case when id < 20000 then 'United Kingdom' when id < 30000 then 'France' when id < 30150 then 'Malta' "
               "when id < 30160 then 'Peru' end").alias("country"),
    )
    names = ["France", "Malta", "Peru", "United Kingdom"]
    countries = spark.createDataFrame(list(enumerate(names, 1)), "country_key bigint, country string")
    blank = rows.withColumn("country", F.lit(None).cast("string"))
    others = {c: F.lit(None).cast(model.fact.schema[c].dataType) for c in model.fact.columns if c not in rows.columns}
    fact = rows.union(blank).withColumns(others)
    of = {r.invoice_id: r.country for r in rows.collect()}
    small = 0
    for seed in range(12):
        lines = approx.sample_invoices(fact, countries, seed=seed).collect()
        assert len(lines) == 2 * len({r.invoice_id for r in lines})
        sizes = Counter(of[i] for i in {r.invoice_id for r in lines})
        for country, n in (("United Kingdom", 20000), ("France", 10000), ("Malta", 150), ("Peru", 10), (None, 2840)):
            assert abs(sizes[country] - 0.01 * n) <= 1
        small += sizes["Malta"]
    assert 12 < small < 24


def test_country_share_close_on_big_countries(spark):
    model = LineModel.from_tables(spark, data_dir("sf0.1"))
    exact = {r.country: r.revenue_share for r in model.country_performance.collect()}
    invoices = approx.invoice_values(model.fact).checkpoint()
    missed = 0
    for seed in range(40):
        est = {r.country: r.approx_share for r in approx.approx_country_share(invoices, seed=seed).collect()}
        assert abs(sum(est.values()) - 1) < 1e-9
        missed += any(abs(est.get(c, 0.0) - share) > 0.02 for c, share in exact.items() if share >= 0.05)
    assert missed <= 2
