"""An input with no lines: every transform still runs; the KPI row still exists."""

import pytest

from tillroll.operators import analysis, approx, quality, reports
from tillroll.plans import warehouse

from .helpers import model


@pytest.fixture(scope="module")
def empty(spark):
    return model(spark, [])


def test_kpi_row_on_empty_input(empty):
    rows = empty.kpi_summary.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.orders, r.customers) == (0, 0)
    assert r.revenue is None and r.average_order_value is None and r.return_value is None


@pytest.mark.parametrize(
    "build",
    [
        lambda m: m.dim_date,
        lambda m: m.dim_customer,
        lambda m: m.dim_product,
        lambda m: m.dim_country,
        lambda m: m.fact_transactions,
        lambda m: m.monthly_performance,
        lambda m: m.country_performance,
        lambda m: m.product_performance,
        lambda m: m.rfm_segments,
        lambda m: m.cohort_retention,
        lambda m: analysis.product_concentration(m.product_performance),
        lambda m: analysis.revenue_growth(m.monthly_performance),
        lambda m: reports.cohort_matrix(m.cohort_retention),
        lambda m: reports.cohort_heatmap(m.cohort_retention),
        lambda m: approx.approx_monthly_customers(m.fact),
        lambda m: approx.approx_top_products(m.fact),
        lambda m: warehouse.report_bundle(warehouse.mart_tables(m)),
    ],
)
def test_transforms_run_on_empty_input(empty, build):
    assert isinstance(build(empty).collect(), list)


def test_quality_on_empty_input(empty):
    checks = dict(quality.data_quality(empty.staged, empty.fact, empty.dim_customer, empty.dim_product).collect())
    assert checks == {name: 0.0 for name in quality.CHECK_ORDER}
