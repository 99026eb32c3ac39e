"""A 13-line input with results worked out by hand for every mart."""

import datetime as dt

import pytest

from tillroll.operators import analysis, quality, reports

from .helpers import model

D = dt.date
UK = "United Kingdom"

# Invoice lines made up for the test; the expected results below were worked out by hand.
GOLDEN = [
    ("1", "10A", " Mug ", "2", "2024-01-05 00:00:00", "10.00", "1", UK),
    ("1", "POST", "Postage", "1", "2024-01-05 00:00:00", "5.00", "1", UK),
    ("2", "20B", "Lamp", "1", "2024-01-31 00:00:00", "40.00", "2", " France "),
    ("3", "10A", "Big mug", "3", "2024-02-01 00:00:00", "12.00", "2", "France"),
    ("4", "20B", "Lamp", "1", "2024-02-10 00:00:00", "40.00", None, UK),
    ("5", "10A", None, "1", "2024-04-02 00:00:00", "10.00", "1", None),
    ("C6", "20B", "Lamp", "-1", "2024-04-06 00:00:00", "40.00", "2", "France"),
    ("C7", "20B", "Lamp", "1", "2024-04-06 00:00:00", "40.00", "3", "France"),
    ("8", "30C", "  ", "5", "2024-02-11 00:00:00", "0.00", "3", "France"),
    ("9", None, None, "-2", "2024-02-12 00:00:00", "3.00", None, UK),
    ("10", "10A", "Mug", "1", "junk", "10.00", "4", UK),
    ("11", "30C", "Pen", "4", "2024-02-15 00:00:00", "2.50", "3", "France"),
    ("C12", "30C", "Pen", "x", "2024-02-16 00:00:00", "2.50", "3", "France"),
]


@pytest.fixture(scope="module")
def m(spark):
    return model(spark, GOLDEN)


def rows(df, *order):
    ordered = df.orderBy(*order) if order else df
    return [tuple(r) for r in ordered.collect()]


def test_dimensions(m):
    dates = m.dim_date.collect()
    assert len(dates) == 10
    assert sorted(r.calendar_date for r in dates if r.is_weekend) == [D(2024, 2, 10), D(2024, 2, 11), D(2024, 4, 6)]
    assert rows(m.dim_country, "country_key") == [(1, "France", "International"), (2, UK, "Domestic")]
    assert rows(m.dim_customer, "customer_id") == [
        (1, D(2024, 1, 5), D(2024, 4, 2), UK),
        (2, D(2024, 1, 31), D(2024, 4, 6), "France"),
        (3, D(2024, 2, 11), D(2024, 4, 6), "France"),
        (4, None, None, UK),
    ]
    assert rows(m.dim_product, "product_id") == [
        ("10A", "Big mug", 10.0, "Merchandise"),
        ("20B", "Lamp", 40.0, "Merchandise"),
        ("30C", "Pen", 2.5, "Merchandise"),
        ("POST", "Postage", 5.0, "Service or adjustment"),
    ]


def test_fact(m):
    fact = m.fact_transactions.collect()
    assert len(fact) == 12
    assert sorted(r.transaction_line_id for r in fact) == list(range(1, 13))
    assert "10" not in {r.invoice_id for r in fact}


def test_kpis_and_months(m):
    assert rows(m.kpi_summary) == [(161.0, 6, 3, 26.83, 13, 46.0, 0.2857, D(2024, 1, 5), D(2024, 4, 2))]
    assert rows(m.monthly_performance, "month") == [
        (D(2024, 1, 1), 65.0, 2, 2, 4, 32.5),
        (D(2024, 2, 1), 86.0, 3, 2, 8, 28.67),
        (D(2024, 4, 1), 10.0, 1, 1, 1, 10.0),
    ]


def test_countries_and_products(m):
    assert rows(m.country_performance, "country") == [
        ("France", "International", 86.0, 3, 2, 28.67, 0.5695),
        (UK, "Domestic", 65.0, 2, 1, 32.5, 0.4305),
    ]
    assert rows(m.product_performance, "product_id") == [
        ("10A", "Big mug", 6, 66.0, 3, 2),
        ("20B", "Lamp", 2, 80.0, 2, 1),
        ("30C", "Pen", 4, 10.0, 1, 1),
    ]


def test_rfm(m):
    assert rows(m.rfm_segments, "customer_id") == [
        (1, 5, 2, 35.0, 5, 2, 2, "522", "Promising"),
        (2, 66, 2, 76.0, 3, 3, 3, "333", "Loyal"),
        (3, 52, 1, 10.0, 4, 1, 1, "411", "Promising"),
    ]


def test_cohorts(m):
    assert rows(m.cohort_retention, "cohort_month", "cohort_index") == [
        (D(2024, 1, 1), D(2024, 1, 1), 0, 2, 2, 1.0),
        (D(2024, 1, 1), D(2024, 2, 1), 1, 2, 1, 0.5),
        (D(2024, 1, 1), D(2024, 4, 1), 3, 2, 1, 0.5),
        (D(2024, 2, 1), D(2024, 2, 1), 0, 1, 1, 1.0),
    ]


def test_data_quality(m):
    checks = dict(rows(quality.data_quality(m.staged, m.fact, m.dim_customer, m.dim_product)))
    assert checks == {
        "source_rows": 13.0,
        "missing_customer_rows": 2.0,
        "missing_description_rows": 2.0,
        "zero_or_negative_price_rows": 1.0,
        "cancelled_invoice_rows": 3.0,
        "modeled_fact_rows": 12.0,
        "orphan_customer_keys": 0.0,
        "orphan_product_keys": 1.0,
    }


def test_analyses(m):
    growth = [r.revenue_mom for r in analysis.revenue_growth(m.monthly_performance).orderBy("month").collect()]
    assert growth == [None, 0.3231, -0.8837]
    pareto = analysis.product_concentration(m.product_performance).collect()
    assert [(r.product_id, r.cumulative_revenue_share) for r in pareto] == [("20B", 80.0 / 156.0)]
    weighted = rows(analysis.weighted_retention(m.cohort_retention), "cohort_index")
    assert weighted == [(0, 1.0), (1, 0.5), (3, 0.5)]


def test_cohort_matrix(m):
    matrix = reports.cohort_matrix(m.cohort_retention).orderBy("cohort_month").collect()
    assert len(matrix[0]) == 14
    jan, feb = matrix
    assert (jan.month_0, jan.month_1, jan.month_2, jan.month_3) == (1.0, 0.5, None, 0.5)
    assert (feb.month_0, feb.month_1, feb.month_3) == (1.0, None, None)
    heat = reports.cohort_heatmap(m.cohort_retention, horizon=6).orderBy("cohort").collect()
    assert [r.cohort for r in heat] == ["2024-01", "2024-02"]
    assert heat[0].month_3 == 0.5 and heat[0].month_4 is None
    heat1 = reports.cohort_heatmap(m.cohort_retention, horizon=1)
    assert heat1.columns == ["cohort", "month_0", "month_1"]
    assert rows(heat1, "cohort") == [("2024-01", 1.0, 0.5), ("2024-02", 1.0, None)]
