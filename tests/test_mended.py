"""Rounding at exact ties, pair counts at the threshold, and a store that outlives its application."""

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio
from tillroll.operators.baskets import product_pairs
from tillroll.operators.reports import cohort_heatmap
from tillroll.sinks.files import read_csv_mart, write_csv

from .helpers import source


def test_ratios_round_exact_ties_away_from_zero(spark):
    pairs = [(57, 800), (-57, 800), (1, 3), (2, 3), (0, 5), *((n, 800) for n in range(1, 60, 2))]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", ratio("n", "d", 4).alias("r")).collect()
    for n, d, r in rows:
        scaled = abs(Fraction(n, d)) * 10000
        assert r == (1 if n >= 0 else -1) * int(scaled + Fraction(1, 2)) / 10000


@pytest.mark.parametrize("baskets", [147, 148, 281])
def test_pairs_on_exactly_the_least_number_of_invoices(spark, baskets):
    lines = [(i, p) for i in range(baskets) for p in (["10001", "10002"] if i < 20 else ["10003"])]
    fact = spark.createDataFrame(lines, "invoice_id long, product_id string").withColumn("is_sale", F.lit(True))
    assert [tuple(r)[:3] for r in product_pairs(fact).collect()] == [("10001", "10002", 20)]


@pytest.mark.parametrize("horizon, last", [(0, 1), (3, 3), (20, 12)])
def test_heatmap_columns_stay_in_range(spark, horizon, last):
    rows = [(dt.date(2024, 1, 1), i, 0.5) for i in range(15)]
    table = spark.createDataFrame(rows, "cohort_month date, cohort_index long, retention_rate double")
    assert cohort_heatmap(table, horizon).columns[-1] == f"month_{last}"


def test_text_survives_a_csv_export(spark, scratch):
    texts = ["", None, 'a "quoted"\nline', " padded ", "a,b"]
    rows = [(str(i), t, 1, 1.0, 1, 1) for i, t in enumerate(texts)]
    names = "product_id string, product_description string, units_sold long, revenue double, orders long, customers long"
    write_csv(spark.createDataFrame(rows, names), f"{scratch}/csv")
    back = read_csv_mart(spark, f"{scratch}/csv", "product_performance")
    assert {r.product_id: r.product_description for r in back.collect()} == {str(i): t for i, t in enumerate(texts)}
