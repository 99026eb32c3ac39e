"""Tasks that read lines count them by plain keys first: they neither sort them nor list them as text."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators.audit import duplicate_lines_report
from tillroll.operators.baskets import product_pairs
from tillroll.operators.dimensions import dim_customer, dim_product
from tillroll.operators.fact import fact_lines
from tillroll.operators.marts import product_performance
from tillroll.operators.staging import stage_transactions

from .helpers import source

# Invoice lines made up for the test.
LINES = [
    ("1", "10A", "Mug", "2", "2024-01-05 10:00:00", "10.00", "1", "France"),
    ("1", "10A", "Mug", "2", "2024-01-05 10:00:00", "10.00", "1", "France"),
    ("2", "10A", "Cup", "1", "2024-01-07 11:00:00", "13.00", "1", "Spain"),
    ("3", "10A", None, "1", "2024-01-09 11:00:00", "12.00", "1", "Spain"),
    ("4", "10A", "Mug", "1", "2024-01-06 11:00:00", "0", "2", None),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _first_aggregate(df):
    return [line for line in _plan(df).splitlines() if "Aggregate(" in line][-1]


def test_products_and_customers_are_counted_before_medians_and_modes(spark):
    staged = stage_transactions(source(spark, LINES))
    products, customers = dim_product(staged), dim_customer(staged)
    assert [tuple(r)[:3] for r in products.collect()] == [("10A", "Cup", 11.0)]
    day = lambda d: dt.date(2024, 1, d)
    assert sorted(customers.collect()) == [(1, day(5), day(9), "France"), (2, day(6), day(6), None)]
    assert all("ObjectHashAggregate(" not in _first_aggregate(df) for df in (products, customers))


def test_repeated_rows_are_found_without_holding_or_sorting_all_rows(spark):
    report = duplicate_lines_report(source(spark, LINES))
    assert [(r.InvoiceNo, r.copies) for r in report.collect()] == [("1", 2)]
    assert "_hash" in _first_aggregate(report) and "SortMergeJoin" not in _plan(report)


def test_pairs_are_counted_as_numbers(spark):
    fact = stage_transactions(source(spark, LINES)).withColumn("is_sale", F.lit(True))
    assert "struct<product_a" not in _plan(product_pairs(fact, 1)) and "inline(" not in _plan(product_pairs(fact, 1))


def test_orders_and_buyers_of_products_are_counted_apart_from_sums(spark):
    staged = stage_transactions(source(spark, LINES))
    mart = product_performance(fact_lines(staged), dim_product(staged))
    assert [tuple(r) for r in mart.collect()] == [("10A", "Cup", 6, 65.0, 3, 1)]
    assert "Expand" not in _plan(mart)


def test_tasks_that_read_lines_hold_no_orders_or_buyers_of_products(spark):
    lines = [*LINES, ("5", "20B", "Lamp", "1", "2024-01-08 11:00:00", "40.00", None, "Spain")]
    staged = stage_transactions(source(spark, lines))
    mart = product_performance(fact_lines(staged), dim_product(staged))
    # Pairs are dealt out as they are, each kind in one exchange, and merged after it.
    assert _plan(mart).count("REPARTITION_BY_NUM") == 2
    assert {r.product_id: (r.orders, r.customers) for r in mart.collect()} == {"10A": (3, 1), "20B": (1, 0)}
