"""Cleaning rules: header names, parsing, trimming, flags and measures."""

from decimal import Decimal

import pytest

from tillroll.functions.text import snake_case, strip_unicode
from tillroll.operators.staging import clean_name, stage_transactions

from .helpers import source


@pytest.mark.parametrize(
    "header, expected",
    [
        ("InvoiceNo", "invoice_no"),
        ("UnitPrice", "unit_price"),
        ("CustomerID", "customer_id"),
        ("HTTPStatus", "http_status"),
        ("Unit Price", "unit_price"),
        ("source_file", "source_file"),
    ],
)
def test_snake_case(header, expected):
    assert snake_case(header) == expected


def test_model_renames():
    assert clean_name("InvoiceNo") == "invoice_id"
    assert clean_name("StockCode") == "product_id"


def test_sale_and_return_split(spark):
    # Invoice lines made up for the test.
    rows = [
        ("100", "A", " Product ", "2", "2024-01-01 00:00:00", "10.0", "1", "United Kingdom"),
        ("C101", "A", "Product", "-1", "2024-01-02 00:00:00", "10.0", "1", "United Kingdom"),
    ]
    out = stage_transactions(source(spark, rows)).orderBy("invoice_id").collect()
    assert [r.is_sale for r in out] == [True, False]
    assert [r.is_return for r in out] == [False, True]
    assert [r.sales_revenue for r in out] == [Decimal("20"), Decimal("0")]
    assert [r.return_value for r in out] == [Decimal("0"), Decimal("10")]
    assert out[0].description == "Product"


# Edge lines made up for the test: invoice, quantity, price -> cancelled, sale, return, line_value, sales_revenue, return_value
EDGE_ROWS = [
    ("1", "-2", "3", False, False, True, "-6", "0", "6"),
    ("1", "-2", "-3", False, False, True, "6", "0", "0"),
    ("1", "2", "0", False, False, False, "0", "0", "0"),
    ("1", "2", "-3", False, False, False, "-6", "0", "0"),
    ("1", "0", "3", False, False, False, "0", "0", "0"),
    ("1", "x", "3", False, False, False, None, "0", "0"),
    ("C1", "2", "3", True, False, True, "6", "0", "0"),
    ("C1", "2", "-3", True, False, True, "-6", "0", "6"),
    ("C1", "x", "3", True, False, True, None, "0", None),
    ("c1", "2", "3", False, True, False, "6", "6", "0"),
    (None, "2", "3", False, True, False, "6", "6", "0"),
]


def test_edge_rows(spark):
    rows = [
        (inv, "10A", f"e{i}", q, "2024-01-01 10:00:00", p, "1", "United Kingdom")
        for i, (inv, q, p, *_) in enumerate(EDGE_ROWS)
    ]
    out = {r.description: r for r in stage_transactions(source(spark, rows)).collect()}
    assert len(out) == len(EDGE_ROWS)
    for i, (_, _, _, canc, sale, ret, lv, sr, rv) in enumerate(EDGE_ROWS):
        row = out[f"e{i}"]
        assert (row.is_cancelled, row.is_sale, row.is_return) == (canc, sale, ret), row
        assert row.line_value == (None if lv is None else Decimal(lv)), row
        assert row.sales_revenue == Decimal(sr), row
        assert row.return_value == (None if rv is None else Decimal(rv)), row
        assert not (row.is_sale and row.is_return)


def test_lenient_parsing(spark):
    # Deliberately malformed lines, made up for the test.
    rows = [
        ("1", "10A", "\t Mug  ", "?", "n/a", "-", "17850.0", " France\t"),
        ("2", "10A", "   ", "3", "2024-02-30 00:00:00", "1.5", "20345.5", " "),
        ("3", " 10a ", None, "", "2024-02-01", "", "17850", None),
        ("4", "10A", 'say "hi", ok', "2", "2024-02-01 09:30:00", "2.25", "abc", "France"),
    ]
    out = {r.invoice_id: r for r in stage_transactions(source(spark, rows)).collect()}
    assert out["1"].description == "Mug" and out["1"].country == "France"
    assert out["1"].quantity is None and out["1"].unit_price is None
    assert out["1"].invoice_date is None and out["1"].customer_id == 17850
    assert out["2"].description == "" and out["2"].country == ""
    assert out["2"].invoice_date is None and out["2"].customer_id is None
    assert out["3"].product_id == " 10a " and out["3"].description is None
    assert out["3"].invoice_date is None and out["3"].customer_id == 17850
    assert out["4"].description == 'say "hi", ok' and out["4"].customer_id is None
    assert str(out["4"].invoice_date) == "2024-02-01 09:30:00"
    assert out["4"].line_value == Decimal("4.5")


def test_flags_never_null(spark):
    rows = [(None, None, None, None, None, None, None, None)]
    row = stage_transactions(source(spark, rows)).collect()[0]
    assert (row.is_cancelled, row.is_sale, row.is_return) == (False, False, False)


def test_only_text_with_outer_space_is_searched_for_it(spark):
    texts = ["Mug", " Mug", "Mug\t", "\u00a0Mug set\u2003", "\u00c9toile", "caf\u00e9 ", "x", " ", "", None]
    stripped = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_unicode("t").alias("s"))
    assert [r.s for r in stripped.collect()] == [t and t.strip() for t in texts]
    plan = stripped._jdf.queryExecution().executedPlan().toString()
    assert plan.index("CASE WHEN") < plan.index("trim(")
