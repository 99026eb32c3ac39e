"""Country and product marts, and what is ranked from them, against plain Python over the staged lines."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tillroll.plans import jobs
from tillroll.plans.model import LineModel

from .oracle import data_dir


def rounded(value, places):
    with localcontext(prec=60):
        return float(Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def sums(lines, key):
    """Per key: revenue, units, orders and customers of some sale lines."""
    groups = {}
    for line in lines:
        groups.setdefault(line[key], []).append(line)
    return {
        k: (sum(x.sales_revenue for x in g), sum(x.quantity for x in g), len({x.invoice_id for x in g}),
            len({x.customer_id for x in g} - {None}))
        for k, g in groups.items()
    }


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def sales(spark, tables):
    lines = LineModel.from_tables(spark, tables).staged.collect()
    return [x for x in lines if x.is_sale and x.invoice_id is not None and x.invoice_date is not None]


def test_countries(spark, tables, sales):
    found = sums([x for x in sales if x.country is not None], "country")
    total = sum(revenue for revenue, *_ in found.values())
    mart = sorted(
        ((c, "Domestic" if c == "United Kingdom" else "International", rounded(r, 2), o, b, rounded(r / o, 2), rounded(r / total, 4))
         for c, (r, _, o, b) in found.items()),
        key=lambda x: (-x[2], x[0]),
    )
    assert {tuple(r) for r in jobs.country_performance(spark, tables).collect()} == set(mart)
    assert [tuple(r) for r in jobs.top_markets(spark, tables).collect()] == mart[:16]
    abroad = [(x[0], *x[2:]) for x in mart if x[1] == "International"][:10]
    assert [tuple(r) for r in jobs.top_international_markets(spark, tables).collect()] == abroad


def test_products(spark, tables, sales):
    names = {r.product_id: r.product_description for r in LineModel.from_tables(spark, tables).dim_product.collect()}
    found = sums([x for x in sales if x.product_id and x.product_id[0] in "0123456789"], "product_id")
    mart = sorted(
        ((p, names[p], int(rounded(u, 0)), rounded(r, 2), o, b) for p, (r, u, o, b) in found.items() if r > 0),
        key=lambda x: (-x[3], x[0]),
    )
    assert {tuple(r) for r in jobs.product_performance(spark, tables).collect()} == set(mart)
    assert [tuple(r) for r in jobs.top_products(spark, tables).collect()] == mart[:20]
    total, so_far, best = sum(Decimal(str(x[3])) for x in mart), Decimal(0), set()
    for x in mart:
        so_far += Decimal(str(x[3]))
        if float(so_far) / float(total) <= 0.8:
            best.add((*x, float(so_far) / float(total)))
    assert {tuple(r) for r in jobs.product_concentration(spark, tables).collect()} == best
