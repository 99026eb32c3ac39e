"""Matches, versions and movements over time: the edges and laws behind the reference SQL."""

import datetime as dt

from tillroll.operators import timelines
from tillroll.operators.marts import monthly_performance
from tillroll.operators.rfm import rfm_metrics, rfm_scores, rfm_segments
from tillroll.operators.staging import stage_transactions

from .helpers import model, source


def line(invoice, day, quantity, product="10A", name="Mug", customer="1", price="2.5"):
    return (invoice, product, name, str(quantity), f"{day} 10:00:00", price, customer, "France")


def test_returns_meet_the_latest_earlier_sale(spark):
    lines = [
        line("1", "2024-01-05", 3), line("2", "2024-01-05", 1), line("3", "2024-03-02", 1),
        line("C1", "2024-01-05", -1),  # at the moment of the first sales: no earlier one
        line("C2", "2024-02-10", -1), line("C2", "2024-02-10", -1),  # repeated, across a month without sales
        line("C3", "2024-03-02", -1), line("C4", "2024-03-03", -1),
        line("C5", "2024-03-03", -1, product="10a"), line("C6", "2024-03-03", -1, customer=None),
    ]
    found = timelines.returns_matched_to_sales(model(spark, lines).fact).collect()
    assert sorted((r.invoice_id, r.sale_invoice_id, r.days_to_return) for r in found if r.product_id == "10A") == [
        ("C1", None, None), ("C2", "2", 36), ("C2", "2", 36), ("C3", "2", 57), ("C4", "3", 1),
    ]
    assert [r.sale_date for r in found if r.product_id == "10a"] == [None] and len(found) == 6


def test_reported_revenue_ends_at_the_full_month(spark):
    january = source(spark, [line("1", "2024-01-05", 2), line("2", "2024-01-31", 1)], "a.csv", dt.datetime(2024, 2, 1))
    # An order of January gets another line, and a file that is known already comes again.
    later = source(spark, [line("1", "2024-01-05", 4)], "b.csv", dt.datetime(2024, 3, 31, 23))
    again = source(spark, [line("2", "2024-01-31", 1)], "a.csv", dt.datetime(2024, 5, 1))
    staged = stage_transactions(timelines.kept_deliveries(january, later.unionByName(again)))
    rows = [tuple(r) for r in timelines.revenue_restatements(staged).orderBy("as_of").collect()]
    month = dt.date(2024, 1, 1)
    # Loaded at midnight on the first: not known yet at that moment.
    assert rows == [
        (month, dt.date(2024, 3, 1), 7.5, 2, None),
        (month, dt.date(2024, 4, 1), 17.5, 2, 10.0),
    ]
    full = monthly_performance(timelines.modelled(staged)).first()
    assert (full.revenue, full.orders) == rows[-1][2:4]


def test_names_come_back_as_new_versions(spark):
    names = [("2024-01-01", "Mug"), ("2024-01-01", "Mug"), ("2024-01-01", "Zed"), ("2024-01-02", "Cup"), ("2024-01-02", "MUG"),
             ("2024-01-05", "MUG"), ("2024-01-09", ""), ("2024-02-01", "Mug")]
    staged = model(spark, [line(str(i), day, 1, name=name) for i, (day, name) in enumerate(names)]).staged
    d = dt.date
    assert [tuple(r)[1:] for r in timelines.product_history(staged).orderBy("version").collect()] == [
        (1, "Mug", d(2024, 1, 1), d(2024, 1, 1)),
        (2, "MUG", d(2024, 1, 2), d(2024, 1, 31)),
        (3, "Mug", d(2024, 2, 1), None),
    ]


def test_movements_add_up(spark):
    lines = [line(f"{c}-{m}", f"2024-{m:02d}-{1 + c % 28:02d}", 1 + c * m % 7, customer=str(c))
             for c in range(1, 40) for m in (1, 2, 4) if (c * m) % 3]
    fact = model(spark, lines + [line("C9", "2024-06-30", -1)]).fact
    moves = timelines.segment_migration(fact).collect()
    months = sorted({r.month for r in moves})
    count = lambda month, column: {
        s: sum(r.customers for r in moves if r.month == month and r[column] == s)
        for s in {r[column] for r in moves if r.month == month} - {"New"}
    }
    assert [m.month for m in months] == [1, 2, 4, 6]
    for month, after in zip(months, months[1:]):
        assert count(month, "to_segment") == count(after, "from_segment")
    last = rfm_segments(rfm_scores(rfm_metrics(fact))).groupBy("segment").count().collect()
    assert count(months[-1], "to_segment") == {r.segment: r["count"] for r in last}


def test_repeat_buyers_need_another_day(spark):
    m = model(spark, [line("1", "2024-01-05", 1), line("2", "2024-01-05", 1), line("3", "2024-01-05", 1, customer="2"),
                      line("4", "2024-02-05", 3, customer="2"), line("5", "2024-02-05", 3, product="SHIP")])
    assert [tuple(r) for r in timelines.product_repeat_demand(m.fact, m.dim_product).collect()] == [("10A", 2, 1, 0.5, 7.5)]
