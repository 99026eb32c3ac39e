"""Files whose columns differ: matched by header, further columns kept.  All lines are made up."""

import datetime as dt

import pytest

from tillroll.operators.staging import stage_transactions
from tillroll.plans.warehouse import build_warehouse
from tillroll.schemas import SOURCE_LINE_SCHEMA
from tillroll.sources.lines import read_changing_lines

from .helpers import source

LINE = ("1", "10A", " Mug ", "2", "2024-01-05 10:00:00", "1.5", "7.0", "France")


def parts(spark):
    old = source(spark, [LINE])
    new = source(spark, [("2", *LINE[1:]), ("3", None, *LINE[2:])]).selectExpr(
        "' as typed ' as `Line Note`", "'yes' as IsSale", *reversed([c for c in old.columns if c != "CustomerID"]), "CustomerID as `Customer ID`"
    )
    return old, new, old.selectExpr("Quantity", "InvoiceNo", "'x' as linenote", "'y' as LineNote2")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_columns_are_matched_by_header(spark, scratch, fmt):
    old, new, _ = parts(spark)
    for name, part in (("a b", old), ("c", new)):
        writer = part.coalesce(1).write.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        writer.option("header", True).format(fmt).save(f"{scratch}/{name}")
    both = [f"{scratch}/a b", f"{scratch}/c"]
    read = lambda paths: {tuple(sorted(r.asDict().items(), key=str)) for r in stage_transactions(read_changing_lines(spark, paths, fmt)).collect()}
    staged = stage_transactions(read_changing_lines(spark, both, fmt))
    plain = stage_transactions(old.unionByName(source(spark, [("2", *LINE[1:]), ("3", None, *LINE[2:])])))
    assert staged.columns == [*plain.columns, "line_note", "source_is_sale"]
    assert set(staged.select(plain.columns).collect()) == set(plain.collect())
    assert {(r.invoice_id, r.line_note, r.source_is_sale) for r in staged.collect()} == {
        ("1", None, None), ("2", " as typed ", "yes"), ("3", " as typed ", "yes"),
    }
    assert read(both) == read(both[::-1])


def test_csv_headers_with_marks_quotes_and_gaps(spark, scratch):
    files = {
        "1.csv": '﻿Quantity,"Note, long",InvoiceNo\n4,"two\nlines",A1\n,,A2\n',
        "2.csv": "InvoiceNo,loaded_at,Quantity\nA3,2024-02-01 03:00:00,5\n",
        "3.csv": "",
        "4.csv": "InvoiceNo,loaded_at,Quantity\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    found = read_changing_lines(spark, scratch, "csv")
    assert found.columns == [*SOURCE_LINE_SCHEMA.names, "note,_long"]
    assert {(r.InvoiceNo, r.Quantity, r["note,_long"], r.loaded_at) for r in found.collect()} == {
        ("A1", "4", "two\nlines", None), ("A2", None, None, None), ("A3", "5", None, dt.datetime(2024, 2, 1, 3)),
    }


def test_a_build_keeps_further_columns_in_staging(spark, scratch):
    old, new, few = parts(spark)
    for name, part in (("old", old), ("new", new), ("few", few)):
        part.write.parquet(f"{scratch}/in/{name}")
    lines = read_changing_lines(spark, [f"{scratch}/in/{name}" for name in ("old", "new", "few")])
    build_warehouse(spark, lines, f"{scratch}/wh")
    staged = spark.read.parquet(f"{scratch}/wh/runs/*/staging")
    assert staged.count() == 4 and {"line_note", "linenote", "line_note2", "source_is_sale"} <= set(staged.columns)
