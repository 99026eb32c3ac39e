"""Published outputs: CSV and JSON round trips, run replacement, load_mart."""

import json

import pytest
from pyspark.sql import functions as F

from tillroll.plans import warehouse
from tillroll.sinks.files import read_csv_mart, write_csv, write_json

from .helpers import model, source
from .test_golden import GOLDEN


def test_csv_round_trip_keeps_quotes_nulls_and_types(spark, scratch):
    rows = [("say \"hi\", ok", None, 1.5), ("plain", "x", None)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    write_csv(df, f"{scratch}/t", [F.asc("a")])
    back = spark.read.schema(df.schema).options(header=True, escape='"').csv(f"{scratch}/t")
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(f"{scratch}/t/part-*")))
    assert '"say ""hi"", ok"' in text


def test_metrics_document_keeps_nulls(spark, scratch):
    # No returns at all: return value and rate are null and must be written as null.
    m = model(spark, [("1", "10A", "Mug", "2", "2024-01-05 00:00:00", "10.00", "1", "France")])
    marts = warehouse.mart_tables(m)
    doc = warehouse.metrics_document(marts["kpi_summary"], marts["data_quality"])
    write_json(doc, f"{scratch}/m")
    line = json.loads(spark.read.text(f"{scratch}/m").first().value)
    assert line["return_value"] is None and line["return_value_rate"] is None
    assert line["start_date"] == "2024-01-05"
    assert line["data_quality"]["source_rows"] == 1.0
    assert len(line["data_quality"]) == 8


def test_build_publishes_and_replaces(spark, scratch):
    root = f"{scratch}/wh"
    first = warehouse.build_warehouse(spark, source(spark, GOLDEN), root).first()
    assert first.revenue == 161.0 and first.data_quality["orphan_product_keys"] == 1.0
    exported = read_csv_mart(spark, f"{warehouse.latest_run(spark, root)[0].path('exports', 'rfm_segments')}", "rfm_segments")
    assert [r.customer_id for r in exported.collect()] == [2, 1, 3]
    assert exported.schema["rfm_score"].dataType.simpleString() == "string"
    # A second run over a smaller input replaces what readers see.
    second = warehouse.build_warehouse(spark, source(spark, GOLDEN[:2]), root).first()
    assert second.revenue == 25.0
    monthly = warehouse.load_mart(spark, root, "monthly_performance").collect()
    assert [(r.month.isoformat(), r.revenue) for r in monthly] == [("2024-01-01", 25.0)]


def test_load_mart_missing_is_an_error(spark, scratch):
    with pytest.raises(warehouse.MartNotFound):
        warehouse.load_mart(spark, f"{scratch}/nothing", "monthly_performance")
    root = f"{scratch}/partial"
    warehouse.save_marts(spark, {"monthly_performance": model(spark, GOLDEN).monthly_performance}, root)
    assert warehouse.load_mart(spark, root, "monthly_performance").count() == 3
    with pytest.raises(warehouse.MartNotFound):
        warehouse.load_mart(spark, root, "kpi_summary")


def test_export_reports_rows_written(spark, scratch):
    marts = warehouse.mart_tables(model(spark, GOLDEN))
    report = dict(warehouse.export_marts_csv(spark, marts, f"{scratch}/exports").collect())
    assert report == {
        "kpi_summary": 1,
        "monthly_performance": 3,
        "country_performance": 2,
        "product_performance": 3,
        "rfm_segments": 3,
        "cohort_retention": 4,
        "data_quality": 8,
    }


def test_report_bundle_sections_parse(spark):
    bundle = warehouse.report_bundle(warehouse.mart_tables(model(spark, GOLDEN))).collect()
    sections = {}
    for r in bundle:
        sections.setdefault(r.section, {})[r.row_number] = json.loads(r.row_json)
    assert set(sections) == {"kpis", "monthly", "markets", "products", "segments", "cohorts", "quality"}
    assert sections["kpis"][1]["revenue"] == 161.0
    assert [sections["monthly"][i]["month"] for i in (1, 2, 3)] == ["2024-01-01", "2024-02-01", "2024-04-01"]
    assert sections["markets"][1]["country"] == "France"
    assert sections["products"][1]["product_id"] == "20B"
    assert sections["quality"][1]["check_name"] == "source_rows"
    assert sections["quality"][8]["check_name"] == "orphan_product_keys"
    assert sections["cohorts"][2]["month_1"] is None


def test_views_and_csv_reload(spark, scratch):
    root = f"{scratch}/wh"
    warehouse.build_warehouse(spark, source(spark, GOLDEN), root)
    names = warehouse.register_views(spark, root)
    assert {"fact_transactions", "monthly_performance", "raw_transactions", "dim_country"} <= set(names)
    assert spark.sql("SELECT SUM(revenue) AS r FROM monthly_performance").first().r == 161.0
    from_csv = warehouse.load_mart(spark, root, "country_performance", fmt="csv")
    from_parquet = warehouse.load_mart(spark, root, "country_performance")
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())


def test_csv_source_stages_like_parquet(spark, scratch):
    from tillroll.operators.staging import stage_transactions
    from tillroll.sources.lines import read_transactions, table_path

    from .oracle import data_dir

    parquet = read_transactions(spark, table_path(data_dir("odd"), "retail_lines"))
    parquet.write.options(
        header=True, escape='"', quote='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{scratch}/lines")
    csv = read_transactions(spark, f"{scratch}/lines", fmt="csv")
    assert sorted(stage_transactions(csv).collect(), key=repr) == sorted(stage_transactions(parquet).collect(), key=repr)
