"""Laws that hold on any input, checked on the shared test tables."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.model import LineModel

from .oracle import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return LineModel.from_tables(spark, data_dir("odd"))


def test_sale_and_return_exclusive(model):
    assert model.staged.where(F.col("is_sale") & F.col("is_return")).count() == 0


def test_months_add_up_to_kpi(model):
    total = model.monthly_performance.agg(F.sum("revenue")).first()[0]
    kpi = model.kpi_summary.first().revenue
    months = model.monthly_performance.count()
    assert abs(total - kpi) <= 0.005 * months + 1e-6


def test_retention_offset_zero_is_one(model):
    rates = {r.retention_rate for r in model.cohort_retention.where("cohort_index = 0").collect()}
    assert rates == {1.0}


def test_rejects_account_for_every_row(spark, model):
    rejects = jobs.fact_rejects(spark, data_dir("odd")).count()
    assert rejects + model.fact.count() == model.source.count()


def test_quintile_sizes_differ_by_at_most_one(model):
    counts = [r["count"] for r in model.rfm_scores.groupBy("f_score").count().collect()]
    assert max(counts) - min(counts) <= 1


@pytest.mark.parametrize("name", ["rfm_segments", "product_concentration", "cohort_retention"])
def test_results_do_not_depend_on_partitioning(spark, name):
    tables = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(getattr(jobs, name)(spark, tables).collect(), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(getattr(jobs, name)(spark, tables).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("name", ["monthly_performance", "rfm_metrics", "dim_product", "kpi_summary"])
def test_plans_stay_on_the_jvm(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = jobs.monthly_performance(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Description" not in plan.split("ReadSchema")[1].split("\n")[0]
