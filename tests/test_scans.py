"""Jobs that publish many tables parse the source lines once."""

import pytest

from tillroll.plans import jobs
from tillroll.plans.model import LineModel

from .oracle import data_dir


@pytest.mark.parametrize("job", [jobs.export_marts_csv, jobs.metrics_document, jobs.report_bundle, jobs.insights_report])
def test_source_is_read_once(spark, monkeypatch, job):
    models = []
    plain = jobs._staged_model
    monkeypatch.setattr(jobs, "_staged_model", lambda *args: models.append(plain(*args)) or models[-1])
    assert job(spark, data_dir("sf0.001")).count() > 0
    (model,) = models
    assert isinstance(model, LineModel)
    for name in ("kpi_summary", "dim_product", "country_performance"):
        assert "retail_lines" not in getattr(model, name)._jdf.queryExecution().executedPlan().toString()


def test_metrics_need_no_rfm_ranking(spark, monkeypatch):
    monkeypatch.setattr(LineModel, "rfm_segments", property(lambda self: pytest.fail("the ranking isn't part of the document")))
    assert jobs.metrics_document(spark, data_dir("sf0.001")).count() == 1


def test_quality_checks_scan_the_source_four_times(spark):
    # Once for the source counts, once for the fact, and once for each dimension.
    plan = jobs.data_quality(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4
