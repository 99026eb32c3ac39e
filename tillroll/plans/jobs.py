"""Named queries over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding ``retail_lines``
(plus ``late_lines`` and ``stock_codes`` where needed) and returns a lazy
DataFrame; the caller decides which action to run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analysis, approx, audit, baskets, models, planning, quality, reports, staging, timelines
from tillroll.plans import incremental, insights, warehouse
from tillroll.plans.model import LineModel, catalogue
from tillroll.session import balanced_for_write, job_folder, materialize
from tillroll.sinks.files import write_json
from tillroll.sources.lines import read_changing_lines, read_transactions, table_path


def _model(spark: SparkSession, tables_dir: str) -> LineModel:
    return LineModel.from_tables(spark, tables_dir)


def _staged_model(spark: SparkSession, tables_dir: str) -> LineModel:
    """A model on lines staged once, for jobs that read them many times."""
    model = _model(spark, tables_dir)
    model.seed("staged", materialize(balanced_for_write(model.staged)))
    return model


def _published(spark: SparkSession, name: str, df: DataFrame, kind: str = "tables") -> DataFrame:
    """Write ``df`` as this job's table (a new published run) and read it back."""
    run = warehouse.save_tables(spark, {name: balanced_for_write(df)}, job_folder(spark, name), kind)
    return spark.read.parquet(run.path(kind, name))


# -- staging ---------------------------------------------------------------

def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source line parsed, trimmed, classified and measured, written as
    the staging table (replacing the previous run) and read back."""
    return _published(spark, "staging", _model(spark, tables_dir).staged)


def stage_changing_files(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Files with differing columns as one staging table, written and read back; further columns are kept."""
    return _published(spark, "staging", staging.stage_transactions(read_changing_lines(spark, paths, fmt)))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source header -> model column name, one row per column that the files have."""
    return staging.header_map(spark, spark.read.parquet(table_path(tables_dir, "retail_lines")))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight source columns parsed into typed values."""
    normalized = _model(spark, tables_dir).normalized
    return staging.coerce_types(normalized).select(*staging.TYPED_COLUMNS)


def strip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids verbatim; description and country trimmed of Unicode white space."""
    normalized = _model(spark, tables_dir).normalized
    return staging.strip_text(normalized).select("invoice_id", "product_id", "description", "country")


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled / sale / return flags per line."""
    staged = _model(spark, tables_dir).staged
    return staged.select("invoice_id", "quantity", "unit_price", "is_cancelled", "is_sale", "is_return")


def line_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line value, sales revenue and clipped return value per line."""
    staged = _model(spark, tables_dir).staged
    return staged.select(
        "invoice_id", "quantity", "unit_price", "line_value", "sales_revenue", "return_value"
    )


# -- star schema -------------------------------------------------------------

def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_date


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_customer


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_product


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_country


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fact_transactions


def fact_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the fact leaves out, written to the quarantine table and read back."""
    from tillroll.operators.fact import fact_rejects as rejects

    return _published(spark, "quarantine", rejects(_model(spark, tables_dir).normalized))


# -- marts -------------------------------------------------------------------

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).kpi_summary


def monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).monthly_performance


def country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).country_performance


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).product_performance


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).rfm_metrics


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).rfm_scores


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).rfm_segments


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).customer_cohorts


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).cohort_retention


# -- data quality ------------------------------------------------------------

def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.source_profile(_model(spark, tables_dir).staged)


def row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _model(spark, tables_dir)
    return quality.row_reconciliation(model.staged, model.fact)


def data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _model(spark, tables_dir)
    return quality.data_quality(model.staged, model.fact, model.dim_customer, model.dim_product)


# -- analyses over the marts ---------------------------------------------------

def revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.revenue_growth(_model(spark, tables_dir).monthly_performance)


def top_international_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.top_international_markets(_model(spark, tables_dir).country_performance)


def product_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.product_concentration(_model(spark, tables_dir).product_performance)


def at_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.at_risk_customers(_model(spark, tables_dir).rfm_segments)


def early_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.early_retention(_model(spark, tables_dir).cohort_retention)


def peak_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.peak_months(_model(spark, tables_dir).monthly_performance)


def segment_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.segment_value(_model(spark, tables_dir).rfm_segments)


def weighted_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.weighted_retention(_model(spark, tables_dir).cohort_retention)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _model(spark, tables_dir)
    return analysis.customer_profile(model.dim_customer, model.customer_cohorts, model.rfm_segments)


def segment_country_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.segment_country_mix(customer_profile(spark, tables_dir))


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _model(spark, tables_dir)
    return analysis.cohort_revenue(model.fact, model.customer_cohorts, model.cohort_retention)


def new_vs_returning_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _model(spark, tables_dir)
    return analysis.new_vs_returning_revenue(model.fact, model.customer_cohorts)


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.invoice_summary(_model(spark, tables_dir).fact)


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.purchase_gaps(_model(spark, tables_dir).fact)


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.product_return_rates(_model(spark, tables_dir).fact)


def country_month_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.country_month_performance(_model(spark, tables_dir).fact)


def product_month_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.product_month_performance(_model(spark, tables_dir).fact)


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.monthly_returns(_model(spark, tables_dir).fact)


# -- changes over time ---------------------------------------------------------

def returns_matched_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines with the latest earlier purchase of the same product by the same buyer."""
    return timelines.returns_matched_to_sales(_model(spark, tables_dir).fact)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as reported at the start of every later month, late deliveries included."""
    files = [read_transactions(spark, table_path(tables_dir, name)) for name in ("retail_lines", "late_lines")]
    return timelines.revenue_restatements(staging.stage_transactions(timelines.kept_deliveries(*files)))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated names of each stock code."""
    return timelines.product_history(_model(spark, tables_dir).staged)


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers who moved between RFM segments, by month."""
    return timelines.segment_migration(_model(spark, tables_dir).fact)


def product_repeat_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat buyers and repeat revenue of each merchandise product."""
    model = _model(spark, tables_dir)
    return timelines.product_repeat_demand(model.fact, model.dim_product)


# -- report tables -------------------------------------------------------------

def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(_model(spark, tables_dir).product_performance)


def top_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_markets(_model(spark, tables_dir).country_performance)


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_trend(_model(spark, tables_dir).monthly_performance)


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_profile(_model(spark, tables_dir).rfm_segments)


def customer_value_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_value_points(_model(spark, tables_dir).rfm_segments)


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_matrix(_model(spark, tables_dir).cohort_retention)


def cohort_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_heatmap(_model(spark, tables_dir).cohort_retention)


# -- audits of the raw deliveries --------------------------------------------

def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_lines_report(_model(spark, tables_dir).source)


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = {
        "retail_lines": read_transactions(spark, table_path(tables_dir, "retail_lines")),
        "late_lines": read_transactions(spark, table_path(tables_dir, "late_lines")),
    }
    return audit.arrival_lag_profile(sources)


def catalogue_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.catalogue_orphans(_model(spark, tables_dir).source, catalogue(spark, tables_dir))


# -- published outputs -------------------------------------------------------

def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build into this job's folder below the shared checkpoint root."""
    root = job_folder(spark, "build_warehouse")
    return warehouse.build_warehouse(spark, _model(spark, tables_dir).source, root)


def export_marts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the seven marts as CSV in a new published run; report rows written."""
    marts = warehouse.mart_tables(_staged_model(spark, tables_dir))
    run = warehouse.new_run(job_folder(spark, "export_marts_csv"))
    report = warehouse.export_marts_csv(spark, marts, run.path("exports"))
    written = report.collect()
    warehouse.publish(spark, run, [f"exports/{name}" for name in marts])
    return spark.createDataFrame(written, report.schema)


def metrics_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics document, written as JSON and read back from the file."""
    model = _staged_model(spark, tables_dir)
    checks = quality.data_quality(model.staged, model.fact, model.dim_customer, model.dim_product)
    folder = job_folder(spark, "metrics_document", fresh=True)
    write_json(warehouse.metrics_document(model.kpi_summary, checks), folder)
    return spark.read.schema(warehouse.METRICS_SCHEMA).options(**warehouse.JSON_FIELD_OPTIONS).json(folder)


def report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workbook payload, written as JSON lines partitioned by section."""
    bundle = warehouse.report_bundle(warehouse.mart_tables(_staged_model(spark, tables_dir)))
    folder = job_folder(spark, "report_bundle", fresh=True)
    write_json(bundle, folder, partition_by="section")
    return spark.read.schema("row_number bigint, row_json string, section string").json(folder).select(
        "section", "row_number", "row_json"
    )


def load_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the monthly mart as a published run, then read it back by name."""
    root = job_folder(spark, "load_mart")
    warehouse.save_marts(spark, {"monthly_performance": monthly_performance(spark, tables_dir)}, root)
    return warehouse.load_mart(spark, root, "monthly_performance")


def insights_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insights(warehouse.mart_tables(_staged_model(spark, tables_dir)))


# -- incremental loading -----------------------------------------------------

def _digest(path: str) -> str:
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def incremental_late_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load retail_lines, then each late file on its own, and refresh the monthly mart.

    The store lives in a folder named after the input, so running the job
    again (or after a stop) resumes it instead of loading twice.
    """
    root = job_folder(spark, f"incremental_late_load/{_digest(tables_dir)}")
    store = incremental.LineStore(spark, root)
    state = incremental.MartState(store)
    incremental.load_deliveries(store, read_transactions(spark, table_path(tables_dir, "retail_lines")))
    state.refresh()
    late = read_transactions(spark, table_path(tables_dir, "late_lines"))
    incremental.load_deliveries(store, late, files_per_load=1)
    state.refresh()
    return state.monthly()


# -- approximate aggregates and samples ---------------------------------------

def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_customers(_model(spark, tables_dir).fact)


def approx_product_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_product_median_price(_model(spark, tables_dir).staged)


def approx_rfm_quintile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_rfm_quintile_edges(_model(spark, tables_dir).rfm_metrics)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(_model(spark, tables_dir).fact)


def sample_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _model(spark, tables_dir)
    return approx.sample_invoices(model.fact, model.dim_country)


def approx_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    invoices = materialize(approx.invoice_values(_model(spark, tables_dir).fact))
    return approx.approx_country_share(invoices)


# -- market baskets ------------------------------------------------------------

def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_pairs(_model(spark, tables_dir).fact)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(_model(spark, tables_dir).fact)


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.association_rules(_model(spark, tables_dir).fact)


# -- customer models -------------------------------------------------------------

def customer_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_kmeans_segments(_model(spark, tables_dir).rfm_metrics)


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.churn_propensity(_model(spark, tables_dir).fact)


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_value_forecast(_model(spark, tables_dir).fact)


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _model(spark, tables_dir)
    return models.monthly_revenue_forecast(model.monthly_performance, model.fact)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_recommendations(_model(spark, tables_dir).fact)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each known buyer is expected to bring in the next twelve months."""
    return planning.customer_lifetime_value(_model(spark, tables_dir).fact)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each merchandise product expected in each of the next four weeks."""
    model = _model(spark, tables_dir)
    return planning.product_demand_forecast(model.fact, model.dim_product)


def basket_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.basket_size_profile(_model(spark, tables_dir).fact)


def price_deviation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.price_deviation_report(_model(spark, tables_dir).fact, catalogue(spark, tables_dir))
