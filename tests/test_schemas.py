"""Column names and types of the queries whose results have no reference SQL."""

import pytest

from tillroll.plans import jobs

from .oracle import data_dir

KPI = ("revenue double, orders bigint, customers bigint, average_order_value double, units_sold bigint, "
       "return_value double, return_value_rate double, start_date date, end_date date")

SCHEMAS = {
    "fact_transactions": "transaction_line_id bigint, invoice_id string, date_key int, invoice_date timestamp_ntz, "
    "customer_id bigint, product_id string, country_key bigint, quantity decimal(18,3), unit_price decimal(18,4), "
    "line_value decimal(37,7), sales_revenue decimal(37,7), return_value decimal(37,7), is_sale boolean, "
    "is_return boolean, is_cancelled boolean",
    "build_warehouse": KPI + ", data_quality map<string,double>",
    "metrics_document": KPI + ", data_quality map<string,double>",
    "report_bundle": "section string, row_number bigint, row_json string",
    "frequent_itemsets": "items array<string>, size int, baskets bigint, support double",
    "association_rules": "antecedent array<string>, consequent string, support double, confidence double, lift double",
    "customer_kmeans_segments": "customer_id bigint, cluster int, distance double",
    "churn_propensity": "customer_id bigint, churn_probability double",
    "customer_value_forecast": "customer_id bigint, predicted_revenue double",
    "product_recommendations": "customer_id bigint, rank int, product_id string, score double",
    "approx_monthly_customers": "month date, approx_active_customers bigint, approx_orders bigint",
    "approx_product_median_price": "product_id string, approx_median_price double",
    "approx_rfm_quintile_edges": "measure string, q int, edge double",
    "approx_top_products": "product_id string, approx_lines bigint",
    "sample_invoices": "invoice_id string, invoice_date timestamp_ntz, customer_id bigint, product_id string, "
    "country_key bigint, quantity decimal(18,3), unit_price decimal(18,4), sales_revenue decimal(37,7)",
    "approx_country_share": "country string, approx_share double",
}


def _spec(text):
    return [tuple(part.strip().split(" ", 1)) for part in text.split(", ")]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_columns_and_types(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == _spec(SCHEMAS[name])
