"""Declared schemas of the source files and of every published table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Invoice lines as landed from the daily sheet exports: every value column is
# text, exactly as typed; the loader adds the file name and its load time.
SOURCE_LINE_SCHEMA = StructType(
    [
        StructField("InvoiceNo", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", StringType()),
        StructField("InvoiceDate", StringType()),
        StructField("UnitPrice", StringType()),
        StructField("CustomerID", StringType()),
        StructField("Country", StringType()),
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

CATALOGUE_SCHEMA = StructType(
    [
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("product_group", StringType()),
        StructField("list_price", DoubleType()),
        StructField("listed_on", DateType()),
    ]
)

QTY = DecimalType(18, 3)
PRICE = DecimalType(18, 4)
MONEY = DecimalType(37, 7)

STAGED_LINE_SCHEMA = StructType(
    [
        StructField("invoice_id", StringType()),
        StructField("product_id", StringType()),
        StructField("description", StringType()),
        StructField("quantity", QTY),
        StructField("invoice_date", TimestampNTZType()),
        StructField("unit_price", PRICE),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("is_cancelled", BooleanType()),
        StructField("is_sale", BooleanType()),
        StructField("is_return", BooleanType()),
        StructField("line_value", MONEY),
        StructField("sales_revenue", MONEY),
        StructField("return_value", MONEY),
    ]
)


def _struct(spec: str) -> StructType:
    names = {
        "string": StringType(),
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "date": DateType(),
        "boolean": BooleanType(),
        "timestamp_ntz": TimestampNTZType(),
        "map<string,double>": MapType(StringType(), DoubleType()),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.strip().split(" ", 1)
        fields.append(StructField(name, names[kind.strip()]))
    return StructType(fields)


# Published marts, as written and as read back by load_mart.
MART_SCHEMAS = {
    "kpi_summary": _struct(
        "revenue double, orders bigint, customers bigint, average_order_value double, "
        "units_sold bigint, return_value double, return_value_rate double, "
        "start_date date, end_date date"
    ),
    "monthly_performance": _struct(
        "month date, revenue double, orders bigint, active_customers bigint, "
        "units_sold bigint, average_order_value double"
    ),
    "country_performance": _struct(
        "country string, market_type string, revenue double, orders bigint, "
        "customers bigint, average_order_value double, revenue_share double"
    ),
    "product_performance": _struct(
        "product_id string, product_description string, units_sold bigint, "
        "revenue double, orders bigint, customers bigint"
    ),
    "rfm_segments": _struct(
        "customer_id bigint, recency_days bigint, frequency bigint, monetary_value double, "
        "r_score bigint, f_score bigint, m_score bigint, rfm_score string, segment string"
    ),
    "cohort_retention": _struct(
        "cohort_month date, order_month date, cohort_index bigint, cohort_size bigint, "
        "active_customers bigint, retention_rate double"
    ),
    "data_quality": _struct("check_name string, check_value double"),
}

MART_NAMES = tuple(MART_SCHEMAS)
