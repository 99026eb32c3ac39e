"""Commercial marts over the fact: KPIs, months, markets, products.

Sale lines are filtered and pruned before any shuffle.  Amounts are summed
as exact decimals and rounded half away from zero; order value and shares
divide the unrounded sums.  Attributes (country names, descriptions) are
attached after aggregating, so joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_start
from tillroll.functions.numeric import ratio, round_amount, round_whole
from tillroll.operators.dimensions import is_merchandise, market_type


def _sales_measures(prefix_revenue: str = "_revenue") -> list:
    return [
        F.sum("sales_revenue").alias(prefix_revenue),
        F.count_distinct("invoice_id").alias("orders"),
        F.count_distinct("customer_id").alias("_customers"),
        F.sum("quantity").alias("_units"),
    ]


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: revenue, orders, customers, order value, units, returns, dates.

    Always exactly one row; with no sales the counts are 0 and the rest null.
    """
    sale = F.col("is_sale")
    sums = fact.select(
        "invoice_id", "customer_id", "quantity", "sales_revenue", "return_value",
        "is_sale", "is_return", "invoice_date",
    ).agg(
        F.sum(F.when(sale, F.col("sales_revenue"))).alias("_revenue"),
        F.count_distinct(F.when(sale, F.col("invoice_id"))).alias("orders"),
        F.count_distinct(F.when(sale, F.col("customer_id"))).alias("customers"),
        F.sum(F.when(sale, F.col("quantity"))).alias("_units"),
        F.sum(F.when(F.col("is_return"), F.col("return_value"))).alias("_returns"),
        F.min(F.when(sale, day_of("invoice_date"))).alias("start_date"),
        F.max(F.when(sale, day_of("invoice_date"))).alias("end_date"),
    )
    return kpi_from_sums(sums)


def kpi_from_sums(sums: DataFrame) -> DataFrame:
    """Round and divide one row of exact sums and counts into the KPI row."""
    return sums.select(
        round_amount("_revenue").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        ratio("_revenue", "orders", 2).alias("average_order_value"),
        round_whole("_units").alias("units_sold"),
        round_amount("_returns").alias("return_value"),
        ratio("_returns", "_revenue", 4).alias("return_value_rate"),
        "start_date",
        "end_date",
    )


def monthly_performance(fact: DataFrame) -> DataFrame:
    """Sales by calendar month (first day); months without sales have no row."""
    monthly = (
        fact.where(F.col("is_sale"))
        .groupBy(month_start("invoice_date").alias("month"))
        .agg(*_sales_measures())
    )
    return monthly_from_sums(monthly)


def monthly_from_sums(monthly: DataFrame) -> DataFrame:
    """Round and divide exact sums and counts by month into the monthly mart."""
    return monthly.select(
        "month",
        round_amount("_revenue").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("_customers").cast("bigint").alias("active_customers"),
        round_whole("_units").alias("units_sold"),
        ratio("_revenue", "orders", 2).alias("average_order_value"),
    )


def country_performance(fact: DataFrame) -> DataFrame:
    """Sales by country with market type, order value and revenue share.

    Lines without a country are left out of the rows and of the share's
    total.  Lines are grouped by the (trimmed) country name, whose market
    type follows from the name; the share window runs over one row per
    country.
    """
    per_country = (
        fact.where(F.col("is_sale") & F.col("country").isNotNull())
        .groupBy("country")
        .agg(*_sales_measures())
    )
    total = F.sum("_revenue").over(Window.partitionBy())
    return per_country.select(
        "country",
        market_type("country").alias("market_type"),
        round_amount("_revenue").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("_customers").cast("bigint").alias("customers"),
        ratio("_revenue", "orders", 2).alias("average_order_value"),
        ratio(F.col("_revenue"), total, 4).alias("revenue_share"),
    )


def product_performance(
    fact: DataFrame, products: DataFrame, merchandise_pattern: str | None = None
) -> DataFrame:
    """Merchandise sales by product, for products with positive revenue.

    Merchandise is decided by the code itself, so service lines are dropped
    before the shuffle; the description is attached per product afterwards.
    Nearly every line is an order or a buyer new to its product, so these are
    counted one after the other, apart from the sums.  Their bare pairs are dealt
    out before equal ones are merged: a task that reads lines holds none of them,
    however many lines it reads.  The number of parts is given, since Spark would
    otherwise join small ones until a task merges millions of pairs.
    """
    sales = fact.where(F.col("is_sale") & is_merchandise(pattern=merchandise_pattern))
    sums = sales.groupBy("product_id").agg(F.sum("sales_revenue").alias("_revenue"), F.sum("quantity").alias("_units"))
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = lambda column, name: (
        sales.where(F.col(column).isNotNull())
        .select("product_id", column)
        .repartition(parts, "product_id", column)
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias(name))
    )
    per_product = (
        sums.where(F.col("_revenue") > 0)
        .join(members("invoice_id", "orders"), "product_id", "left")
        .join(members("customer_id", "_customers"), "product_id", "left")
        .fillna(0, ["orders", "_customers"])
    )
    described = per_product.join(
        products.where(F.col("product_type") == "Merchandise").select(
            "product_id", "product_description"
        ),
        "product_id",
    )
    return described.select(
        "product_id",
        "product_description",
        round_whole("_units").alias("units_sold"),
        round_amount("_revenue").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("_customers").cast("bigint").alias("customers"),
    )
