"""Ad hoc analyses over the marts and the fact.

Queries over marts read one row per month, country, product or customer,
so their windows and top-k sorts are small; the running share of product
revenue still uses the distributed ranking helper because the product list
is not bounded.  Queries over the fact pre-aggregate lines per key before
any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_start
from tillroll.functions.numeric import exact_amount, ratio, round_amount, round_ratio, round_whole
from tillroll.operators.cohorts import cohorts_of
from tillroll.operators.dimensions import is_merchandise, market_type
from tillroll.session import broadcast_if_small
from tillroll.operators.ranking import with_running_sum


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows in a total order (planned as a bounded top-k sort)."""
    return df.orderBy(*order).limit(n)


def revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of rounded revenue against the previous row."""
    previous = F.lag("revenue").over(Window.orderBy("month"))
    return monthly.select(
        "month",
        "revenue",
        "orders",
        "average_order_value",
        round_ratio(F.try_divide(F.col("revenue"), previous) - 1, 4).alias("revenue_mom"),
    )


def top_international_markets(countries: DataFrame, n: int = 10, ascending: bool = False) -> DataFrame:
    """International countries with the most revenue (ties by name).

    ``ascending`` re-sorts the chosen rows smallest first, as a horizontal
    bar chart draws them.
    """
    international = countries.where(F.col("market_type") == "International")
    top = top_n(international, [F.desc("revenue"), F.asc("country")], n).select(
        "country", "revenue", "orders", "customers", "average_order_value", "revenue_share"
    )
    return top.orderBy(F.asc("revenue"), F.desc("country")) if ascending else top


def product_concentration(products: DataFrame, threshold: float = 0.80) -> DataFrame:
    """Best sellers whose cumulative share of product revenue stays within threshold.

    Shares are running sums of rounded revenue (revenue descending, ties by
    product id) over the total.  The product that crosses the threshold is
    excluded, so the result can be empty.
    """
    columns = products.columns
    running = with_running_sum(
        products.withColumn("_tr_amount", exact_amount("revenue")),
        order=[F.desc("revenue"), F.asc("product_id")],
        value="_tr_amount",
        name="_tr_cum",
        total="_tr_total",
    )
    share = F.try_divide(F.col("_tr_cum").cast("double"), F.col("_tr_total").cast("double"))
    return (
        running.withColumn("cumulative_revenue_share", share)
        .where(F.col("cumulative_revenue_share") <= threshold)
        .select(*columns, "cumulative_revenue_share")
    )


def at_risk_customers(rfm: DataFrame, segment: str = "At Risk", n: int = 25) -> DataFrame:
    """Highest-value customers of one segment, as a win-back list."""
    members = rfm.where(F.col("segment") == segment)
    return top_n(members, [F.desc("monetary_value"), F.asc("customer_id")], n).select(
        "customer_id", "recency_days", "frequency", "monetary_value", "rfm_score", "segment"
    )


def early_retention(retention: DataFrame, max_index: int = 6) -> DataFrame:
    """Retention cells for offsets 0..max_index."""
    return retention.where(F.col("cohort_index").between(0, max_index)).select(
        "cohort_month", "cohort_index", "cohort_size", "active_customers", "retention_rate"
    )


def peak_months(monthly: DataFrame, n: int = 4) -> DataFrame:
    """The n months with the highest revenue (ties by month)."""
    return top_n(monthly, [F.desc("revenue"), F.asc("month")], n)


def segment_value(rfm: DataFrame) -> DataFrame:
    """Customers and revenue per RFM segment."""
    return rfm.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        round_amount(F.sum(exact_amount("monetary_value"))).alias("revenue"),
    )


def weighted_retention(retention: DataFrame, max_index: int = 6) -> DataFrame:
    """Per offset: active buyers over cohort sizes, summed across cohorts.

    A cohort with no row at an offset is left out of that offset's
    denominator, exactly as the sparse retention table implies.
    """
    cells = retention.where(F.col("cohort_index").between(0, max_index))
    return cells.groupBy("cohort_index").agg(
        ratio(F.sum("active_customers"), F.sum("cohort_size"), 4).alias("weighted_retention")
    )


def customer_profile(customers: DataFrame, cohort_rows: DataFrame, rfm: DataFrame) -> DataFrame:
    """One wide row per known customer: dimension, cohort and RFM attributes."""
    return (
        customers.join(cohorts_of(cohort_rows), "customer_id", "left")
        .join(
            rfm.select("customer_id", "recency_days", "frequency", "monetary_value", "rfm_score", "segment"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id", "first_seen_date", "last_seen_date", "primary_country", "cohort_month",
            "recency_days", "frequency", "monetary_value", "rfm_score", "segment",
        )
    )


def segment_country_mix(profile: DataFrame) -> DataFrame:
    """Segment counts and value per primary country (null country its own group)."""
    return (
        profile.where(F.col("segment").isNotNull())
        .groupBy("primary_country", "segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            round_amount(F.sum(exact_amount("monetary_value"))).alias("revenue"),
        )
    )


def _buyer_month_sales(fact: DataFrame) -> DataFrame:
    """Sale revenue per (buyer, month), combined map-side before any join."""
    return (
        fact.where(F.col("is_sale") & F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(F.sum("sales_revenue").alias("_revenue"))
    )


def cohort_revenue(fact: DataFrame, cohort_rows: DataFrame, retention: DataFrame) -> DataFrame:
    """Sales value of each acquisition cohort at each month offset."""
    sizes = retention.where(F.col("cohort_index") == 0).select("cohort_month", "cohort_size")
    cells = (
        _buyer_month_sales(fact)
        .join(cohorts_of(cohort_rows), "customer_id")
        .groupBy("cohort_month", "month")
        .agg(F.sum("_revenue").alias("_revenue"))
        .join(sizes, "cohort_month")
    )
    return cells.select(
        "cohort_month",
        ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
        .cast("bigint")
        .alias("cohort_index"),
        "cohort_size",
        round_amount("_revenue").alias("revenue"),
        ratio("_revenue", "cohort_size", 2).alias("revenue_per_cohort_customer"),
    )


def new_vs_returning_revenue(fact: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Monthly revenue of first-month buyers, returning buyers and anonymous sales."""
    known = _buyer_month_sales(fact).join(cohorts_of(cohort_rows), "customer_id")
    is_new = F.col("cohort_month") == F.col("month")
    zero = F.lit(0).cast("decimal(38,7)")
    known_months = known.groupBy("month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("_revenue"))).alias("_new"),
        F.sum(F.when(~is_new, F.col("_revenue"))).alias("_returning"),
    )
    anonymous = (
        fact.where(F.col("is_sale") & F.col("customer_id").isNull())
        .groupBy(month_start("invoice_date").alias("month"))
        .agg(F.sum("sales_revenue").alias("_anonymous"))
    )
    months = known_months.join(anonymous, "month", "full")
    return months.select(
        "month",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce("returning_customers", F.lit(0)).cast("bigint").alias("returning_customers"),
        round_amount(F.coalesce("_new", zero)).alias("new_revenue"),
        round_amount(F.coalesce("_returning", zero)).alias("returning_revenue"),
        round_amount(F.coalesce("_anonymous", zero)).alias("anonymous_revenue"),
    )


def invoice_summary(fact: DataFrame) -> DataFrame:
    """Order-level fact: one row per invoice id (verbatim)."""
    zero = F.lit(0).cast("decimal(38,7)")
    per_invoice = fact.groupBy("invoice_id").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("_units"),
        F.sum("sales_revenue").alias("_sales"),
        F.sum("return_value").alias("_returns"),
        F.bool_or("is_cancelled").alias("is_cancelled"),
    )
    return per_invoice.select(
        "invoice_id",
        "invoice_date",
        "customer_id",
        F.col("lines").cast("bigint"),
        round_whole("_units").alias("units"),
        round_amount(F.coalesce("_sales", zero)).alias("sales_revenue"),
        round_amount(F.coalesce("_returns", zero)).alias("return_value"),
        "is_cancelled",
    )


def purchase_gaps(fact: DataFrame) -> DataFrame:
    """Days between consecutive purchase days of each known buyer.

    The window runs over distinct (buyer, day) pairs, at most one per day
    of the span per buyer, so a hot account stays a bounded partition.
    """
    days = (
        fact.where(F.col("is_sale") & F.col("customer_id").isNotNull())
        .select("customer_id", day_of("invoice_date").alias("purchase_day"))
        .distinct()
    )
    previous = F.lag("purchase_day").over(Window.partitionBy("customer_id").orderBy("purchase_day"))
    return (
        days.withColumn("previous_day", previous)
        .where(F.col("previous_day").isNotNull())
        .select(
            "customer_id",
            "purchase_day",
            "previous_day",
            F.datediff("purchase_day", "previous_day").cast("bigint").alias("gap_days"),
        )
    )


def product_return_rates(fact: DataFrame) -> DataFrame:
    """Per merchandise product: revenue, return value, return lines and rate."""
    zero = F.lit(0).cast("decimal(38,7)")
    per_product = (
        fact.where(is_merchandise() & (F.col("is_sale") | F.col("is_return")))
        .groupBy("product_id")
        .agg(
            F.sum("sales_revenue").alias("_revenue"),
            F.sum(F.when(F.col("is_return"), F.col("return_value"))).alias("_returns"),
            F.count_if("is_return").alias("return_lines"),
        )
    )
    returns = F.coalesce("_returns", zero)
    return per_product.select(
        "product_id",
        round_amount("_revenue").alias("revenue"),
        round_amount(returns).alias("return_value"),
        F.col("return_lines").cast("bigint"),
        ratio(returns, "_revenue", 4).alias("return_rate"),
    )


def country_month_performance(fact: DataFrame) -> DataFrame:
    """Sales by country and month."""
    cells = (
        fact.where(F.col("is_sale") & F.col("country").isNotNull())
        .groupBy("country", month_start("invoice_date").alias("month"))
        .agg(
            F.sum("sales_revenue").alias("_revenue"),
            F.count_distinct("invoice_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return cells.select(
        "country",
        "month",
        round_amount("_revenue").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        ratio("_revenue", "orders", 2).alias("average_order_value"),
    )


def product_month_performance(fact: DataFrame) -> DataFrame:
    """Monthly units, revenue and orders per merchandise product."""
    cells = (
        fact.where(F.col("is_sale") & is_merchandise())
        .groupBy("product_id", month_start("invoice_date").alias("month"))
        .agg(
            F.sum("quantity").alias("_units"),
            F.sum("sales_revenue").alias("_revenue"),
            F.count_distinct("invoice_id").alias("orders"),
        )
    )
    return cells.select(
        "product_id",
        "month",
        round_whole("_units").alias("units_sold"),
        round_amount("_revenue").alias("revenue"),
        F.col("orders").cast("bigint"),
    )


def monthly_returns(fact: DataFrame) -> DataFrame:
    """Returns and cancellations by month against that month's sales."""
    zero = F.lit(0).cast("decimal(38,7)")
    months = (
        fact.where(F.col("is_sale") | F.col("is_return"))
        .groupBy(month_start("invoice_date").alias("month"))
        .agg(
            F.count_if("is_return").alias("return_lines"),
            F.count_distinct(F.when(F.col("is_cancelled"), F.col("invoice_id"))).alias("cancelled_invoices"),
            F.sum(F.when(F.col("is_return"), F.col("return_value"))).alias("_returns"),
            F.sum(F.when(F.col("is_sale"), F.col("sales_revenue"))).alias("_revenue"),
        )
    )
    revenue = F.coalesce("_revenue", zero)
    return months.select(
        "month",
        F.col("return_lines").cast("bigint"),
        F.col("cancelled_invoices").cast("bigint"),
        round_amount("_returns").alias("return_value"),
        round_amount(revenue).alias("revenue"),
        ratio("_returns", revenue, 4).alias("return_value_rate"),
    )


def basket_size_profile(fact: DataFrame) -> DataFrame:
    """Order size by month and market: lines, products, units and value per invoice.

    Lines without a country form their own group (null market type).  Lines are first reduced to one row per sale invoice (map-side combined),
    then invoices are summarised per (month, market type).
    """
    per_invoice = (
        fact.where(F.col("is_sale"))
        .groupBy(
            month_start("invoice_date").alias("month"),
            F.when(F.col("country").isNotNull(), market_type("country")).alias("market_type"),
            "invoice_id",
        )
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_distinct("product_id").alias("_products"),
            F.sum("quantity").alias("_units"),
            F.sum("sales_revenue").alias("_value"),
        )
    )
    cells = per_invoice.groupBy("month", "market_type").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("_lines").alias("_lines"),
        F.sum("_products").alias("_products"),
        F.sum("_value").alias("_value"),
        F.count_if(F.col("_units") >= 1000).alias("bulk_invoices"),
    )
    return cells.select(
        "month",
        "market_type",
        F.col("invoices").cast("bigint"),
        ratio("_lines", "invoices", 2).alias("lines_per_invoice"),
        ratio("_products", "invoices", 2).alias("products_per_invoice"),
        ratio("_value", "invoices", 2).alias("value_per_invoice"),
        F.col("bulk_invoices").cast("bigint"),
    )


def price_deviation_report(fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per listed merchandise code and month: median sale price against list price.

    deviation = median line price / list price - 1 (negative for discounts),
    rounded to 4 places.  The catalogue has one row per code and is
    broadcast after a size check; the median is exact and interpolated.
    """
    cells = (
        fact.where(F.col("is_sale") & is_merchandise())
        .groupBy("product_id", month_start("invoice_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.median(F.col("unit_price").cast("double")).alias("median_price"),
        )
    )
    listed = catalogue.where(F.col("list_price") > 0).select(
        F.col("StockCode").alias("product_id"), "list_price"
    )
    return cells.join(broadcast_if_small(listed), "product_id").select(
        "product_id",
        "month",
        F.col("lines").cast("bigint"),
        "median_price",
        "list_price",
        round_ratio(F.col("median_price") / F.col("list_price") - 1, 4).alias("deviation"),
    )
