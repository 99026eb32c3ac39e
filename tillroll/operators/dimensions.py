"""Star-schema dimensions built from staged lines.

Each dimension is a grouped aggregate, so Spark combines map-side before
the shuffle: the shuffle carries one partial row per key and task, not one
row per line, and a hot key (the wholesale account) costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, iso_weekday

DOMESTIC_MARKET = "United Kingdom"


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per calendar day that occurs as an invoice date.

    Not a full calendar: days with no line have no row.
    """
    days = staged.select(F.to_date("invoice_date").alias("calendar_date")).where(
        F.col("calendar_date").isNotNull()
    ).distinct()
    weekday = iso_weekday("calendar_date")
    return days.select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.quarter("calendar_date").alias("quarter"),
        F.month("calendar_date").alias("month"),
        F.date_format("calendar_date", "MMMM").alias("month_name"),
        F.date_format("calendar_date", "yyyy-MM").alias("year_month"),
        weekday.alias("weekday_number"),
        F.date_format("calendar_date", "EEEE").alias("weekday_name"),
        (weekday >= 6).alias("is_weekend"),
    )


def dim_customer(staged: DataFrame) -> DataFrame:
    """Per known customer: first and last day seen, most frequent country.

    All lines count (sales, returns, adjustments, repeats).  Country ties go
    to the smallest name.  Anonymous lines are dropped before the shuffle.
    Lines are counted by customer and country first, so no task sorts lines.
    """
    day = F.to_date("invoice_date")
    counted = (
        staged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.min(day).alias("_first"), F.max(day).alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    most = F.min(F.when(F.col("country").isNotNull(), F.struct(-F.col("_n"), "country")))
    return counted.groupBy("customer_id").agg(
        F.min("_first").alias("first_seen_date"),
        F.max("_last").alias("last_seen_date"),
        most["country"].alias("primary_country"),
    )


def is_merchandise(product_id: str = "product_id", pattern: str | None = None):
    """Merchandise codes start with a digit; the rest are service codes.

    ``pattern`` replaces the rule with a regular expression on the code.
    """
    if pattern is not None:
        return F.coalesce(F.col(product_id).rlike(pattern), F.lit(False))
    first = F.substring(F.col(product_id), 1, 1)
    return first.between("0", "9") & (F.length(first) == 1)


def dim_product(staged: DataFrame, merchandise_pattern: str | None = None) -> DataFrame:
    """Per stock code: latest description, median positive price, type.

    The latest description comes from the line with the greatest invoice
    time among lines with both values; ties go to the greatest text.  The
    median is exact (interpolated), over every line with a positive price.
    Lines are counted by code, description and price first, so no task sorts lines.
    """
    price = F.when(F.col("unit_price") > 0, F.col("unit_price").cast("double"))
    counted = (
        staged.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "description", price.alias("_price"))
        .agg(F.max("invoice_date").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    latest = F.max(
        F.when(F.col("description").isNotNull() & F.col("_last").isNotNull(), F.struct("_last", "description"))
    )
    return (
        counted.groupBy("product_id")
        .agg(
            latest["description"].alias("product_description"),
            F.percentile("_price", 0.5, F.col("_n")).alias("median_unit_price"),
        )
        .withColumn(
            "product_type",
            F.when(is_merchandise(pattern=merchandise_pattern), F.lit("Merchandise")).otherwise(
                F.lit("Service or adjustment")
            ),
        )
    )


def market_type(country: str = "country", domestic: str = DOMESTIC_MARKET):
    """'Domestic' for the home market, else 'International'."""
    return F.when(F.col(country) == domestic, F.lit("Domestic")).otherwise(F.lit("International"))


def dim_country(staged: DataFrame, domestic: str = DOMESTIC_MARKET) -> DataFrame:
    """Distinct countries keyed 1..n in name order, with the market type.

    The ranking window runs after the distinct, over one row per country.
    """
    countries = staged.select("country").where(F.col("country").isNotNull()).distinct()
    return countries.select(
        F.dense_rank().over(Window.orderBy("country")).cast("bigint").alias("country_key"),
        "country",
        market_type("country", domestic).alias("market_type"),
    )
