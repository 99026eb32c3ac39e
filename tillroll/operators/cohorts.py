"""Acquisition cohorts and monthly retention of known buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, months_apart
from tillroll.functions.numeric import ratio


def buyer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_month) over sale lines of known buyers.

    A grouped distinct: map-side combining collapses each task's lines to
    one row per buyer and month before the shuffle.
    """
    return (
        fact.where(F.col("is_sale") & F.col("customer_id").isNotNull())
        .select("customer_id", month_start("invoice_date").alias("order_month"))
        .distinct()
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Each buyer's active months, tagged with their first sale month.

    The window runs over buyer-month pairs (at most one per month of the
    span per buyer), never over lines.
    """
    return buyer_months(fact).withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )


def cohorts_of(customer_cohort_rows: DataFrame) -> DataFrame:
    """One row per buyer: customer_id, cohort_month."""
    return customer_cohort_rows.where(F.col("order_month") == F.col("cohort_month")).select(
        "customer_id", "cohort_month"
    )


def cohort_retention(customer_cohort_rows: DataFrame) -> DataFrame:
    """Per (cohort, active month): offset, cohort size, active buyers, rate.

    Every buyer is active in their own cohort month, so a cohort's size is
    its active count at offset 0; the size window runs over cohort cells,
    never over buyers.  Offsets with no buyer have no row.
    """
    cells = customer_cohort_rows.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    cells = cells.withColumn("cohort_index", months_apart("cohort_month", "order_month"))
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("cohort_size", size).select(
        "cohort_month",
        "order_month",
        "cohort_index",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        ratio("active_customers", "cohort_size", 4).alias("retention_rate"),
    )
