"""Report tables behind the dashboard and the workbook payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import exact_amount, round_amount, round_ratio
from tillroll.operators.analysis import top_n

COHORT_OFFSETS = 12


def top_products(products: DataFrame, n: int = 20, cols: list[str] | None = None) -> DataFrame:
    """Best sellers by revenue (ties by product id), optionally narrowed."""
    best = top_n(products, [F.desc("revenue"), F.asc("product_id")], n)
    return best.select(*cols) if cols else best


def top_markets(countries: DataFrame, n: int = 16) -> DataFrame:
    """Countries with the most revenue, domestic market included."""
    return top_n(countries, [F.desc("revenue"), F.asc("country")], n)


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """The (month, revenue) series of the trend chart."""
    return monthly.select("month", "revenue")


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, revenue, median recency and median orders."""
    return rfm.groupBy("segment").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        round_amount(F.sum(exact_amount("monetary_value"))).alias("revenue"),
        round_ratio(F.median(F.col("recency_days").cast("double")), 1).alias("median_recency_days"),
        F.median(F.col("frequency").cast("double")).alias("median_orders"),
    )


def customer_value_points(rfm: DataFrame) -> DataFrame:
    """Per customer: frequency, value, segment and recency for the scatter chart."""
    return rfm.select("customer_id", "frequency", "monetary_value", "segment", "recency_days")


def _pivot(cells: DataFrame, key: str, offsets: int) -> DataFrame:
    """Retention rates pivoted to one column per offset 0..offsets.

    The offsets are fixed, so Spark needs no extra pass to discover them and
    unreached offsets come out as all-null columns.
    """
    wide = cells.groupBy(key).pivot("cohort_index", list(range(offsets + 1))).agg(
        F.max("retention_rate")
    )
    return wide.select(key, *[F.col(str(i)).alias(f"month_{i}") for i in range(offsets + 1)])


def cohort_matrix(retention: DataFrame, max_index: int = COHORT_OFFSETS) -> DataFrame:
    """One row per cohort, columns month_0..month_12 of retention rates."""
    cells = retention.where(F.col("cohort_index") <= max_index)
    return _pivot(cells, "cohort_month", max_index)


def cohort_heatmap(retention: DataFrame, horizon: int = 6) -> DataFrame:
    """The retention pivot at a chosen horizon, rows labelled ``yyyy-MM``.

    The horizon is clamped to 1..min(12, largest offset) inside the plan (a
    one-row aggregate joined by broadcast), so nothing is collected.
    """
    limit = retention.agg(
        F.greatest(F.lit(1), F.least(F.lit(horizon), F.lit(COHORT_OFFSETS), F.max("cohort_index"))).alias(
            "_tr_h"
        )
    )
    cells = (
        retention.crossJoin(F.broadcast(limit))
        .where(F.col("cohort_index") <= F.col("_tr_h"))
        .withColumn("cohort", F.date_format("cohort_month", "yyyy-MM"))
    )
    return _pivot(cells, "cohort", max(1, min(horizon, COHORT_OFFSETS)))
