"""Recency, frequency and monetary scoring of known buyers.

Quintiles are by position, not by value: customers are ordered by
(measure, customer_id) and cut into five consecutive buckets, so equal
values can land in different buckets.  The order is computed with the
distributed ranking helper, never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of
from tillroll.functions.numeric import round_amount
from tillroll.operators.ranking import position_bucket, with_row_numbers

DEFAULT_SEGMENT = "Needs Attention"


def snapshot_date(fact: DataFrame) -> DataFrame:
    """One row: the day after the latest invoice day of any fact line."""
    return fact.agg(F.date_add(F.max(day_of("invoice_date")), 1).alias("snapshot_date"))


def rfm_metrics(fact: DataFrame) -> DataFrame:
    """Per known buyer: recency (days), frequency (invoices), monetary value.

    Returns never reduce the monetary value, but they do move the snapshot.
    The per-customer distinct count is planned as a two-step aggregate keyed
    first on (customer, invoice), which spreads a hot customer over tasks.
    """
    per_customer = (
        fact.where(F.col("is_sale") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(day_of("invoice_date")).alias("_last_day"),
            F.count_distinct("invoice_id").alias("frequency"),
            F.sum("sales_revenue").alias("_value"),
        )
    )
    # The snapshot is a single row, so the cross join is a broadcast of one row.
    return per_customer.crossJoin(F.broadcast(snapshot_date(fact))).select(
        "customer_id",
        F.datediff("snapshot_date", "_last_day").cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        round_amount("_value").alias("monetary_value"),
    )


def rfm_scores(metrics: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add r_score, f_score, m_score (1-5) and the three-digit rfm_score."""
    scored = metrics
    for measure, name in (("recency_days", "_r"), ("frequency", "_f"), ("monetary_value", "_m")):
        scored = with_row_numbers(
            scored,
            order=[F.col(measure).asc_nulls_first(), F.col("customer_id").asc_nulls_first()],
            name=f"{name}_rank",
            total="_n",
            partitions=partitions,
        )
        scored = scored.withColumn(name, position_bucket(f"{name}_rank", "_n")).drop(f"{name}_rank", "_n")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_value",
        (F.lit(6) - F.col("_r")).cast("bigint").alias("r_score"),
        F.col("_f").alias("f_score"),
        F.col("_m").alias("m_score"),
    ).withColumn("rfm_score", F.concat_ws("", "r_score", "f_score", "m_score"))


def segment_of(r: str = "r_score", f: str = "f_score", m: str = "m_score"):
    """The six RFM segments as one expression; the first matching rule wins."""
    r_, f_, m_ = F.col(r), F.col(f), F.col(m)
    return (
        F.when((r_ >= 4) & (f_ >= 4) & (m_ >= 4), F.lit("Champions"))
        .when((r_ >= 3) & (f_ >= 3), F.lit("Loyal"))
        .when((r_ >= 4) & (f_ <= 2), F.lit("Promising"))
        .when((r_ <= 2) & (f_ >= 3), F.lit("At Risk"))
        .when((r_ == 1) & (f_ <= 2), F.lit("Hibernating"))
        .otherwise(F.lit(DEFAULT_SEGMENT))
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Assign each scored buyer to one of six segments."""
    return scores.withColumn("segment", segment_of())
