"""Approximate aggregates and reproducible samples for fast dashboards at scale.

Every estimator here is mergeable, so Spark computes partial summaries per
task and combines them in the shuffle: memory per key is bounded by the
summary size, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.ranking import with_row_numbers
from tillroll.session import broadcast_if_small

# HLL sketch size 2^14 registers: about 0.8% relative standard error, and
# exact counting (list and set modes) for small distinct counts.
HLL_LG_K = 14
# Rank error of percentile_approx is at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_monthly_customers(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct buyers and orders per sale month (HLL sketches)."""
    sales = fact.where(F.col("is_sale"))
    per_month = sales.groupBy(month_start("invoice_date").alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("_buyers"),
        F.hll_sketch_agg("invoice_id", lg_k).alias("_orders"),
    )
    return per_month.select(
        "month",
        F.hll_sketch_estimate("_buyers").cast("bigint").alias("approx_active_customers"),
        F.hll_sketch_estimate("_orders").cast("bigint").alias("approx_orders"),
    )


def approx_product_median_price(staged: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """A positive unit price near the middle rank of each stock code's prices."""
    positive = staged.where(F.col("product_id").isNotNull() & (F.col("unit_price") > 0))
    return positive.groupBy("product_id").agg(
        F.percentile_approx(F.col("unit_price").cast("double"), 0.5, accuracy).alias("approx_median_price")
    )


RFM_MEASURES = ["recency_days", "frequency", "monetary_value"]


def approx_rfm_quintile_edges(metrics: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 20/40/60/80% cut points of each RFM measure."""
    long = metrics.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in RFM_MEASURES])
        ).alias("m")
    ).select("m.measure", "m.value")
    edges = long.groupBy("measure").agg(
        F.percentile_approx("value", [0.2, 0.4, 0.6, 0.8], accuracy).alias("_edges")
    )
    return edges.select("measure", F.posexplode("_edges").alias("_q", "edge")).select(
        "measure", (F.col("_q") + 1).cast("int").alias("q"), "edge"
    )


def approx_top_products(fact: DataFrame, n: int = 50, counters: int = 10_000) -> DataFrame:
    """Stock codes on the most sale lines, in one bounded-memory pass.

    The frequent-items sketch keeps at most ``counters`` codes.  An estimate never
    undercounts and overcounts by at most 3.5 / ``counters`` of the lines, so every
    code above that share is found.
    """
    codes = fact.where(F.col("is_sale") & F.col("product_id").isNotNull())
    top = codes.agg(F.expr(f"approx_top_k(product_id, {n}, {counters})").alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias("product_id"), F.col("count").alias("approx_lines"))
    return found.orderBy(F.desc("approx_lines"), F.asc("product_id"))


def invoice_draw(invoice: str = "invoice_id", seed: int = 42):
    """A seeded uniform draw in [0, 1) per invoice: the same for every line."""
    bits = F.xxhash64(F.lit(seed), F.col(invoice)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_invoices(fact: DataFrame, countries: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Whole invoices sampled at ``fraction`` within each country.

    An invoice belongs to the first country by name on its lines, or to none.  Of a
    country's n invoices those with the smallest seeded draws are taken: ``fraction`` x n
    of them, rounded up or down by a draw of the country's own, so that each
    invoice has the same chance in a country of any size.
    """
    invoices = fact.groupBy("invoice_id").agg(F.coalesce(F.min("country"), F.lit("")).alias("_country"))
    order = [F.col("_country"), F.col("_draw"), F.col("invoice_id")]
    drawn = with_row_numbers(invoices.withColumn("_draw", invoice_draw(seed=seed)), order=order, name="_place")
    # One row a country: how many to take, and where its places begin.
    up = invoice_draw("_country", seed)
    sizes = drawn.groupBy("_country").agg(F.min("_place").alias("_first"), F.floor(F.count("*") * fraction + up).alias("_taken"))
    chosen = drawn.join(broadcast_if_small(sizes), "_country").where(F.col("_place") - F.col("_first") < F.col("_taken"))
    keys = broadcast_if_small(countries.select("country", "country_key"))
    return fact.join(chosen.select("invoice_id"), "invoice_id", "left_semi").join(keys, "country", "left").select(
        "invoice_id", "invoice_date", "customer_id", "product_id", "country_key",
        "quantity", "unit_price", "sales_revenue",
    )


def invoice_values(fact: DataFrame) -> DataFrame:
    """Per sale invoice with a country: its revenue, whole and by country."""
    sales = fact.where(F.col("is_sale") & F.col("country").isNotNull())
    parts = sales.groupBy("invoice_id", "country").agg(F.sum("sales_revenue").cast("double").alias("value"))
    return parts.groupBy("invoice_id").agg(F.sum("value").alias("total"), F.collect_list(F.struct("country", "value")).alias("parts"))


def approx_country_share(invoices: DataFrame, fraction: float = 0.05, least: int = 5_000, seed: int = 42) -> DataFrame:
    """Revenue share per country estimated from a few of the ``invoices`` of ``invoice_values``.

    An invoice's chance grows with its value and is certain for very large ones; the
    others stand for all of their size.  At most ``fraction`` of the invoices or ``least``
    are taken, whichever is more, and the error shrinks with the root of that number.
    """
    # Aim a little lower, as the number taken varies.
    number = 0.95 * F.greatest(F.count("*") * fraction, F.lit(least))
    step = invoices.agg((F.sum("total") / number).alias("_step"))
    chance = F.least(F.col("total") / F.col("_step"), F.lit(1.0))
    taken = invoices.crossJoin(F.broadcast(step)).where(invoice_draw(seed=seed) < chance)
    parts = taken.select(F.explode("parts").alias("part"), chance.alias("_chance"))
    shares = parts.groupBy("part.country").agg(F.sum(F.col("part.value") / F.col("_chance")).alias("_revenue"))
    return shares.select("country", (F.col("_revenue") / F.sum("_revenue").over(Window.partitionBy())).alias("approx_share"))
