"""Data-quality reconciliation: reported as name/value rows, never enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SOURCE_CHECKS = [
    "missing_customer_rows",
    "missing_description_rows",
    "zero_or_negative_price_rows",
    "cancelled_invoice_rows",
]
CHECK_ORDER = [
    "source_rows",
    *SOURCE_CHECKS,
    "modeled_fact_rows",
    "orphan_customer_keys",
    "orphan_product_keys",
]


def _as_checks(row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (check_name, check_value) rows."""
    return row.select(*[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        [], names, "check_name", "check_value"
    )


def _source_counts(staged: DataFrame) -> DataFrame:
    """All staging-side counts in one pass over the lines."""
    return staged.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_rows"),
        F.count_if(F.col("description").isNull()).alias("missing_description_rows"),
        F.count_if(F.col("unit_price") <= 0).alias("zero_or_negative_price_rows"),
        F.count_if(F.col("is_cancelled")).alias("cancelled_invoice_rows"),
    )


def source_profile(staged: DataFrame) -> DataFrame:
    """Missing customer / description, non-positive price, cancelled lines."""
    return _as_checks(_source_counts(staged), SOURCE_CHECKS)


def row_reconciliation(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """source_rows against modeled_fact_rows."""
    counts = staged.agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(
        fact.agg(F.count(F.lit(1)).alias("modeled_fact_rows"))
    )
    return _as_checks(counts, ["source_rows", "modeled_fact_rows"])


def _fact_counts(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines in all, and those whose keys have no dimension row, in one pass over the fact.

    Each line names its two keys, and the dimensions name those they hold.
    Lines are counted by key before the shuffle, so a hot key costs one row a task.
    """
    key = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("key"))
    used = fact.select(
        F.inline(F.array(key("customer", "customer_id"), key("product", "product_id"))), F.lit(1).alias("lines")
    )
    known = customers.select(key("customer", "customer_id").alias("k")).unionAll(
        products.select(key("product", "product_id").alias("k"))
    )
    known = known.where("k.key is not null").select("k.kind", "k.key", F.lit(0).alias("lines"))
    per_key = (
        used.withColumn("known", F.lit(False))
        .unionByName(known.withColumn("known", F.lit(True)))
        .groupBy("kind", "key")
        .agg(F.sum("lines").alias("lines"), F.max("known").alias("known"))
    )
    lines = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))
    is_customer = F.col("kind") == "customer"
    return per_key.agg(
        lines(is_customer).alias("modeled_fact_rows"),
        lines(is_customer & ~F.col("known") & F.col("key").isNotNull()).alias("orphan_customer_keys"),
        lines(~is_customer & ~F.col("known")).alias("orphan_product_keys"),
    )


def orphan_keys(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """orphan_customer_keys (nulls exempt) and orphan_product_keys (nulls count)."""
    return _as_checks(_fact_counts(fact, customers, products), ["orphan_customer_keys", "orphan_product_keys"])


def data_quality(
    staged: DataFrame, fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """The eight checks, in their fixed order, as (check_name, check_value)."""
    source = _as_checks(_source_counts(staged), ["source_rows", *SOURCE_CHECKS])
    return source.unionByName(_as_checks(_fact_counts(fact, customers, products), CHECK_ORDER[-3:]))


def check_position(name_col: str = "check_name"):
    """Position of a check in the fixed report order, for sorting."""
    expr = F.lit(len(CHECK_ORDER))
    for i, name in reversed(list(enumerate(CHECK_ORDER))):
        expr = F.when(F.col(name_col) == name, F.lit(i)).otherwise(expr)
    return expr
