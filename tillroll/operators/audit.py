"""Audits of the raw deliveries: repeated rows, arrival lag, catalogue coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_local_timestamp
from tillroll.session import broadcast_if_small

SOURCE_VALUE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]


def duplicate_lines_report(source: DataFrame) -> DataFrame:
    """Rows delivered more than once within the same file, with their copy count.

    Rows are compared on all ten source columns as given (null equals null).
    Hashes that occur once rule most rows out first, so tasks hold hashes and
    the few rows that may repeat, not all rows.
    """
    keys = ["source_file", *SOURCE_VALUE_COLUMNS, "loaded_at"]
    hashed = source.select(*keys, F.xxhash64(*keys).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # Only the repeated hashes are held in memory; a merge join would sort all rows.
    candidates = hashed.join(repeated.hint("shuffle_hash"), "_hash", "left_semi")
    counted = candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(
        "source_file", *SOURCE_VALUE_COLUMNS, F.col("copies").cast("bigint")
    )


def arrival_lag_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Lines and invoices by whole days from invoice day to file load day."""
    parts = []
    for name, source in sources.items():
        invoice_time = parse_local_timestamp("InvoiceDate")
        lagged = source.where(invoice_time.isNotNull()).select(
            F.lit(name).alias("table_name"),
            F.datediff(F.to_date("loaded_at"), F.to_date(invoice_time)).cast("int").alias("lag_days"),
            "InvoiceNo",
        )
        parts.append(lagged)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name", "lag_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("InvoiceNo").cast("bigint").alias("invoices"),
    )


def catalogue_orphans(source: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Codes sold but not listed ('unlisted') and listed but never sold ('unsold').

    Lines are reduced to one row per code with its count before comparing,
    so neither side of the anti joins is line-sized.
    """
    sold = (
        source.where(F.col("StockCode").isNotNull())
        .groupBy(F.col("StockCode").alias("stock_code"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    listed = catalogue.select(F.col("StockCode").alias("stock_code")).distinct()
    unlisted = sold.join(broadcast_if_small(listed), "stock_code", "left_anti").select(
        "stock_code", F.lit("unlisted").alias("status"), F.col("lines").cast("bigint")
    )
    unsold = listed.join(sold.select("stock_code"), "stock_code", "left_anti").select(
        "stock_code", F.lit("unsold").alias("status"), F.lit(0).cast("bigint").alias("lines")
    )
    return unlisted.unionByName(unsold)
