"""Line-grain fact table and the quarantine of lines it leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key
from tillroll.functions.parsing import parse_local_timestamp
from tillroll.operators.ranking import with_row_numbers
from tillroll.session import broadcast_if_small

FACT_COLUMNS = [
    "invoice_id",
    "date_key",
    "invoice_date",
    "customer_id",
    "product_id",
    "country_key",
    "quantity",
    "unit_price",
    "line_value",
    "sales_revenue",
    "return_value",
    "is_sale",
    "is_return",
    "is_cancelled",
]


def modelled(staged: DataFrame) -> DataFrame:
    """Staged lines the fact keeps: those with an invoice id and a date."""
    return staged.where(F.col("invoice_id").isNotNull() & F.col("invoice_date").isNotNull())


def fact_lines(staged: DataFrame) -> DataFrame:
    """The fact as the marts read it: no line ids, the country by name.

    Marts group by the country name and derive the market type from it,
    so they need neither the surrogate key nor a join to the dimension.
    """
    return (
        modelled(staged)
        .withColumn("date_key", date_key("invoice_date"))
        .select(*[c for c in FACT_COLUMNS if c != "country_key"], "country")
    )


def with_country_keys(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Resolve the country name to its dimension key (null stays null).

    The dimension is broadcast only after its row count is checked.
    """
    keys = broadcast_if_small(countries.select("country", "country_key"))
    return lines.join(keys, "country", "left").select(*FACT_COLUMNS)


def fact_transactions(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """The published fact: fact_lines plus a dense 1..n transaction_line_id.

    Ids follow the materialised partition layout, so numbering needs no
    global sort; ids are distinct but follow no business order.
    """
    numbered = with_row_numbers(with_country_keys(fact_lines(staged), countries), name="transaction_line_id")
    return numbered.select("transaction_line_id", *FACT_COLUMNS)


def fact_rejects(normalized: DataFrame) -> DataFrame:
    """Lines the fact leaves out, with the reason, for the quarantine table.

    Takes lines after header normalisation but before coercion, so the
    original invoice-date text is still at hand.
    """
    parsed = parse_local_timestamp("invoice_date")
    return normalized.where(F.col("invoice_id").isNull() | parsed.isNull()).select(
        "source_file",
        F.col("invoice_id").alias("invoice_no"),
        F.col("invoice_date").alias("invoice_date_text"),
        F.when(F.col("invoice_id").isNull(), F.lit("missing_invoice"))
        .otherwise(F.lit("bad_date"))
        .alias("reason"),
    )
