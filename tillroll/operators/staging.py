"""Cleaning of raw invoice lines into the staging table.

The five steps never drop or de-duplicate a row:

1. ``normalize_headers`` - snake_case names plus two model renames;
2. ``coerce_types``      - lenient parsing, bad values become null;
3. ``strip_text``        - Unicode trimming of description and country;
4. ``classify_lines``    - cancelled / sale / return flags, never null;
5. ``line_measures``     - exact line value, sales revenue, clipped return value.

Together they are one projection, so Spark runs them in a single
whole-stage-codegen pass over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    MONEY_TYPE,
    PRICE_TYPE,
    QUANTITY_TYPE,
    parse_decimal,
    parse_local_timestamp,
    parse_whole_number,
)
from tillroll.functions.text import snake_case, strip_unicode

# The model calls invoices and stock codes by their business names.
MODEL_RENAMES = {"invoice_no": "invoice_id", "stock_code": "product_id"}

TYPED_COLUMNS = [
    "invoice_id",
    "product_id",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]


def clean_name(source_name: str, renames: dict[str, str] | None = None) -> str:
    """Model column name for one source header."""
    name = snake_case(source_name)
    return (MODEL_RENAMES if renames is None else renames).get(name, name)


def normalize_headers(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to snake_case, then apply the model renames."""
    return df.toDF(*[clean_name(c, renames) for c in df.columns])


def header_map(spark: SparkSession, source: DataFrame) -> DataFrame:
    """One row per source column: 1-based position, source and clean name."""
    rows = [(i + 1, c, clean_name(c)) for i, c in enumerate(source.columns)]
    return spark.createDataFrame(rows, "position int, source_name string, clean_name string")


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse the eight text columns; unparsable values become null.

    Ids stay verbatim text; quantity and price become decimals; the invoice
    time a zone-less timestamp; customer ids whole numbers.  Columns other
    than the eight pass through unchanged.
    """
    return df.withColumns(
        {
            "invoice_id": F.col("invoice_id").cast("string"),
            "product_id": F.col("product_id").cast("string"),
            "description": F.col("description").cast("string"),
            "quantity": parse_decimal("quantity", QUANTITY_TYPE),
            "invoice_date": parse_local_timestamp("invoice_date"),
            "unit_price": parse_decimal("unit_price", PRICE_TYPE),
            "customer_id": parse_whole_number("customer_id"),
            "country": F.col("country").cast("string"),
        }
    )


def strip_text(df: DataFrame, cols: tuple[str, ...] = ("description", "country")) -> DataFrame:
    """Trim Unicode white space from description and country only."""
    return df.withColumns({c: strip_unicode(c) for c in cols})


def classify_lines(df: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Add is_cancelled, is_sale and is_return; unknown operands give false.

    A line is never both a sale and a return, but can be neither (zero
    quantity, or a free or negatively priced line).
    """
    cancelled = F.coalesce(F.col("invoice_id").startswith(cancel_prefix), F.lit(False))
    positive = F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))
    negative = F.coalesce(F.col("quantity") < 0, F.lit(False))
    return df.withColumn("is_cancelled", cancelled).withColumns(
        {
            "is_sale": positive & ~F.col("is_cancelled"),
            "is_return": negative | F.col("is_cancelled"),
        }
    )


def line_measures(df: DataFrame) -> DataFrame:
    """Add line_value, sales_revenue and return_value, all exact decimals.

    return_value on a return line is the negated line value clipped at zero
    (null when the value is unknown), so a cancelled line with positive
    quantity and price returns nothing.
    """
    zero = F.lit(0).cast(MONEY_TYPE)
    value = (F.col("quantity") * F.col("unit_price")).cast(MONEY_TYPE)
    clipped = F.when(F.col("line_value") < 0, -F.col("line_value")).when(
        F.col("line_value") >= 0, zero
    )
    return df.withColumn("line_value", value).withColumns(
        {
            "sales_revenue": F.when(F.col("is_sale"), F.col("line_value")).otherwise(zero),
            "return_value": F.when(F.col("is_return"), clipped).otherwise(zero),
        }
    )


def stage_transactions(source: DataFrame) -> DataFrame:
    """Raw invoice lines -> staging rows (one per source row, none dropped).

    Further source columns pass through as they are, after the derived ones; one that
    is named like a derived column gets ``source_`` in front.
    """
    lines = normalize_headers(source)
    lines = lines.withColumnsRenamed({c: f"source_{c}" for c in _DERIVED if c in lines.columns})
    staged = line_measures(classify_lines(strip_text(coerce_types(lines))))
    delivery = [c for c in _DELIVERY if c in lines.columns]
    extra = [c for c in lines.columns if c not in TYPED_COLUMNS and c not in _DELIVERY]
    return staged.select(*TYPED_COLUMNS, *delivery, *_DERIVED, *extra)


_DELIVERY = ["source_file", "loaded_at"]
_DERIVED = [
    "is_cancelled",
    "is_sale",
    "is_return",
    "line_value",
    "sales_revenue",
    "return_value",
]
