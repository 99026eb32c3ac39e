"""Ad hoc findings from the built marts.

Five bounded findings: the peak months, the top international markets,
value per RFM segment, retention weighted across cohorts and the best
selling products.  ``insights`` returns them as one table of JSON rows;
``print_insights`` shows them on the console.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import analysis, reports

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def findings(marts: dict[str, DataFrame]) -> list[tuple[str, DataFrame, list]]:
    countries = marts["country_performance"]
    return [
        ("months", analysis.peak_months(marts["monthly_performance"]), [F.desc("revenue"), F.asc("month")]),
        ("countries", analysis.top_n(
            countries.where(F.col("market_type") == "International"),
            [F.desc("revenue"), F.asc("country")], 5), [F.desc("revenue"), F.asc("country")]),
        ("rfm", analysis.segment_value(marts["rfm_segments"]), [F.desc("revenue"), F.asc("segment")]),
        ("retention", analysis.weighted_retention(marts["cohort_retention"]), [F.asc("cohort_index")]),
        ("products", reports.top_products(marts["product_performance"], 5,
                                          ["product_description", "revenue", "units_sold", "product_id"]),
         [F.desc("revenue"), F.asc("product_id")]),
    ]


def insights(marts: dict[str, DataFrame]) -> DataFrame:
    """(finding, row_number, row_json) for the five findings."""
    parts = []
    for name, df, order in findings(marts):
        shown = [c for c in df.columns if c != "product_id"] if name == "products" else df.columns
        parts.append(
            df.select(
                F.lit(name).alias("finding"),
                F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("row_number"),
                F.to_json(F.struct(*shown), JSON_OPTIONS).alias("row_json"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def print_insights(marts: dict[str, DataFrame]) -> None:
    """Show each finding on the console (each is a handful of rows)."""
    for name, df, order in findings(marts):
        print(f"\n{name.upper()}")
        df.orderBy(*order).show(truncate=False)
