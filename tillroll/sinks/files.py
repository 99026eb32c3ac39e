"""File sinks: Parquet tables, CSV exports, JSON documents and JSON-lines bundles.

Every writer targets a fresh folder of its run (see ``plans.warehouse``),
so a write never has to remove what an earlier run left behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.schemas import MART_SCHEMAS

# JSON options: keep null fields (as JSON null) and write plain ISO dates.
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}

# CSV options: header row, quotes escaped by doubling, nulls as empty fields,
# blank text as an empty quoted field, and fields that may hold line breaks;
# outer spaces are kept (Spark's writer trims them unless told not to).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str) -> None:
    """Write one table as Parquet into a new folder."""
    df.write.mode("errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write comma-separated text with a header, rows in ``order``.

    A sort before the write range-partitions the rows, so the numbered part
    files hold consecutive slices of the order without funnelling the table
    through one task.
    """
    out = df.orderBy(*order) if order else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_mart(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an exported mart back with its declared types.

    Spark takes any field equal to ``nullValue`` for a null, quoted or not, so
    blank text only survives with a value that no field has.
    """
    options = CSV_OPTIONS | {"nullValue": "\x00"}
    return spark.read.schema(MART_SCHEMAS[name]).options(**options).csv(path)


def write_json(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write JSON lines with nulls kept, optionally one folder per value of a column."""
    writer = df.write.mode("errorifexists").options(**JSON_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)
