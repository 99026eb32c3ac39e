"""Load invoice-line files and the catalogue with declared schemas."""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll.operators.staging import clean_name
from tillroll.schemas import CATALOGUE_SCHEMA, SOURCE_LINE_SCHEMA

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]",
}


def read_transactions(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read any number of invoice-line files as text columns.

    Parquet and CSV are both read against the declared all-text schema, so
    coercion (with its null-on-error rules) happens in one place later on
    and a malformed cell can never fail the scan.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.schema(SOURCE_LINE_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(*paths)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(paths)
    raise ValueError(f"unsupported source format: {fmt}")


def read_changing_lines(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read files whose columns differ in number, order or spelling, matched by header.

    Headers that clean to the same name (``Customer ID``, ``CustomerID``) are one column.
    The result has the declared columns, null where a file lacks one, and
    then every further column that any file has, with its values as they are.  In
    Parquet files a column must have the same type everywhere.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "parquet":
        table = spark.read.option("mergeSchema", True).parquet(*paths)
        return _by_header(table, table.columns)
    if fmt != "csv":
        raise ValueError(f"unsupported source format: {fmt}")
    types = {clean_name(f.name): f.dataType for f in SOURCE_LINE_SCHEMA}
    found = None
    for header, files in _csv_headers(spark, paths).items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        schema = StructType()
        for i, name in enumerate(names):
            schema.add(f"_{i}", types.get(clean_name(name), StringType()))
        part = _by_header(spark.read.schema(schema).options(**CSV_OPTIONS).csv(files), names)
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    return spark.createDataFrame([], SOURCE_LINE_SCHEMA) if found is None else found


def _csv_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The first line of the files, and which files have it.  Spark reads the first block of each file for it."""
    lines = spark.read.text(paths).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("_at")
    )
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "_at").alias("header"))
    headers: dict[str, list[str]] = {}
    # One short row for each file, as in Spark's own list of files.
    for row in first.orderBy("file_path").collect():
        headers.setdefault(row.header, []).append(unquote(row.file_path))
    return headers


def _by_header(table: DataFrame, headers: list[str]) -> DataFrame:
    """The declared columns of ``table`` by header, then the others under the first header that names them."""
    table = table.toDF(*[f"_{i}" for i in range(len(headers))])
    places: dict[str, list[int]] = {}
    for i, header in enumerate(headers):
        places.setdefault(clean_name(header), []).append(i)
    value = lambda at: F.coalesce(*[F.col(f"_{i}") for i in at]) if at else F.lit(None)
    declared = [value(places.pop(clean_name(f.name), [])).cast(f.dataType).alias(f.name) for f in SOURCE_LINE_SCHEMA]
    return table.select(*declared, *[value(at).alias(name) for name, at in places.items()])


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalogue (one row per stock code)."""
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named table below a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
