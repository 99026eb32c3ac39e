"""The end-to-end batch build and the published warehouse layout.

Layout below a warehouse root::

    runs/<run_id>/staging                 staged lines
    runs/<run_id>/quarantine              lines the fact leaves out, with reasons
    runs/<run_id>/tables/<name>           dimensions and the fact
    runs/<run_id>/marts/<name>            the seven marts (Parquet)
    runs/<run_id>/exports/<name>          the seven marts as CSV with header
    runs/<run_id>/metrics                 the metrics document (JSON)
    runs/<run_id>/merged-<id>/<table>     files that replace small ones of a table
    _runs                                 one row per finished run, and one per upkeep of it

A run writes only into its own new folder and is published by appending
its row to ``_runs`` once everything is written.  Readers resolve the
latest finished run, so a new run replaces every output of the previous
one for its readers, and a run that stops half-way is never seen.
``plans.upkeep`` merges small files and removes outdated runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import quality, reports
from tillroll.operators.fact import fact_lines, fact_rejects, fact_transactions
from tillroll.plans.model import LineModel
from tillroll.schemas import MART_NAMES, MART_SCHEMAS
from tillroll.session import balanced_for_write
from tillroll.sinks.files import read_csv_mart, write_csv, write_json, write_table

RUNS_TABLE = "_runs"
RUNS_SCHEMA = (
    "run_id string, finished_at timestamp_ntz, tables array<string>, "
    "revision int, revised_at timestamp_ntz, files map<string,array<string>>"
)
#: Folders that this process has made, the only ones that it may remove.
MADE_HERE: set[str] = set()


def mart_order(name: str) -> list:
    """Row order of a mart when it is exported or reported: the measure,
    then the entity key, so ties are always broken the same way."""
    orders = {
        "kpi_summary": [],
        "monthly_performance": [F.asc("month")],
        "country_performance": [F.desc("revenue"), F.asc("country")],
        "product_performance": [F.desc("revenue"), F.asc("product_id")],
        "rfm_segments": [F.desc("monetary_value"), F.asc("customer_id")],
        "cohort_retention": [F.asc("cohort_month"), F.asc("cohort_index")],
        "data_quality": [quality.check_position()],
    }
    return orders[name]


class MartNotFound(LookupError):
    """A mart was asked for that no finished run has published."""


@dataclass(frozen=True)
class Run:
    """A build's folder; ``files`` lists those of tables whose small files have been merged."""

    root: str
    run_id: str
    finished_at: dt.datetime | None = None
    revision: int = 0
    files: dict[str, list[str]] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/runs/{self.run_id}"

    def path(self, kind: str, name: str = "") -> str:
        return f"{self.folder}/{kind}/{name}".rstrip("/")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A published Parquet table, such as ``staging`` or ``marts/kpi_summary``."""
        return spark.read.parquet(*self.files.get(table, [self.path(table)]))


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_run(root: str) -> Run:
    run = Run(root, f"{now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
    MADE_HERE.add(run.folder)
    return run


def publish(spark: SparkSession, run: Run, tables: list[str]) -> None:
    """Record a finished run, or a revision of one; from now on readers resolve to it."""
    row = (run.run_id, run.finished_at or now(), tables, run.revision, now(), run.files)
    spark.createDataFrame([row], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run.root.rstrip('/')}/{RUNS_TABLE}")


def finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the runs table; empty where nothing has been published."""
    try:
        return spark.read.schema(RUNS_SCHEMA).parquet(f"{root.rstrip('/')}/{RUNS_TABLE}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS_SCHEMA)


def latest_run(spark: SparkSession, root: str) -> tuple[Run, list[str]]:
    """The most recently finished run, as last revised, and the tables it published."""
    newest = [F.desc("finished_at"), F.desc("run_id"), F.desc_nulls_last("revision")]
    last = finished_runs(spark, root).orderBy(*newest).first()
    if last is None:
        raise MartNotFound(f"no finished run below {root}")
    return Run(root, last.run_id, last.finished_at, last.revision or 0, last.files or {}), list(last.tables)


def load_mart(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a published mart back with its declared column types.

    ``fmt`` is ``parquet`` (the mart table) or ``csv`` (its export).  Raises
    ``MartNotFound`` when no finished run published a mart of that name.
    """
    run, tables = latest_run(spark, root)
    kind = "marts" if fmt == "parquet" else "exports"
    if f"{kind}/{name}" not in tables or name not in MART_SCHEMAS:
        raise MartNotFound(f"mart {name!r} was not published as {fmt} by run {run.run_id}")
    if fmt == "csv":
        return read_csv_mart(spark, run.path("exports", name), name)
    return spark.read.schema(MART_SCHEMAS[name]).parquet(*run.files.get(f"marts/{name}", [run.path("marts", name)]))


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, kind: str = "marts") -> Run:
    """Write a set of tables as one new run and publish it.

    Readers of the root switch to these tables at once; the previous run's
    files stay where they were.
    """
    run = new_run(root)
    for name, df in tables.items():
        write_table(df, run.path(kind, name))
    publish(spark, run, [f"{kind}/{n}" for n in tables])
    return run


def save_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> Run:
    """Write and publish a set of marts as one run."""
    return save_tables(spark, marts, root, "marts")


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every Parquet table of the latest run as a temporary view.

    Views are named after the table (``monthly_performance``, ``fact_transactions``,
    ...), for ad hoc SQL with ``spark.sql``.
    """
    run, tables = latest_run(spark, root)
    names = []
    for entry in tables:
        kind, _, name = entry.partition("/")
        if kind in ("marts", "tables") and name:
            run.read(spark, entry).createOrReplaceTempView(name)
            names.append(name)
        elif entry == "staging":
            run.read(spark, entry).createOrReplaceTempView("raw_transactions")
            names.append("raw_transactions")
    return names


def metrics_document(kpis: DataFrame, checks: DataFrame) -> DataFrame:
    """The KPI row plus a ``data_quality`` map of every check name to its value.

    The checks are one row each (eight in total), so collecting them into
    one map inside the aggregate is bounded.
    """
    quality_map = checks.agg(
        F.map_from_entries(F.collect_list(F.struct("check_name", "check_value"))).alias("data_quality")
    )
    return kpis.crossJoin(F.broadcast(quality_map))


def mart_tables(model: LineModel) -> dict[str, DataFrame]:
    """The seven marts of a line model, in publication order."""
    return {
        "kpi_summary": model.kpi_summary,
        "monthly_performance": model.monthly_performance,
        "country_performance": model.country_performance,
        "product_performance": model.product_performance,
        "rfm_segments": model.rfm_segments,
        "cohort_retention": model.cohort_retention,
        "data_quality": quality.data_quality(model.staged, model.fact, model.dim_customer, model.dim_product),
    }


def export_marts_csv(spark: SparkSession, marts: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each mart as CSV in its own order; report data rows per mart.

    The counts are read back from the written files, so they describe what
    actually landed.
    """
    written = []
    for name, df in marts.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(df, path, mart_order(name))
        written.append(read_csv_mart(spark, path, name).select(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows_written")))
    out = written[0]
    for part in written[1:]:
        out = out.unionByName(part)
    return out.select("mart", F.col("rows_written").cast("bigint"))


def report_sections(marts: dict[str, DataFrame]) -> list[tuple[str, DataFrame, list]]:
    """The seven workbook sections: (name, rows, order)."""
    rfm = marts["rfm_segments"]
    return [
        ("kpis", marts["kpi_summary"], [F.lit(1)]),
        ("monthly", marts["monthly_performance"], [F.asc("month")]),
        ("markets", reports.top_markets(marts["country_performance"]), [F.desc("revenue"), F.asc("country")]),
        ("products", reports.top_products(marts["product_performance"]), [F.desc("revenue"), F.asc("product_id")]),
        ("segments", reports.segment_profile(rfm), [F.desc("revenue"), F.asc("segment")]),
        ("cohorts", reports.cohort_matrix(marts["cohort_retention"]), [F.asc("cohort_month")]),
        ("quality", marts["data_quality"], [quality.check_position()]),
    ]


def report_bundle(marts: dict[str, DataFrame]) -> DataFrame:
    """(section, row_number, row_json) rows of the workbook payload.

    Every section is bounded (one KPI row, one row per month, cohort or
    check, top-16 markets, top-20 products, six segments), so numbering
    each section with a plain window is cheap.
    """
    parts = []
    for section, df, order in report_sections(marts):
        body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_FIELD_OPTIONS)
        parts.append(
            df.select(
                F.lit(section).alias("section"),
                F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("row_number"),
                body.alias("row_json"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


JSON_FIELD_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def build_warehouse(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Stage, model, build marts, count checks, export and publish one run.

    Each layer is written once and read back before the next, so no layer is
    recomputed by the ones above it and a lost executor only costs the
    tasks of the layer in flight.  Returns the metrics document row.
    """
    run = new_run(root)
    raw = LineModel(source)
    write_table(balanced_for_write(raw.staged), run.path("staging"))
    write_table(fact_rejects(raw.normalized), run.path("quarantine"))

    model = LineModel(source, staged=spark.read.parquet(run.path("staging")))
    dims = ["dim_date", "dim_customer", "dim_product", "dim_country"]
    for name in dims:
        write_table(getattr(model, name), run.path("tables", name))
        model.seed(name, spark.read.parquet(run.path("tables", name)))

    write_table(fact_transactions(model.staged, model.dim_country), run.path("tables", "fact_transactions"))
    model.seed("fact", fact_lines(model.staged))

    marts = mart_tables(model)
    for name, df in marts.items():
        write_table(df, run.path("marts", name))
    saved = {name: spark.read.parquet(run.path("marts", name)) for name in marts}

    export_marts_csv(spark, saved, run.path("exports")).collect()
    document = metrics_document(saved["kpi_summary"], saved["data_quality"])
    write_json(document, run.path("metrics"))

    published = ["staging", "quarantine", *[f"tables/{n}" for n in [*dims, "fact_transactions"]]]
    published += [f"marts/{n}" for n in MART_NAMES] + [f"exports/{n}" for n in MART_NAMES] + ["metrics"]
    publish(spark, run, published)
    return read_metrics(spark, root)


METRICS_SCHEMA = (
    "revenue double, orders bigint, customers bigint, average_order_value double, units_sold bigint, "
    "return_value double, return_value_rate double, start_date date, end_date date, "
    "data_quality map<string,double>"
)


def read_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics document of the latest finished run."""
    run, _ = latest_run(spark, root)
    return spark.read.schema(METRICS_SCHEMA).options(**JSON_FIELD_OPTIONS).json(run.path("metrics"))
