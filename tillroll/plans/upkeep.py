"""Upkeep of a warehouse: merge small files and remove what newer runs have replaced.

The rows of small files are written once more as few larger files, next to the
old ones; large files stay where they are.  A new revision of the run then
switches its readers over in one step, and only after that are the old files
removed.  An upkeep that stops at any point leaves every table readable, and the
next one clears away what it left behind.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.warehouse import MADE_HERE, Run, finished_runs, latest_run, now, publish

SMALL_FILE = 32 << 20
MERGED_FILE = 256 << 20


def data_files(spark: SparkSession, *paths: str) -> dict[str, int]:
    """Parquet files below some folders, or given themselves, with their sizes (their contents are not read)."""
    listed = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(list(paths))
    return {r.path: r.length for r in listed.select("path", "length").collect()}


def _merge_small_files(spark: SparkSession, run: Run, table: str, files: dict[str, int]) -> list[str]:
    """The files of a table after its small ones have been merged."""
    small = [path for path, size in files.items() if size < SMALL_FILE]
    if len(small) < 2:
        return list(files)
    folder = f"{run.folder}/merged-{uuid.uuid4().hex}/{table}"
    MADE_HERE.add(folder)
    count = max(1, sum(files[path] for path in small) // MERGED_FILE)
    # Tasks read whole files: a shuffle would move their rows unpacked, many times the size of the files.
    spark.read.parquet(*small).coalesce(count).write.parquet(folder)
    return [path for path in files if path not in small] + list(data_files(spark, folder))


def outdated_folders(spark: SparkSession, root: str, keep: dt.timedelta = dt.timedelta(0)) -> list[str]:
    """Folders of runs that a newer one replaced longer than ``keep`` ago, removed or not."""
    runs = finished_runs(spark, root).groupBy("run_id").agg(F.min("finished_at").alias("finished_at"))
    # One row for each build ever published.
    replaced = runs.withColumn("replaced_at", F.lead("finished_at").over(Window.orderBy("finished_at", "run_id")))
    return [Run(root, r.run_id).folder for r in replaced.where(F.col("replaced_at") <= F.lit(now() - keep)).collect()]


def _remove(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder if this process has made it; False if not, or if it's gone already."""
    hadoop, settings = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    store = target.getFileSystem(settings)
    full = lambda x: store.makeQualified(hadoop.Path(x)).toString()
    if not any(f"{full(path)}/".startswith(f"{full(made)}/") for made in MADE_HERE):
        return False
    return store.delete(target, True)


def maintain_warehouse(spark: SparkSession, root: str, keep: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Merge the current run's small files and remove outdated runs and replaced files.

    Queries that started before the switch go on reading the old files, so these stay
    for the time ``keep``.  Only what this process has built itself is removed; for
    older folders ``outdated_folders`` tells the storage's own clean-up what may go.
    Returns one row per table: ``table_name, rows, files_before, files_after, runs_removed``.
    """
    run, tables = latest_run(spark, root)
    stored = [t for t in tables if t.split("/")[0] in ("staging", "quarantine", "tables", "marts")]
    before = {t: data_files(spark, *run.files.get(t, [run.path(t)])) for t in stored}
    after = {t: _merge_small_files(spark, run, t, files) for t, files in before.items()}
    changed = {t: files for t, files in after.items() if set(files) != set(before[t])}
    if changed:
        run = replace(run, revision=run.revision + 1, files=run.files | changed)
        publish(spark, run, tables)
    removed = sum(_remove(spark, folder) for folder in outdated_folders(spark, root, keep))
    revised = finished_runs(spark, root).where(F.col("run_id") == run.run_id).agg(F.max("revised_at")).first()[0]
    if revised and revised <= now() - keep:
        live = {path for files in after.values() for path in files}
        for path in set(data_files(spark, run.folder)) - live:
            _remove(spark, path)
    rows = [(t.split("/")[-1], run.read(spark, t).count(), len(before[t]), len(after[t]), removed) for t in stored]
    return spark.createDataFrame(rows, "table_name string, rows bigint, files_before bigint, files_after bigint, runs_removed bigint")
