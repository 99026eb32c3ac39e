"""Upkeep of a stored warehouse: same rows before, during and after, also when it is stopped."""

import datetime as dt
import glob

import pytest

from tillroll.plans import upkeep, warehouse

from .helpers import source
from .test_golden import GOLDEN

NOW = dt.timedelta(0)


@pytest.fixture
def root(spark, scratch):
    """Two runs of a few tables, the second one in many small files."""
    lines = source(spark, GOLDEN)
    for parts in (1, 6):
        tables = {"staging_lines": lines.union(lines).repartition(parts), "countries": lines.select("Country").coalesce(1)}
        warehouse.save_tables(spark, tables, f"{scratch}/wh", "tables")
    return f"{scratch}/wh"


def rows(spark, root):
    run, tables = warehouse.latest_run(spark, root)
    return {t: sorted(run.read(spark, t).collect(), key=repr) for t in tables}


def test_small_files_merge_and_old_runs_go(spark, root):
    before = rows(spark, root)
    found = {r.table_name: tuple(r)[1:] for r in upkeep.maintain_warehouse(spark, root, NOW).collect()}
    lines = 2 * len(GOLDEN)
    assert found == {"staging_lines": (lines, 6, 1, 1), "countries": (len(GOLDEN), 1, 1, 1)}
    assert rows(spark, root) == before
    assert len(glob.glob(f"{root}/runs/*")) == 1 and len(glob.glob(f"{root}/runs/**/*.parquet", recursive=True)) == 2
    again = upkeep.maintain_warehouse(spark, root, NOW).collect()
    assert [tuple(r)[2:] for r in again] == [(1, 1, 0), (1, 1, 0)]
    names = warehouse.register_views(spark, root)
    assert spark.table("staging_lines").count() == lines and "countries" in names


def test_large_files_stay_where_they_are(spark, root, monkeypatch):
    run, _ = warehouse.latest_run(spark, root)
    sizes = upkeep.data_files(spark, run.path("tables/staging_lines"))
    monkeypatch.setattr(upkeep, "SMALL_FILE", sorted(sizes.values())[3])
    before = rows(spark, root)
    upkeep.maintain_warehouse(spark, root, NOW)
    run, _ = warehouse.latest_run(spark, root)
    kept = set(run.files["tables/staging_lines"]) & set(sizes)
    assert kept == {path for path, size in sizes.items() if size >= upkeep.SMALL_FILE} and rows(spark, root) == before


def test_queries_under_way_keep_their_files(spark, root):
    reading = {t: warehouse.latest_run(spark, root)[0].read(spark, t) for t in ("tables/staging_lines", "tables/countries")}
    before = rows(spark, root)
    assert {r.runs_removed for r in upkeep.maintain_warehouse(spark, root).collect()} == {0}
    assert {t: sorted(df.collect(), key=repr) for t, df in reading.items()} == before == rows(spark, root)


@pytest.mark.parametrize("stop_at", ["publish", "outdated_folders", "_remove"])
def test_a_stopped_upkeep_loses_nothing(spark, root, monkeypatch, stop_at):
    before = rows(spark, root)

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(upkeep, stop_at, stop)
        with pytest.raises(InterruptedError):
            upkeep.maintain_warehouse(spark, root, NOW)
    assert rows(spark, root) == before
    upkeep.maintain_warehouse(spark, root, NOW)
    assert rows(spark, root) == before
    assert len(glob.glob(f"{root}/runs/**/*.parquet", recursive=True)) == 2


def test_folders_of_other_processes_are_only_named(spark, root, monkeypatch):
    monkeypatch.setattr(upkeep, "MADE_HERE", set())
    outdated = upkeep.outdated_folders(spark, root)
    assert len(outdated) == 1 and upkeep.maintain_warehouse(spark, root, NOW).first().runs_removed == 0
    assert glob.glob(outdated[0])


def test_a_build_that_finishes_meanwhile_stays_current(spark, root):
    old, tables = warehouse.latest_run(spark, root)
    warehouse.save_tables(spark, {"countries": source(spark, GOLDEN[:1])}, root, "tables")
    warehouse.publish(spark, warehouse.Run(root, old.run_id, old.finished_at, 1), tables)
    assert rows(spark, root).keys() == {"tables/countries"}


def test_merging_moves_whole_files_without_a_shuffle(spark, scratch, monkeypatch):
    run = warehouse.Run(f"{scratch}/wh", "many")
    spark.range(0, 12000, 1, 12).selectExpr("id", "id div 1000 as load").write.parquet(run.path("staging"))
    files = upkeep.data_files(spark, run.path("staging"))
    monkeypatch.setattr(upkeep, "MERGED_FILE", sum(files.values()) // 2)
    merged = upkeep._merge_small_files(spark, run, "staging", files)
    found = spark.read.parquet(*merged).selectExpr("id", "load", "_metadata.file_name as file")
    assert len(merged) == 2 and found.count() == found.select("id").distinct().count() == 12000
    assert found.groupBy("load").agg({"file": "min"}).count() == found.select("load", "file").distinct().count() == 12
