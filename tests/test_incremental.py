"""Late deliveries: exactly-once file loads, re-sent files, restarts, streaming."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from tillroll.plans.model import LineModel
from tillroll.streaming.lines import UnfinishedStream, catch_up

from .helpers import source

DAY1 = dt.datetime(2024, 1, 6, 3, 0)
DAY2 = dt.datetime(2024, 2, 3, 3, 0)
RESENT = dt.datetime(2024, 2, 20, 3, 0)

# Two delivered files of invoice lines, made up for the test.
FILE1 = [
    ("1", "10A", "Mug", "2", "2024-01-05 10:00:00", "10.00", "1", "United Kingdom"),
    ("2", "20B", "Lamp", "1", "2024-01-05 11:00:00", "40.00", "2", "France"),
]
FILE2 = [
    ("3", "10A", "Mug", "3", "2024-02-01 09:00:00", "12.00", "2", "France"),
    ("4", "10A", "Mug", "1", "2024-01-20 09:00:00", "10.00", "3", "Spain"),
]


def deliveries(spark, resend=True):
    parts = [source(spark, FILE1, "f1.csv", DAY1), source(spark, FILE2, "f2.csv", DAY2)]
    if resend:
        parts.append(source(spark, FILE1, "f1.csv", RESENT))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expected_monthly(spark):
    return sorted(LineModel(deliveries(spark, resend=False)).monthly_performance.collect())


def test_stream_stages_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    for i, (rows, name, loaded) in enumerate([(FILE1, "f1.csv", DAY1), (FILE2, "f2.csv", DAY2), (FILE1, "f1.csv", RESENT)]):
        source(spark, rows, name, loaded).coalesce(1).write.parquet(f"{landing}/d{i}")
        for part in os.listdir(f"{landing}/d{i}"):
            if part.endswith(".parquet"):
                os.rename(f"{landing}/d{i}/{part}", f"{landing}/{i}_{part}")
                os.utime(f"{landing}/{i}_{part}", (1_600_000_000 + i, 1_600_000_000 + i))
    flat = f"{landing}/*.parquet"
    state = catch_up(spark, flat, f"{scratch}/store", f"{scratch}/ckpt", files_per_trigger=1)
    assert state.store.staged().count() == 4
    assert sorted(state.monthly().collect()) == expected_monthly(spark)
    # A restart with nothing new changes nothing.
    again = catch_up(spark, flat, f"{scratch}/store", f"{scratch}/ckpt", files_per_trigger=1)
    assert again.store.staged().count() == 4
    quality = {r.source_file: r.source_rows for r in again.file_quality().collect()}
    assert quality == {"f1.csv": 2, "f2.csv": 2}


def test_streams_at_the_same_time_load_everything(spark, scratch):
    deliveries(spark).repartition("source_file", "loaded_at").write.parquet(f"{scratch}/landing")
    run = lambda i: catch_up(spark, f"{scratch}/landing", f"{scratch}/store{i}", f"{scratch}/ckpt{i}", files_per_trigger=1)
    with ThreadPoolExecutor(2) as pool:
        for state in pool.map(run, range(2)):
            assert sorted(state.monthly().collect()) == expected_monthly(spark)


def test_files_that_the_stream_passed_over_are_an_error(spark, scratch):
    source(spark, FILE1, "f1.csv", DAY1).write.parquet(f"{scratch}/landing")
    catch_up(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt")
    # Another store with the same checkpoint: the stream takes the file for done.
    with pytest.raises(UnfinishedStream, match="f1.csv"):
        catch_up(spark, f"{scratch}/landing", f"{scratch}/other", f"{scratch}/ckpt")
