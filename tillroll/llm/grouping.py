"""Groups of rows that tasks compare within: kept small, and handed over whole.

Searches for similar values first put the candidates under shared keys.  A key
that very many rows share is split under finer keys until each group fits a
task, so no row is left out and no task gathers a crowd.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import broadcast_if_small, materialize


def split_crowds(rows: DataFrame, keys: list[str], finer: Callable[[DataFrame], DataFrame], limit: int) -> DataFrame:
    """Put the rows of groups larger than ``limit`` under the keys that ``finer`` gives them, until none is left."""
    small = None
    while True:
        rows = materialize(rows)
        crowds = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).select(*keys)
        if crowds.isEmpty():
            return rows if small is None else small.unionByName(rows)
        crowds = broadcast_if_small(crowds)
        rest = rows.join(crowds, keys, "left_anti")
        small = rest if small is None else small.unionByName(rest)
        rows = finer(rows.join(crowds, keys, "left_semi"))


def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a group next to each other, for ``whole_groups``."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 1 << 17) -> Iterator[pa.Table]:
    """Gather the sorted batches of a task into tables of about ``rows`` rows that cut no group."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(waiting)
        ends = np.flatnonzero(new_group(table, keys))
        if len(ends) and ends[-1]:
            yield table.slice(0, ends[-1])
            table = table.slice(ends[-1])
        waiting, size = table.to_batches(), table.num_rows
    if size:
        yield pa.Table.from_batches(waiting)


def new_group(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Whether each row's keys differ from those of the row before."""
    new = np.zeros(table.num_rows, bool)
    if len(new):
        new[0] = True
    for key in keys:
        column = table[key].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return new


def pieces(text: bytes, size: int = 1 << 22) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes, cut at white space only."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]
