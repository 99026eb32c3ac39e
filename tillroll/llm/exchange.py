"""Look-ups of corpus-wide facts for groups of documents.

Several operators ask a question about very many small keys (word counts,
repeated passages) and need the answers next to the texts again.  Documents
are dealt into parts by a hash of their id.  Each part names every key once,
however often it holds it, so a key that occurs everywhere costs one entry a
part and no task ever gathers all its rows.  Keys travel as sorted arrays, one
row for each part and key range; the answers travel back the same way.

``spark.sql.shuffle.partitions`` sets the number of parts and key ranges: size
it so that a shuffle partition holds some tens of megabytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASK = "range int, part int, keys binary, facts binary"
ANSWER = "part int, keys binary, facts binary"


def ranges(spark: SparkSession) -> int:
    """Key ranges, and a quarter of the parts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def parted(docs: DataFrame, id_col: str, text_col: str, **more: Column) -> DataFrame:
    """Id and text (null: empty), further columns, and the part that each row belongs to."""
    parts = 4 * ranges(docs.sparkSession)
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(parts)).cast("int").alias("part"),
        *(x.alias(k) for k, x in more.items()),
    )


def cut(keys: np.ndarray, n: int) -> Iterator[tuple[int, slice]]:
    """Split sorted 64-bit keys into ``n`` even ranges; empty ones are left out."""
    inner = np.array([(i << 64) // n for i in range(1, n)], np.uint64)
    at = [0, *np.searchsorted(keys, inner).tolist(), len(keys)]
    for i in range(n):
        if at[i] < at[i + 1]:
            yield i, slice(at[i], at[i + 1])


def table(columns: dict[str, list], types: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({k: pa.array(v, types[k]) for k, v in columns.items()})


_TYPES = {"range": pa.int32(), "part": pa.int32(), "keys": pa.binary(), "facts": pa.binary()}


def ask(part: int, n: int, keys: np.ndarray, facts: np.ndarray) -> pa.Table:
    """Rows for ``ASK``: sorted keys with one fact each, dealt by key range."""
    out = {"range": [], "part": [], "keys": [], "facts": []}
    for i, s in cut(keys, n):
        out["range"].append(i)
        out["part"].append(part)
        out["keys"].append(keys[s].tobytes())
        out["facts"].append(facts[s].tobytes())
    return table(out, _TYPES)


def answer(parts: np.ndarray, keys: np.ndarray, facts: np.ndarray) -> pa.Table:
    """Rows for ``ANSWER``; ``parts`` says where each key goes."""
    order = np.argsort(parts, kind="stable")
    parts, keys, facts = parts[order], keys[order], facts[order]
    out = {"part": [], "keys": [], "facts": []}
    at = [*np.flatnonzero(np.diff(parts, prepend=-1)).tolist(), len(parts)] if len(parts) else [0]
    for a, b in zip(at, at[1:]):
        out["part"].append(int(parts[a]))
        out["keys"].append(keys[a:b].tobytes())
        out["facts"].append(facts[a:b].tobytes())
    return table(out, {k: _TYPES[k] for k in out})


def gathered(rows: pa.Table, fact: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, facts and parts of all rows of one range or part, sorted by key."""
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["keys"]]
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, fact), np.zeros(0, np.int32)
    facts = np.concatenate([np.frombuffer(x.as_buffer(), fact) for x in rows["facts"]])
    parts = np.repeat(rows["part"].to_numpy().astype(np.int32), [len(x) for x in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    return keys[order], facts[order], parts[order]
