"""Link texts whose SimHash fingerprints differ in a few bits.

Two fingerprints are at least as far apart as their distances to any third one
differ.  So every fingerprint gets a table of its Hamming distances to many
reference fingerprints; a pair whose tables differ by more than the allowed bits
in any place is discarded, and only the rest are compared bit by bit.  To spare
most pairs even that, fingerprints only meet in groups that share a block of bits:
with one block more than bits may differ, near ones share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.grouping import grouped, new_group, pieces, split_crowds, whole_groups
from tillroll.llm.near_copies import connected
from tillroll.session import materialize

SHINGLE = 4
BITS = 64
DISTANCE = 4
#: Fingerprints in a group; larger groups are split by another block.
CROWD = 4096
#: Reference fingerprints: any fixed ones do, as far apart as random ones are.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)


def _hashes(text: str | None) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of the shingles of a text, in pieces of bounded size."""
    before: list[bytes] = []
    seen = False
    for piece in pieces((text or "").encode().lower()):  # bytes.lower() changes A-Z only
        words = before + piece.split()
        before = words[-SHINGLE + 1 :]
        if len(words) < SHINGLE:
            continue
        joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends.tolist()]
        spans = zip(starts, (ends[SHINGLE - 1 :] - 1).tolist())
        yield np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        seen = True
    if before and not seen:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(before), 42)], np.uint64)


def fingerprint(text: str | None) -> int:
    """The bits that more than half of the shingle hashes have; zero without words."""
    ones, n = np.zeros(BITS, np.int64), 0
    for hashes in _hashes(text):
        for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
            ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([fingerprint(x.as_py()) for x in batch["text"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])


def near_pairs(group: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the first one it is linked with, directly or not, in its group.

    ``group`` is sorted.  Pairs that others have already linked are passed over.
    """
    table = np.bitwise_count(prints ^ PIVOTS[:, None]).astype(np.int8)
    # By distance to the first reference: once a partner is too far off, so are those behind it.
    order = np.lexsort((table[0], group))
    group, table, prints = group[order], table[:, order], prints[order]
    root = np.arange(len(prints))
    left, step = root, 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        left = left[(group[left] == group[left + step]) & (table[0, left + step] - table[0, left] <= distance)]
        a = left[root[left] != root[left + step]]
        for row in table[1:]:
            a = a[np.abs(row[a] - row[a + step]) <= distance]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        b = a + step
        while len(a):
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while not np.array_equal(root, jump := root[root]):
                root = jump
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
    out = np.empty_like(order)
    out[order] = order[root]
    return out


def _blocks(mask: int, count: int) -> list[int]:
    """``mask`` with one more block of bits each time; the blocks cut the free bits evenly."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    cuts = [len(free) * i // count for i in range(count + 1)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in pairwise(cuts) if a < b]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """``a, b``: links that connect the same values of ``fingerprint`` as all pairs within ``distance`` bits would."""
    spark = prints.sparkSession
    masks = [0]

    def finer(rows: DataFrame) -> DataFrame:
        nonlocal masks
        steps = [(_signed(m), _signed(more)) for m in masks for more in _blocks(m, distance + 1)]
        masks = sorted({more & (1 << BITS) - 1 for _, more in steps})
        # A few rows: the ways to choose blocks, whatever the number of fingerprints.
        ways = F.broadcast(spark.createDataFrame(steps, "mask bigint, more bigint"))
        return rows.join(ways, "mask").select(
            F.col("more").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("more")).alias("shared"), "fingerprint"
        )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["mask", "shared"]):
            value = table["fingerprint"].to_numpy()
            first = near_pairs(np.cumsum(new_group(table, ["mask", "shared"])), value.view(np.uint64), distance)
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_pydict({"a": value[linked], "b": value[first[linked]]})

    rows = finer(prints.select("fingerprint").distinct().withColumn("mask", F.lit(0).cast("bigint")))
    keys = ["mask", "shared"]
    return grouped(split_crowds(rows, keys, finer, crowd), keys).mapInArrow(links, "a bigint, b bigint")


def near_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", distance: int = DISTANCE) -> DataFrame:
    """The SimHash fingerprint of each text and the component of near ones that it belongs to.

    Shingles are ``SHINGLE`` words, A-Z lower-cased and repeats counted; a shorter
    text is one shingle.  Texts without words, null and empty ones included, have
    fingerprint zero and are linked like any other.  Returns one row per input
    row: ``doc_id, fingerprint bigint, component_id``, the smallest id that links
    lead to (null if all ids there are).
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialize(texts.mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint"))
    classes = connected(link_fingerprints(signed, distance)).select(F.col("node").alias("fingerprint"), "class_id")
    smallest = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    smallest = smallest.join(classes, "fingerprint", "left").withColumn("class_id", F.coalesce("class_id", "fingerprint"))
    component = smallest.groupBy("class_id").agg(F.min("doc_id").alias("component_id"))
    of_print = smallest.select("fingerprint", "class_id").join(component, "class_id").drop("class_id")
    return signed.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
