"""Group near-duplicate texts with ProbMinHash signatures.

Every shingle of a text sends arrivals, as a Poisson process with its count as
the rate, to random registers; each register keeps the shingle that came first.
Two texts agree in a register with the probability Jaccard similarity of their
weighted shingles.  Once every register is taken, a shingle whose next arrival
is later than all of them can stop, so most send one or two.  Texts that agree
in a band of registers are candidates, and their whole shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import Spans, Words, blocks, mix, run_starts
from tillroll.llm.grouping import grouped, new_group, whole_groups
from tillroll.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
#: Texts of a band that one task holds; larger bands are compared in blocks of this size.
CROWD = 1024
_BITS = np.uint64(40)


def _shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a block: row, 40-bit name and count.  Texts of fewer than five words are one shingle."""
    words = Words(data, starts, lower=True)
    size = np.diff(words.bounds)
    count = np.where(size > 0, np.maximum(size - SHINGLE + 1, 1), 0)
    row = np.repeat(np.arange(len(size)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + words.bounds[row]
    name = Spans(words.name).span(at, np.minimum(at + SHINGLE, words.bounds[row + 1]))
    # Row and name in one number, so that one plain sort groups them.
    key = np.sort((row.astype(np.uint64) << _BITS) | (name >> (np.uint64(64) - _BITS)))
    first = run_starts(key)
    key, count = key[first], np.diff(np.append(first, len(key)))
    return (key >> _BITS).astype(np.int64), key & np.uint64((1 << int(_BITS)) - 1), count


def signatures(row: np.ndarray, name: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
    """ProbMinHash registers of each row (0 throughout for rows without shingles)."""
    size = BANDS * ROWS
    soonest, holder = np.full(rows * size, np.inf), np.zeros(rows * size, np.uint64)
    time, step = np.zeros(len(row)), 0
    while len(row):
        step += 1
        draw = mix(name * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step))
        time = time - np.log((draw >> np.uint64(11)).astype(np.float64) / 2**53 + 2**-54) / count
        register = row * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(soonest, register, time)
        won = soonest[register] == time
        holder[register[won]] = name[won] + np.uint64(1)
        latest = soonest.reshape(rows, size).max(axis=1)
        on = time < latest[row]
        row, name, count, time = row[on], name[on], count[on], time[on]
    return holder.reshape(rows, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, sizes = [], [np.zeros(0, np.int64)]
        for _, data, starts in blocks(batch["text"]):
            row, name, count = _shingles(data, starts)
            sizes.append(np.bincount(row, count, len(starts) - 1).astype(np.int64))
            registers = signatures(row, name, count, len(starts) - 1)
            band = np.zeros((len(registers), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                band = mix(band * np.uint64(31) + registers[:, i::ROWS])
            found.append(band.view(np.int64))
        flat = np.concatenate(found) if found else np.zeros((0, BANDS), np.int64)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(flat.reshape(-1)), BANDS).cast(pa.list_(pa.int64()))
        length = pa.array(np.concatenate(sizes))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["digest"], length, bands], ["doc_id", "digest", "length", "bands"]
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles as a set in which the n-th copy of one is an element of its own."""
    for batch in batches:
        sets: list[np.ndarray] = []
        for _, data, starts in blocks(batch["text"]):
            row, name, count = _shingles(data, starts)
            copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            element = mix(np.repeat(name, count) + (copy.astype(np.uint64) << _BITS)).astype(np.uint32).view(np.int32)
            sets += np.split(element, np.searchsorted(np.repeat(row, count), np.arange(1, len(starts) - 1)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int32()))], ["doc_id", "shingles"])


def connected(links: DataFrame) -> DataFrame:
    """``node, class_id``: the smallest node that each node of ``links`` (a, b) is connected with."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    label = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("class_id")))
    while True:
        near = both.join(label, both["b"] == label["node"]).groupBy("a").agg(F.min("class_id").alias("near"))
        met = label.join(near, label["node"] == near["a"]).select(
            "node", F.col("class_id").alias("was"), F.least("class_id", "near").alias("to")
        )
        # Follow the new label one step further, which halves the way.
        jump = label.select(F.col("node").alias("to"), F.col("class_id").alias("further"))
        after = materialize(
            met.join(jump, "to", "left").select("node", "was", F.least("to", "further").alias("class_id"))
        )
        label = after.select("node", "class_id")
        if after.where("was != class_id").isEmpty():
            return label


def _links_to_centres(shared: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links of texts with the most central and the shortest text of each band: copies are like the one, cuttings like the other."""
    centres = shared.groupBy("band").agg(
        F.max(F.struct("weight", (-F.col("a")).alias("minus_a"), "length")).alias("head"), F.min(F.struct("length", "a")).alias("core")
    )
    centre = lambda a, length: F.struct(a.alias("b"), length.alias("b_length"))
    both = F.array(centre(-F.col("head.minus_a"), F.col("head.length")), centre(F.col("core.a"), F.col("core.length")))
    size = F.col("length"), F.col("b_length")
    # Sets of too different sizes can't be similar enough, whatever they hold.
    pairs = (
        shared.join(centres, "band").select("a", "length", F.explode(both).alias("c")).select("a", "length", "c.*")
        .where(F.col("a") != F.col("b")).where(F.least(*size) >= similarity * F.greatest(*size)).select("a", "b").distinct()
    )
    other = sets.select(F.col("a").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("shingles", "of_b"))
    all_of_both = F.size("shingles") + F.size("of_b") - common
    return materialize(pairs.join(sets, "a").join(other, "b").where(common >= similarity * all_of_both).select("a", "b"))


def _other_links(shared: DataFrame, sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links between classes that meet in a band: all their texts are compared there, until they are one class."""
    rows = shared.select("band", "a").join(classes, F.col("a") == F.col("node"), "left")
    rows = materialize(rows.select("band", "a", F.coalesce("class_id", "a").alias("class_id")))
    open_ = rows.groupBy("band").agg(
        (F.min("class_id") != F.max("class_id")).alias("open"), F.ceil(F.count("*") / CROWD).cast("int").alias("blocks")
    )
    rows = rows.join(open_.where("open").drop("open"), "band")
    # Texts of a larger band are dealt into blocks, and every two blocks meet.
    block = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, block), F.greatest(i, block))))
    rows = rows.select("band", "a", "class_id", meets.alias("pair")).select("band", "a", "class_id", F.hash("pair").alias("pair"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["band", "pair"], 2 * CROWD):
            cuts = [*np.flatnonzero(new_group(table, ["band", "pair"])).tolist(), table.num_rows]
            for begin, end in pairwise(cuts):
                group = table.slice(begin, end - begin).combine_chunks()
                shingles, ids = group["shingles"].combine_chunks(), group["a"].to_numpy()
                left, right = alike(shingles, group["class_id"].to_numpy(), similarity)
                yield pa.RecordBatch.from_pydict({"a": ids[left], "b": ids[right]})

    return grouped(rows.join(sets, "a"), ["band", "pair"]).mapInArrow(compare, "a bigint, b bigint")


def alike(sets: pa.ListArray, classes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets that join all the classes which any such pair joins."""
    size = pc.list_value_length(sets).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size) - size
    names, element = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    label = np.unique(classes, return_inverse=True)[1]
    largest = np.bincount(label).argmax()
    held, left, right = np.zeros(len(names), bool), [], []
    # The largest class is compared with the others from their side.
    for i in np.flatnonzero(label != largest):
        other = (label != label[i]) & (np.minimum(size, size[i]) >= similarity * np.maximum(size, size[i]))
        if not other.any():
            continue
        own = element[start[i] : start[i] + size[i]]
        held[own] = True
        common = np.add.reduceat(held[element], start, dtype=np.int64)
        held[own] = False
        near = np.flatnonzero(other & (common >= similarity * (size + size[i] - common)))
        if len(near):
            joined, first = np.unique(label[near], return_index=True)
            left += [i] * len(first)
            right += near[first].tolist()
            together = np.append(joined, label[i])
            label[np.isin(label, together)] = largest if largest in together else label[i]
    return np.array(left, np.int64), np.array(right, np.int64)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Two texts are linked when their lower-cased five-word shingles, with their
    counts, have a Jaccard similarity of ``similarity`` or more, and a class is
    what links connect.  All texts that share a band are compared unless
    other links have put them into one class.  Returns one row per input row: ``doc_id, class_id`` (the
    smallest id of the class), ``class_size``.  Equal texts are always in one
    class, null and empty ones included; texts without words are near to
    equal texts only.  A null id joins
    the class of equal texts; where there is none, its class is null.
    """
    ids = F.col(id_col).cast("bigint").alias("doc_id")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(ids, text.alias("text"))
    signed = materialize(
        texts.withColumn("digest", F.sha2("text", 256)).mapInArrow(
            _sign, "doc_id bigint, digest string, length bigint, bands array<bigint>"
        )
    )
    # One text stands for all equal ones.
    distinct = (
        signed.groupBy("digest")
        .agg(F.min("doc_id").alias("a"), F.first("length").alias("length"), F.first("bands").alias("bands"))
        .where("a is not null")
    )
    no_words = F.sha2(F.lit(""), 256)
    bands = distinct.where(F.col("digest") != no_words).select("a", "length", F.explode("bands").alias("band"))
    crowd = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = bands.join(crowd, "band")
    # How many texts it shares bands with: the text that others were made from has the most.
    weight = shared.groupBy("a").agg(F.sum("n").alias("weight"))
    shared = materialize(shared.drop("n").join(weight, "a"))
    asked = shared.select(F.col("a").alias("doc_id")).distinct()
    sets = texts.join(asked, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id bigint, shingles array<int>")
    sets = materialize(sets.withColumnRenamed("doc_id", "a"))
    links = _links_to_centres(shared, sets, similarity)
    links = materialize(links.union(_other_links(shared, sets, connected(links), similarity)))
    classes = connected(links)
    of_text = distinct.join(classes, distinct["a"] == classes["node"], "left").select(
        "digest", F.coalesce("class_id", "a").alias("class_id")
    )
    found = signed.select("doc_id", "digest").join(of_text, "digest", "left")
    sizes = found.groupBy(F.col("class_id").alias("of")).agg(F.count("*").alias("class_size"))
    # Null ids have no class in common.
    return found.join(sizes, F.col("class_id") == F.col("of"), "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size")
    )
