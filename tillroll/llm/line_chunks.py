"""Remove passages of lines that stand elsewhere too.

Every two neighbouring lines are looked up in the whole corpus by a digest of
their bytes.  A repeated passage of any length from two lines on consists of
repeated pairs, so it is found from its first to its last line, whatever stands
around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import blocks
from tillroll.session import materialize

#: Letters and digits that two lines must hold to count as a passage; closing brackets and blank lines repeat everywhere.
LEAST_LETTERS = 16
_IS_LETTER = np.array([chr(x).isalnum() and x < 128 or x >= 128 for x in range(256)])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every two neighbouring lines: their document, the number of the first and a digest of both."""
    for batch in batches:
        for row, data, starts in blocks(batch["text"]):
            # A line starts at each text and after each line feed; its own feed isn't part of it.
            feeds = np.flatnonzero(data == 0x0A)
            start = np.sort(np.concatenate([starts[:-1], feeds + 1]), kind="stable")
            owner = np.sort(np.concatenate([np.arange(len(starts) - 1), np.searchsorted(starts, feeds, "right") - 1]))
            end = np.append(start[1:] - 1, len(data))
            last = np.append(owner[1:] != owner[:-1], True)
            end[last] = starts[owner[last] + 1]
            top = np.flatnonzero(np.append(True, last[:-1]))
            at = np.flatnonzero(~last)
            letters = np.append(0, np.cumsum(_IS_LETTER[data]))
            at = at[letters[end[at + 1]] - letters[start[at]] >= LEAST_LETTERS]
            raw = data.tobytes()
            digest = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(start[at].tolist(), end[at + 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row + owner[at])),
                    batch["version"].take(pa.array(row + owner[at])),
                    pa.array((at - top[owner[at]]).astype(np.int32)),
                    pa.array(digest, pa.binary()),
                ],
                ["doc_id", "version", "first", "pair"],
            )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line inside a passage of two lines or more that also stands at an earlier place.

    Places are ordered by id, then by line, so the first occurrence of a line
    always stays.  Two lines with fewer than ``LEAST_LETTERS`` letters and digits
    are no passage.  Passages are judged on the input, not on what is left, and
    are equal if the SHA-256 digests of their neighbouring lines are.  All
    columns of ``docs`` are returned with the shortened text, plus
    ``lines_removed``.  Null texts stay null; null ids come first; rows equal in
    id and text are treated alike.
    """
    version = F.xxhash64(id_col, text_col)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), version.alias("version"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    pairs = texts.mapInArrow(
        _pairs, f"doc_id {docs.schema[id_col].dataType.simpleString()}, version bigint, first int, pair binary"
    )
    place = F.struct("doc_id", "version", "first")
    groups = pairs.groupBy("pair").agg(F.min(place).alias("keep"), F.max(place).alias("last"))
    # Written out first, so that the join can split the rows of a very common pair over tasks.
    repeated = materialize(groups.where("keep != last").select("pair", "keep"))
    cuts = (
        pairs.join(repeated, "pair")
        .where(~place.eqNullSafe(F.col("keep")))
        .groupBy("version")
        .agg(F.sort_array(F.collect_set("first")).alias("cuts"))
    )
    # The whole row in one column: its names can't clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), version.alias("version")).join(cuts, "version", "left")
    text = F.col("row")[text_col]
    lines = rows.withColumn("lines", F.when(F.col("cuts").isNotNull(), F.split(text, "\n", -1)))
    # What stays lies between the end of one repeated pair and the start of the next.
    ends = F.concat(F.array(F.lit(-2)), "cuts")
    nexts = F.concat("cuts", F.array(F.size("lines")))
    between = F.zip_with(ends, nexts, lambda a, b: F.slice("lines", a + 3, F.greatest(b - a - 2, F.lit(0))))
    kept = lines.withColumn("kept", F.flatten(between))
    left = F.when(F.col("cuts").isNull(), text).otherwise(F.array_join("kept", "\n"))
    removed = F.when(F.col("cuts").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
    return kept.select(
        *((left if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_removed"),
        removed.alias("lines_removed"),
    )
