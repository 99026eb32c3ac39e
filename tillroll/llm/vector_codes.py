"""Compress vectors to a few bytes with one small codebook for each part.

Vectors become whole numbers and are cut into parts; each part is replaced by
the number of its nearest codebook entry, and the codebooks are fitted by
averaging, so every step is exact and repeatable.  The nearest entry is found on
Walsh-Hadamard coefficients: their squared differences add up to the squared
distance times the number of coefficients, and most of it lies in the slowly
changing ones.  Added up in that order, they rule out most entries early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import run_starts
from tillroll.session import broadcast_if_small, materialize

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components count as at most this in size, so that sums stay exact.
LARGEST = 2.0**72
#: Whole numbers up to this size have distances that fit 64 bits in parts of up to 1024 components.
_SMALL = 2**20


def walsh(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix of a power of two; columns by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((np.diff(matrix, axis=0) != 0).sum(axis=0))]


def whole_numbers(x: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) as 64-bit numbers, or as unlimited ones where those could overflow."""
    x = np.clip(np.floor(x * SCALE), -LARGEST, LARGEST)
    small = not x.size or np.abs(x).max() <= _SMALL
    return x.astype(np.int64) if small else np.frompyfunc(int, 1, 1)(x)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first one of ties) and its squared distance."""
    size = 1 << (parts.shape[1] - 1).bit_length()
    matrix = walsh(size)[: parts.shape[1]]  # the rows left out would meet padding zeros only
    a, b = parts @ matrix, entries @ matrix
    step = max(1, size // 4)
    first = slice(0, step)
    so_far = ((a[:, None, first] - b[None, :, first]) ** 2).sum(axis=2)
    leader = so_far.argmin(axis=1)
    bound = ((a - b[leader]) ** 2).sum(axis=1)
    row, entry = np.nonzero(so_far <= bound[:, None])
    so_far = so_far[row, entry]
    for at in range(step, size, step):
        more = slice(at, at + step)
        so_far = so_far + ((a[row, more] - b[entry, more]) ** 2).sum(axis=1)
        on = so_far <= bound[row]
        row, entry, so_far = row[on], entry[on], so_far[on]
    starts = run_starts(row)
    least = np.minimum.reduceat(so_far, starts) if len(starts) else so_far
    best = so_far == np.repeat(least, np.diff(np.append(starts, len(row))))
    best = np.flatnonzero(best)
    best = best[run_starts(row[best])]
    return entry[best], so_far[best] // size


def _parts(column: pa.Array, width: int) -> np.ndarray:
    """Rows x PARTS x components; vectors shorter than the others end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    full = np.zeros((len(column), width))
    full[np.arange(width) < lengths[:, None]] = values
    return whole_numbers(full).reshape(len(column), PARTS, width // PARTS)


def _moved(rows: DataFrame, width: int, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the floored mean of the parts nearest to it."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, object)
        for batch in batches:
            parts = _parts(batch["vector"], width)
            for p in range(PARTS):
                entry, _ = nearest(parts[:, p], books[p])
                added = np.zeros(books.shape[1:], parts.dtype)
                np.add.at(added, entry, parts[:, p])
                count[p] += np.bincount(entry, minlength=books.shape[1])
                total[p] += added
        part, entry = (x.ravel().astype(np.int32) for x in np.indices(count.shape))
        used = np.flatnonzero(count.ravel())
        flat = total.reshape(-1, total.shape[2])
        for i in range(total.shape[2]):
            yield pa.RecordBatch.from_pydict(
                {
                    "part": part[used], "entry": entry[used], "place": np.full(len(used), i, np.int32),
                    "n": count.ravel()[used], "total": pa.array([str(x) for x in flat[used, i]], pa.string()),
                }
            )

    found = rows.select("vector").mapInArrow(sums, "part int, entry int, place int, n bigint, total string")
    # One row for each component of the codebooks, whatever the number of vectors.
    totals = found.groupBy("part", "entry", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    moved = books.astype(object)
    for r in totals.collect():
        moved[r.part, r.entry, r.place] = int(r.total) // r.n
    return moved if np.abs(moved).max() > _SMALL else moved.astype(np.int64)


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """A code of ``PARTS`` codebook entries for each vector, and what it loses.

    Codebooks start from the vectors with the smallest ids and move ``ROUNDS``
    times.  Rows whose vector is null or holds a null or non-finite component are
    left out.  Vectors shorter than the longest one count as filled up with zeros,
    as does a longest one that can't be cut evenly.  Repeated ids are coded row by
    row; of equal ids the smaller vector comes first as a starting entry, and null
    ids come last.  With fewer than ``ENTRIES`` vectors there are as many entries.

    Returns ``vec_id, label, code array<int>, error, label_error, codebooks_sha256``:
    errors are summed squared distances of the whole numbers, for the vector and for
    all vectors of its label (nulls together), null beyond 64 bits; the digest is
    that of all final components in decimal.
    """
    vector = F.col(vector_col).cast("array<double>")
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"), F.col(label_col).alias("label")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", broken)
    )
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // PARTS) * PARTS
    seeds = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()
    books = np.zeros((PARTS, 0, width // PARTS), np.int64)
    if seeds:
        books = _parts(pa.array([r.vector for r in seeds], pa.list_(pa.float64())), width).swapaxes(0, 1)
        for _ in range(ROUNDS):
            books = _moved(rows, width, books)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(batch["vector"], width)
            found = [nearest(parts[:, p], books[p]) for p in range(PARTS)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            errors = [int(x) if x < 2**63 else None for x in sum(d for _, d in found)]
            codes = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), PARTS).cast(pa.list_(pa.int32()))
            columns = [batch["vec_id"], batch["label"], codes, pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    coded = materialize(rows.mapInArrow(encode, f"{types}, code array<int>, error bigint"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(
        F.sum(F.col("error").cast("decimal(38,0)")).try_cast("bigint").alias("label_error")
    )
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
