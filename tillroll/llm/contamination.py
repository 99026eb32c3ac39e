"""Find benchmark items inside documents, with DataFrame functions only.

A window as long as an item is compared with it in three steps, from cheap to
exact: it must share a shingle with the item, which also says where to place
it; its SimHash must lie within a radius of the item's; and the shingles of
both, with their counts, must be similar enough.  The second step first looks
for an equal block among one more block than the radius: two fingerprints that
differ in fewer bits than there are blocks agree in one of them, so none within
the radius is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import broadcast_if_small, materialize

SHINGLE = 5
SIMILARITY = 0.8
#: Bits of 64 in which the fingerprints may differ.  Windows at the similarity
#: bound differ in about 10; a distance above 23 is 4.5 standard deviations off.
RADIUS = 23


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """A hash of each five words in a row; none for shorter texts."""
    following = [lambda i, k=k: F.get(words, i + k) for k in range(1, SHINGLE)]
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(f(i) for f in following)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0)))


def _simhash(shingles: str) -> Column:
    """Each bit is that of most shingles."""
    half = F.size(shingles) / 2
    bit = lambda b: F.when(
        F.size(F.filter(shingles, lambda x: F.call_function("getbit", x, b) == 1)) > half,
        F.call_function("shiftleft", F.lit(1).cast("bigint"), b),
    ).otherwise(F.lit(0).cast("bigint"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(bit(b)))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint in RADIUS + 1 blocks, each with its number in front."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(
        *(
            F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + F.lit(i << 8)
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        )
    )


def _shared(a: str, b: str) -> Column:
    """Shingles in common, each as often as both have it."""
    count = lambda column, x: F.size(F.filter(column, lambda y: y == x))
    return F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x))
    )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Documents that hold a benchmark item, whole or slightly changed.

    ``benchmark`` has ``item_id`` and ``text``.  Case and punctuation don't
    count.  Returns one row for each document and item found: ``doc_id, item_id,
    start_word, n_words, similarity`` (weighted Jaccard of five-word shingles,
    of the best window).  Null texts, and items of fewer than five words, hold
    and match nothing; rows of the same id are searched as one document's.
    """
    # Filters must not be pushed below the array functions, which would then run for every element:
    # hence the written tables, and the outer explode, from which Spark infers no filter.
    items = materialize(
        benchmark.select("item_id", _words(F.col("text")).alias("_words"))
        .select("item_id", F.size("_words").alias("n_words"), _shingles("_words").alias("item"))
        .withColumn("item_print", _simhash("item"))
    ).where("n_words >= 5")
    probes = items.select("item_id", F.posexplode("item").alias("_offset", "shingle"))
    words = docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("_words"))
    texts = words.select("doc_id", _shingles("_words").alias("_all"))
    placed = (
        texts.select("doc_id", F.posexplode_outer("_all").alias("_at", "shingle"))
        .join(broadcast_if_small(probes, 500_000), "shingle")
        .select("doc_id", "item_id", F.greatest(F.col("_at") - F.col("_offset"), F.lit(0)).alias("start_word"))
        .distinct()
    )
    windows = materialize(
        texts.join(placed, "doc_id")
        .join(broadcast_if_small(items, 100_000), "item_id")
        .withColumn("window", F.slice("_all", F.col("start_word") + 1, F.size("item")))
        .drop("_all")
        .withColumn("print", _simhash("window"))
    )
    alike = (
        windows.where(F.arrays_overlap(_blocks("print"), _blocks("item_print")))
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .withColumn("_common", _shared("window", "item"))
        .withColumn("similarity", F.col("_common") / (F.size("window") + F.size("item") - F.col("_common")))
    )
    best = F.max(F.struct("similarity", -F.col("start_word"), "n_words")).alias("best")
    return (
        alike.where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), "best.n_words", "best.similarity")
    )
