"""Exact deduplication against a persistent index of digests.

The index is a table of digests, bucketed and sorted by digest.  Its layout
lets Spark join new data to it without moving or sorting the index again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 of each text with A-Z lower-cased (null: empty), as hex."""
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), _UPPER, _LOWER)
    return docs.select(F.col(id_col).alias("doc_id"), F.sha2(text.cast("binary"), 256).alias("digest"))


class DigestIndex:
    """Digests seen so far, with the document that stands for each.

    ``path`` is a folder that all executors reach.  Opening it again, also from
    another application, continues the index; ``buckets`` must stay the same.
    Each append adds one sorted file to each bucket.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT, group_size BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks: one row for each group of equal texts.

        Groups are counted before they are shuffled, so copies cost nothing.
        The largest id of a group stands for it (null only if all ids are).
        An index never changes a row: copies of known texts that arrive later
        leave the first delivery's document standing.  Adding a batch again
        after a failure adds nothing twice.
        """
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        new = groups.hint("merge").join(self.rows(), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.format("parquet").mode("append").bucketBy(
            self.buckets, "digest"
        ).sortBy("digest").saveAsTable(self.table)


def exact_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of each group of equal texts, after adding ``docs`` to the index.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  A null id is kept only where its whole group has none; rows
    that share the id that stays are all kept.
    """
    digests = with_digest(docs, id_col, text_col)
    index.add(digests)
    return digests.join(index.rows(), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
