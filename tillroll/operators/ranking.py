"""Exact global order at scale: row numbers, position quantiles, running sums.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs on a single task.
Here the rows are instead range-partitioned on the full (unique) sort key,
sorted within each partition and materialised to reliable storage.  Each
partition's row count (and value sum) then gives its offset, and a small
broadcast of those offsets turns local positions into global ones.  Only
one row per partition ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

_PART = "_tr_part"
_POS = "_tr_pos"
_LOCAL_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _positions(df: DataFrame, order: list[Column] | None, partitions: int | None) -> DataFrame:
    """Tag each row with its partition and its 0-based position inside it."""
    if order:
        df = df.repartitionByRange(_partition_count(df, partitions), *order).sortWithinPartitions(*order)
    tagged = df.withColumns(
        {
            _PART: F.spark_partition_id(),
            _POS: F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)),
        }
    )
    return materialize(tagged)


def _offsets(tagged: DataFrame, value: str | None) -> DataFrame:
    """Rows (and value sum) before each partition, one row per partition."""
    aggs = [F.count(F.lit(1)).alias("_tr_n")]
    if value:
        aggs.append(F.sum(value).alias("_tr_s"))
    per_part = tagged.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cols = [
        F.col(_PART),
        F.coalesce(F.sum("_tr_n").over(before), F.lit(0)).alias("_tr_rows_before"),
        F.sum("_tr_n").over(everything).alias("_tr_total_rows"),
    ]
    if value:
        cols.append(F.sum("_tr_s").over(before).alias("_tr_sum_before"))
        cols.append(F.sum("_tr_s").over(everything).alias("_tr_total_sum"))
    # One row per partition: bounded by the partition count we chose.
    return F.broadcast(per_part.select(*cols))


def with_row_numbers(
    df: DataFrame,
    order: list[Column] | None = None,
    name: str = "row_number",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a dense 1..n row number, by ``order`` if given, else by position.

    With ``order`` the key must be unique for the numbering to be
    deterministic.  ``total`` optionally adds the row count n.
    """
    tagged = _positions(df, order, partitions)
    numbered = tagged.join(_offsets(tagged, None), _PART).withColumn(
        name, (F.col("_tr_rows_before") + F.col(_POS) + 1).cast("bigint")
    )
    if total:
        numbered = numbered.withColumn(total, F.col("_tr_total_rows").cast("bigint"))
    return numbered.drop(_PART, _POS, "_tr_rows_before", "_tr_total_rows")


def with_running_sum(
    df: DataFrame,
    order: list[Column],
    value: str,
    name: str,
    total: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` in ``order`` (rows up to and including
    the current one) and the grand total.  The order must be total."""
    tagged = _positions(df, order, partitions)
    # Running sum inside each range partition.  Each partition key holds one
    # range (about n / partitions rows), so the window's groups are balanced.
    local = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    running = tagged.withColumn("_tr_local", F.sum(value).over(local))
    joined = running.join(_offsets(tagged, value), _PART)
    before = F.coalesce(F.col("_tr_sum_before"), F.lit(0).cast(joined.schema[value].dataType))
    return joined.withColumns(
        {name: before + F.col("_tr_local"), total: F.col("_tr_total_sum")}
    ).drop(
        _PART, _POS, "_tr_local", "_tr_rows_before", "_tr_total_rows", "_tr_sum_before", "_tr_total_sum"
    )


def position_bucket(rank: Column | str, total: Column | str, buckets: int = 5) -> Column:
    """``ntile(buckets)`` from a 1-based rank i of n rows.

    Each bucket holds n div b rows and the first n mod b buckets one more.
    With q = n div b and r = n mod b: ranks up to r(q+1) fall in the big
    buckets, the rest in buckets of q rows.  With n < b every row is its own
    bucket.
    """
    i = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    first = F.floor((i - 1) / (q + 1)) + 1
    rest = r + F.floor((i - 1 - big) / F.when(q > 0, q)) + 1
    return F.when(i <= big, first).otherwise(rest).cast("bigint")
