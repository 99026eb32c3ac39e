"""Session-level helpers: reliable materialisation and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension, in rows, that we hand to a broadcast join.  Beyond it
# the join falls back to a shuffle join chosen by Catalyst and AQE.
MAX_BROADCAST_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and job outputs that need a durable home go below it, so
    they survive the loss of any executor.  The setting must point at
    storage every node can reach.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    setting = spark.conf.get("spark.checkpoint.dir", None)
    if not setting:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all "
                "executors (for example an object-store or HDFS path)"
            )
        # A local session runs on one machine, so a private scratch folder is
        # as reachable as a shared one would be.
        setting = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(setting)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable checkpoint storage and cut its lineage.

    Needed wherever two passes over the same rows must see identical
    partitions (global numbering, running sums): a recomputed shuffle or a
    re-sampled range partitioner could otherwise reorder rows between them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's outputs that later applications find again.

    It lies below ``spark.tillroll.outputDir``, or the warehouse folder where
    that isn't set.  The checkpoint folder won't do: Spark makes a new one for
    each application.
    """
    root = spark.conf.get("spark.tillroll.outputDir", None) or spark.conf.get("spark.sql.warehouse.dir")
    base = f"{root.rstrip('/')}/tillroll-jobs/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The count runs on the (small, usually already aggregated) side only.
    Above the bound the frame is returned unhinted, so the planner picks a
    shuffle join instead.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df



def balanced_for_write(df: DataFrame) -> DataFrame:
    """Spread a frame over all cores before writing it, if it has fewer partitions.

    A small or single-row-group input arrives as one or two partitions, and
    its whole table would then be parsed, encoded and written by that many
    tasks.  Large inputs arrive in many splits and are written as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
