"""Stage invoice-line files as they land, exactly once per file.

The stream reads a landing folder of delivered files (one file per daily
export or re-delivery) with the declared all-text schema.  Each micro-batch
goes through ``foreachBatch`` into a ``LineStore``:

* the file source's own log guarantees every landed file is offered once;
* ``LineStore.load`` skips a re-sent file and commits the batch's rows and
  registry entries under a fresh load id, and skips a batch id it already
  committed, so a restart after a crash neither loses nor repeats rows;
* ``MartState.refresh`` then folds the new load into the monthly mart, the
  KPI state and the per-file quality counts.

Late lines are never dropped: there is no watermark, because a load adds its
lines to the months that they belong to, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.incremental import LineStore, MartState
from tillroll.schemas import SOURCE_LINE_SCHEMA
from tillroll.session import materialize


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 64) -> DataFrame:
    """The landing folder as a stream of source lines, oldest files first."""
    return (
        spark.readStream.schema(SOURCE_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def start_line_stream(
    spark: SparkSession,
    landing: str,
    store_root: str,
    checkpoint: str,
    files_per_trigger: int = 64,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start staging landed files into the store at ``store_root``.

    ``available_now`` processes what has landed and stops (a catch-up run);
    otherwise the stream keeps polling every ``processing_time``.
    """
    store = LineStore(spark, store_root)
    state = MartState(store)

    def process(batch: DataFrame, batch_id: int) -> None:
        store.load(batch, batch_id=batch_id)
        state.refresh()

    writer = (
        line_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName(f"tillroll-lines-{abs(hash(store_root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


class UnfinishedStream(RuntimeError):
    """A stream ended although files that had landed are not in the store."""


def catch_up(spark: SparkSession, landing: str, store_root: str, checkpoint: str, files_per_trigger: int = 64) -> MartState:
    """Process everything landed so far, then stop; returns the mart state.

    Raises ``UnfinishedStream`` if the store lacks a file that had landed before, for
    example because another stream with the same checkpoint took it.
    """
    store = LineStore(spark, store_root)
    landed = spark.read.schema(SOURCE_LINE_SCHEMA).parquet(landing).select("source_file", "loaded_at").distinct()
    landed = materialize(landed)
    query = start_line_stream(spark, landing, store_root, checkpoint, files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    missing = store.new_deliveries(landed).limit(5).collect()
    if missing:
        raise UnfinishedStream(f"landed but not loaded: {[r.source_file for r in missing]}")
    state = MartState(store)
    state.refresh()
    return state
