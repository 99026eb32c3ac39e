"""From raw documents to a training mix, one written table per stage.

Run ``run(spark, tables)`` for the whole pipeline, or call the functions of
``STAGES`` one by one with the output of the one before.  Stages write below the
shared folder in ``spark.checkpoint.dir``, so a lost executor costs its own tasks
only.  All stages but the last return the columns of ``documents``.

Null texts count as empty ones.  Rows are dropped by id: those that share an id
go or stay together, and rows without an id always stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import find_benchmark_items
from tillroll.llm.language_id import UNKNOWN, LanguageModel, identify_languages
from tillroll.llm.line_chunks import remove_repeated_lines
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_copies import near_copies
from tillroll.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter, and those of which no language has half the words.

    All stay where no document names its language, as there is nothing to learn from.
    """
    model = LanguageModel(docs)
    if not model.langs:
        return docs
    found = identify_languages(docs, model)
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < 0.5))
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut runs of lines that earlier documents hold; ``n_chars`` follows the text."""
    kept = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    copies = near_copies(docs).where("doc_id != class_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the sources in their target mix; files are written in reading order."""
    return mix_sources(docs).orderBy("mix_place", "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before wrote."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
