"""Corpus jobs over a folder of Parquet tables (``documents``, ``benchmark``)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import find_benchmark_items
from tillroll.llm.exact_copies import DigestIndex, exact_copies
from tillroll.llm.fingerprints import near_fingerprints
from tillroll.llm.language_id import LanguageModel, identify_languages
from tillroll.llm.language_model import score_texts
from tillroll.llm.line_chunks import remove_repeated_lines
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_copies import near_copies
from tillroll.llm.passages import remove_repeated_passages
from tillroll.llm.repeats import remove_repeated_bytes
from tillroll.llm.secret_scan import find_secrets
from tillroll.llm.spelling import LEAST_COUNT, count_words, spelling_forms
from tillroll.llm.vector_codes import compress_vectors
from tillroll.session import checkpoint_root


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _fold(n: int) -> Column:
    """A stable number below ``n`` for each document, for held-out splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is 200-byte strings that occur elsewhere too, and a digest of the rest."""
    found = remove_repeated_bytes(_documents(spark, tables))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_copies(_documents(spark, tables))


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of each document under a model trained on six of seven folds."""
    scored = score_texts(_documents(spark, tables), _fold(7) != 2)
    return scored.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of each document, learnt from four of five folds of the labelled ones."""
    docs = _documents(spark, tables)
    model = LanguageModel(docs.where(_fold(5) != 0))
    found = identify_languages(docs, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "spans")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document stand in 13-word passages of earlier documents, and a digest of the rest."""
    found = remove_repeated_passages(_documents(spark, tables))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_items(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The documents without the runs of lines that earlier documents hold."""
    return remove_repeated_lines(_documents(spark, tables))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The place of each document in a mix that lifts small sources, in reading order."""
    mixed = mix_sources(_documents(spark, tables).select("doc_id", "source"))
    return mixed.orderBy("mix_place", "doc_id")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in each document.

    ``base_sha256`` is a digest of the places of assignments, access keys and
    hex strings; ``spans`` lists those of all rules as kind:start:end.
    """
    kinds = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    found = find_secrets(_documents(spark, tables)).withColumnRenamed("spans", "found")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts, by way of a new digest index."""
    path = f"{checkpoint_root(spark).rstrip('/')}/digests-{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return exact_copies(_documents(spark, tables), DigestIndex(spark, path, buckets))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding as eight codebook entries in hex, and the error that leaves."""
    coded = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", "codebooks_sha256")


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """The usual spelling of each frequent word, in texts that get a few typing slips first."""
    words = count_words(_documents(spark, tables), slip_every=199)
    return spelling_forms(words.where(F.col("n") >= LEAST_COUNT))


def similar_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of each document in hex, and the component of near ones."""
    found = near_fingerprints(_documents(spark, tables))
    written = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", written.alias("fingerprint"), "component_id")
