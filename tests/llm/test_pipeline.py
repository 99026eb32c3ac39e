"""The stages from raw documents to a training mix.  All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.line_chunks import remove_repeated_lines

WORDS = {"en": "the cat and this house with that garden", "de": "der hund und das haus mit dem garten"}


def documents(spark):
    rng = random.Random(8)
    text = lambda lang, n=60: " ".join(rng.choice(WORDS[lang].split()) + rng.choice("abcdefgh") for _ in range(n))
    rows = [(i, text(lang), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 20)]
    passage, item = "\n".join(text("en", 12) for _ in range(4)), text("en", 30)
    rows += [(100 + i, f"{text('en')}\n{passage}\n{text('de')}", "en", "s0") for i in range(3)]
    rows += [(200, rows[0][1] + " end", "en", "s1"), (201, f"{text('de')} {item} {text('en')}", "de", "s1")]
    rows += [(300, None, None, None), (301, "1234 --- 99", "en", "s2"), (None, text("de"), None, "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumn("n_chars", F.length("text")), spark.createDataFrame([(1, item)], "item_id long, text string")


def test_all_stages(spark, scratch):
    docs, benchmark = documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(texts) - set(kept) == {200, 201, 300, 301}
    assert {d for d in kept if kept[d].text != texts[d]} == {101, 102}
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_documents_stay_where_no_language_is_known(spark, scratch):
    docs = documents(spark)[0].withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, scratch).count() == docs.count()


def test_brackets_and_blank_lines_are_no_passages(spark):
    code = "def {0}(x) {{\n  return x + {0}\n  }}\n}}\n\n\n"
    rows = [(i, code.format(name)) for i, name in enumerate(["first", "second", "third"])]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows)
