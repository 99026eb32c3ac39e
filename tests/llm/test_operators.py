"""Corpus operators against brute force on small, made-up texts.

The texts, keys and passwords are invented for these tests.
"""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_model, mixing, repeats
from tillroll.llm.contamination import find_benchmark_items
from tillroll.llm.exact_copies import DigestIndex, exact_copies
from tillroll.llm.language_id import LanguageModel, identify_languages
from tillroll.llm.line_chunks import remove_repeated_lines
from tillroll.llm.mixing import mix_sources, places, units
from tillroll.llm.near_copies import near_copies
from tillroll.llm.passages import remove_repeated_passages
from tillroll.llm.repeats import remove_repeated_bytes
from tillroll.llm.secret_scan import RULES, find_secrets, mandatory_trigrams

WORD = r"[^\x20\x09-\x0D]+"
ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "é"), (9005, "é"), (9006, "ab" * 900), (9007, "z " * 700)]


def frame(spark, rows):
    """Documents with further columns named like those that operators use inside."""
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clash = {c: F.lit(1) for c in ("part", "row", "version", "digest", "bands", "chunk", "mix_place", "lines_removed")}
    return table.withColumns(clash | {"source": F.concat(F.lit("s"), F.col("doc_id") % 3), "lang": F.lit(None).cast("string")})


def overlapping(letters, count, seed, joiner=" "):
    rng = random.Random(seed)
    base = [rng.choice(letters) for _ in range(900)]
    rows = []
    for i in range(count):
        at = rng.randrange(700)
        own = [rng.choice(letters) for _ in range(rng.randrange(40))]
        rows.append((i, joiner.join(base[at : at + rng.randrange(5, 200)] + own)))
    return rows


@pytest.mark.parametrize("together", [repeats.SORTED_TOGETHER, 2])
def test_repeated_bytes(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    rows = overlapping(["ab", "c", "dé", " "], 80, 1, "") + ODD
    size, seen = 64, collections.Counter()
    texts = {d: (t or "").encode() for d, t in rows}
    for b in texts.values():
        seen.update(b[i : i + size] for i in range(len(b) - size + 1))
    found = {r.doc_id: r for r in remove_repeated_bytes(frame(spark, rows), length=size).collect()}
    assert len(found) == len(rows)
    for doc, b in texts.items():
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if seen[b[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(x for x, y in zip(b, gone) if not y)
        assert bytes(found[doc].kept) == kept
        assert found[doc].n_spans == len(re.findall(b"\1+", gone))
        assert found[doc].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_passages(spark):
    rows = overlapping("abcd", 150, 2) + ODD
    first, texts = {}, {d: re.findall(WORD, t or "") for d, t in rows}
    for doc, w in texts.items():
        for i in range(len(w) - 12):
            key = tuple(w[i : i + 13])
            first[key] = min(first.get(key, doc), doc)
    found = {r.doc_id: r for r in remove_repeated_passages(frame(spark, rows)).collect()}
    for doc, w in texts.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc for j in range(i, i + 13)}
        assert found[doc].text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[doc].n_words, found[doc].n_removed) == (len(w), len(gone))


def test_exact_copies_over_two_deliveries(spark, scratch):
    first = frame(spark, [(1, "A b"), (2, "a B"), (3, None), (4, ""), (5, "É")])
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(first, index).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}
    again = DigestIndex(spark, f"{scratch}/index", buckets=4)
    later = {r.doc_id: r.keep_id for r in exact_copies(frame(spark, [(6, "a b"), (7, "é")]), again).collect()}
    assert later == {6: 2, 7: 7}
    assert again.rows().count() == 4


def test_near_copies(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(200)]
    near = [(i, " ".join(base[: 50 + i] + [word()] + base[51 + i :])) for i in range(30)]
    half = [(100, " ".join(base[:100] + [word() for _ in range(100)]))]
    clean = [(200 + i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(40)]
    rows = near + half + clean + ODD
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_copies(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert {got[d] for d, _ in near} == {(0, 30)}
    assert all(got[d] == (d, 1) for d, _ in half + clean)
    assert got[9001] == got[9002] == (9001, 2) and got[9004] == got[9005] == (9004, 2)


def test_scores_are_probabilities_and_beat_word_counts(spark):
    rng = random.Random(4)
    first, second = [f"{x}en" for x in "abcdefgh"], [f"{x}os" for x in "abcdefgh"]
    rows = [(i, " ".join(rng.choice((first, second)[i % 2]) for _ in range(60))) for i in range(120)] + ODD
    got = language_model.score_texts(frame(spark, rows), F.col("doc_id") % 4 != 0).toPandas()
    held = got[~got.learnt]
    assert len(got) == len(rows) and held.score.sum() > held.base_score.sum()
    counts = collections.Counter(x for d, t in rows if d % 4 for x in [*re.findall(WORD, (t or "").lower()), None])
    assert set(got.train_tokens) == {sum(counts.values())}
    for doc, text in rows:
        tokens = [*re.findall(WORD, (text or "").lower()), None]
        base = sum(math.log10((counts[x] + 1) / (sum(counts.values()) + len(counts) + 1)) for x in tokens)
        r = got[got.doc_id == doc].iloc[0]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[x] > 0 for x in tokens))
        assert abs(r.base_score - base) < 1e-6 * len(tokens)


def test_the_next_word_has_probabilities_that_add_up_to_one():
    names, kinds = np.arange(10, 50, dtype=np.uint64), np.arange(40) % 7 + 1
    words = language_model.Vocabulary.of(names, np.full(40, 5.0), kinds, np.full(language_model.CLASSES, 50.0))
    model, rng = language_model.LogBilinear(words), np.random.default_rng(1)
    units = words.find(rng.choice(names, 3000), np.ones(3000, int))
    of_class = np.repeat(np.arange(language_model.CLASSES), np.diff(words.starts))
    # Every word is followed by the same next one.
    before = np.repeat(units[:, None], language_model.CONTEXT, axis=1)
    following = (units + 1) % len(of_class)
    at_first = model.log10(before, following, of_class[following]).mean()
    model.train(before, following, of_class[following], rng)
    assert model.log10(before, following, of_class[following]).mean() > at_first + 0.2
    everything = np.arange(len(of_class))
    for row in before[:20]:
        found = model.log10(np.tile(row, (len(everything), 1)), everything, of_class)
        assert abs((10**found).sum() - 1) < 1e-4


def test_every_word_is_learnt_from(spark):
    rows = [(part, " ".join(f"{part}x{i}" for i in range(60))) for part in range(4)]
    blocks = language_model.blocks(pa.array([text for _, text in rows]))
    tokens = [language_model._Tokens(data, starts) for _, data, starts in blocks]
    names, kinds = np.concatenate([t.name for t in tokens]), np.concatenate([t.kind for t in tokens])
    names, kinds = names[kinds != language_model.END], kinds[kinds != language_model.END]
    words = language_model.Vocabulary.of(names, np.ones(240), kinds, np.full(language_model.CLASSES, 50.0))
    model = language_model.train(spark.createDataFrame(rows, "part int, text string"), words, 244)
    # Each word stands before another one or an end, so each vector has moved.
    assert (model.values["before_slopes"][words.find(names, kinds)] > 1e-4).all()


def test_languages(spark):
    rng = random.Random(5)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "eu", "tz"], "ru": ["ка", "ло", "ми"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    learn = [(i, text(lang, 40), lang) for i, lang in enumerate([*parts] * 20)]
    model = LanguageModel(spark.createDataFrame([*learn, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    rows = [(1, text("aa", 30)), (2, text("bb", 3)), (3, text("aa", 30) + " " + text("bb", 20)), (4, text("ru", 2)), (5, "12 34")]
    got = {r.doc_id: r for r in identify_languages(frame(spark, rows + ODD), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "aa", "ru", "und"]
    assert [(s.lang, s.start, s.end) for s in got[3].spans] == [("aa", 0, 30), ("bb", 30, 50)]
    assert got[3].score == 0.6 and got[9001].lang_pred == got[9003].lang_pred == "und"


def test_benchmark_items(spark):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    item = words(40)
    changed = item[:20] + words(1) + item[21:]
    half = item[:20] + words(20)
    text = lambda middle: " ".join(words(30) + middle + words(30))
    rows = [(1, text(item).upper()), (2, text(changed)), (3, text(half)), (4, text([])), (5, " ".join(item))] + ODD
    bench = spark.createDataFrame([(7, ", ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word) for r in find_benchmark_items(frame(spark, rows), bench, similarity=0.7).collect()}
    assert got == {(1, 7, 30), (2, 7, 30), (5, 7, 0)}


def test_repeated_lines_keep_their_first_place(spark):
    rng = random.Random(7)
    line = lambda: "".join(rng.choice("abcdefgh ") for _ in range(30))
    shared = [line() for _ in range(40)]
    own = {i: [line() for _ in range(5 + i)] for i in range(4)}
    rows = [(i, "\n".join(own[i] + shared + [line()])) for i in range(4)] + ODD
    got = {r.doc_id: r for r in remove_repeated_lines(frame(spark, rows)).collect()}
    texts = dict(rows)
    assert got[0].text == texts[0] and all(got[d].text == t for d, t in ODD)
    for i in range(1, 4):
        left = got[i].text.split("\n")
        assert left[: 5 + i] == own[i]
        assert got[i].lines_removed == len(texts[i].split("\n")) - len(left) > 20


def test_short_repeated_passages_of_lines(spark):
    rng = random.Random(11)
    line = lambda: "".join(rng.choice("abcdefgh ") for _ in range(12))
    shared = [[line() for _ in range(n)] for n in (2, 3, 4, 5, 6) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [[line() for _ in range(rng.randrange(4))] + rng.choice(shared) for _ in range(rng.randrange(1, 4))]
        rows.append((i, "\n".join(sum(parts, []) + [line()] * rng.randrange(4))))
    seen, expected = set(), {}
    for i, text in rows:
        lines, drop = text.split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:])):
            if sum(c.isalnum() for c in "".join(pair)) < 16:
                continue
            drop |= {at, at + 1} if pair in seen else set()
            seen.add(pair)
        expected[i] = ("\n".join(x for at, x in enumerate(lines) if at not in drop), len(drop))
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == expected and sum(n for _, n in expected.values()) > 200


def test_every_prefix_of_the_mix_has_the_target_shares(spark):
    weights = {"s0": 5.0, "s1": 2.0, "s2": 0.7}
    rows = [(i, "x") for i in range(3000)] + [(None, None)]
    got = mix_sources(frame(spark, rows), weights).toPandas()
    assert len(got) == len(rows) and ((got.mix_release <= got.mix_place) & (got.mix_place < got.mix_deadline)).all()
    assert got.groupby("mix_place").mix_source.nunique().max() == 1
    assert got.groupby("mix_place").size().max() <= 16


@pytest.mark.parametrize("sources", [2, 3, 20, 500])
def test_the_mix_keeps_to_the_given_weights(sources):
    weights = {"s0": 0.5} | {f"s{i}": 0.5 / (sources - 1) for i in range(1, sources)} | {"s1": 0.07}
    n, total = 20000, sum(weights.values())
    plan = places(units(weights), {s: int(n * w / total) + 1 for s, w in weights.items()})
    order = sorted((place, s) for s, at in plan.items() for place in at)[:n]
    assert [place for place, _ in order] == list(range(n))
    seen = collections.Counter()
    for place, s in order:
        # Just before and just after its own block a source is furthest from its weight.
        assert abs(seen[s] - place * weights[s] / total) < 1.0001
        seen[s] += 1
        assert abs(seen[s] - (place + 1) * weights[s] / total) < 1.0001


def test_small_sources_fill_their_blocks_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "NUMBERED_TOGETHER", 20)
    docs = spark.range(2100).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 100, "rare").otherwise("large").alias("source"))
    got = mix_sources(docs, {"rare": 1.0, "large": 1.0}).toPandas()
    sizes = got.groupby(["mix_source", "mix_place"]).size()
    assert sizes["rare"].tolist() == [16] * 6 + [4] and sizes["large"].tolist() == [16] * 125


def test_secrets(spark):
    text = 'é password = "hunter22" ' + "AKIA" + "Q" * 16 + " token:abc " + "0f" * 14 + " API_KEY: zzzzzz"
    got = {r.doc_id: r.spans for r in find_secrets(frame(spark, [(1, text), (2, "nothing here"), *ODD])).collect()}
    found = [(s.kind, text[s.start : s.end]) for s in got[1]]
    assert found == [
        ("assign", 'password = "hunter22'), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 14), ("assign", "API_KEY: zzzzzz"),
    ]
    # One of the odd texts is a single long run of hex digits.
    assert {doc for doc, spans in got.items() if spans} == {1, 9006} and len(got) == 2 + len(ODD)
    assert mandatory_trigrams(RULES[1].pattern) == [frozenset([b"aki", b"kia"])]
    assert mandatory_trigrams(RULES[2].pattern) == []


def test_empty_tables(spark, scratch):
    none = frame(spark, [(1, "x")]).where("doc_id < 0")
    bench = none.select(F.col("doc_id").alias("item_id"), "text")
    results = [
        remove_repeated_bytes(none), remove_repeated_passages(none), near_copies(none), remove_repeated_lines(none),
        find_benchmark_items(none, bench), mix_sources(none), find_secrets(none),
        identify_languages(none, LanguageModel(none)), language_model.score_texts(none, F.lit(True)),
        exact_copies(none, DigestIndex(spark, f"{scratch}/index")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
