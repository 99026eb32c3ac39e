"""Spelling variants against brute force on made-up words."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tillroll.llm.spelling import count_words, near_words, spelling_forms


def edits(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    less = {a + b[1:] for a, b in cut if b}
    other = {a + c + b[1:] for a, b in cut if b for c in letters}
    return (less | other | {a + c + b for a, b in cut for c in letters}) - {word}


def made_up(seed, count, letters):
    rng = random.Random(seed)
    found = {}
    while len(found) < count:
        word = "".join(rng.choice(letters) for _ in range(rng.randrange(6, 12)))
        found[word] = rng.randrange(5, 3000)
        for near in rng.sample(sorted(edits(word, letters)), 4):
            if len(near) >= 6:
                found[near] = rng.randrange(5, 90)
    return found


@pytest.mark.parametrize("letters, crowd", [("abc", 20_000), ("aé", 20), ("abcdefghijklmnopqrstuvwxyzÿ÷", 30)])
def test_near_words_and_forms(spark, letters, crowd):
    words = made_up(crowd, 500, letters)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    near = {w: edits(w, letters) & set(words) for w in words}
    found = near_words(table, max(crowd, len(letters) ** 2 + len(letters))).collect()
    assert len(found) == len({(r.word, r.near) for r in found})
    assert {(r.word, r.n, r.near, r.near_n) for r in found} == {(w, words[w], v, words[v]) for w in words for v in near[w]}

    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    assert {tuple(r) for r in spelling_forms(table).collect()} == {
        (w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words
    }


def test_words_with_slips(spark):
    rng = random.Random(4)
    parts = ["Kitchen", "ÉCLAIRS", "garden×", "x1garden", "日本kitchen語", "short", "a" * 500, "lantern-", "\n"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(60)))) for i in range(300)] + [(900, None), (901, "")]
    expected = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{doc}:{word}".encode())
            if h % 7 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= 6:
                expected[word] += 1
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.word: r.n for r in count_words(table, slip_every=7).collect()} == expected


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
