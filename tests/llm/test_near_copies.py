"""Near-duplicate classes against comparing all pairs, with crowded bands.  All texts are made up."""

import random
from collections import Counter

import pytest

from tillroll.llm import near_copies as module
from tillroll.llm.near_copies import near_copies


def similarity(a, b):
    return sum((a & b).values()) / sum((a | b).values())


@pytest.mark.parametrize("crowd", [1024, 7])
def test_classes_equal_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(module, "CROWD", crowd)
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    texts = []
    for own in (8, 14, 20, 26, 40):  # around a shared passage: from alike to rather unlike
        passage = [word() for _ in range(110)]
        texts += [[word() for _ in range(own)] + passage for _ in range(25)]
    for _ in range(6):  # chains: each like the one before, the ends unlike
        text = [word() for _ in range(120)]
        for i in range(12):
            text = text[:]
            text[i * 10] = word()
            texts.append(text)
    rng.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    shingles = [Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in texts]
    label = list(range(len(texts)))
    for a in label[:]:
        for b in range(a):
            if label[a] != label[b] and similarity(shingles[a], shingles[b]) >= 0.8:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    found = {r.doc_id: r.class_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == label
    assert 50 < len(set(label)) < len(texts) - 80
