"""SimHash fingerprints and their components against brute force on made-up texts."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import grouping
from tillroll.llm.fingerprints import fingerprint, link_fingerprints, near_fingerprints
from tillroll.llm.near_copies import connected


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    label = {v: v for v in values}
    find = lambda v: v if label[v] == v else find(label[v])
    for a in values:
        for b in values:
            if a < b and near(a, b) and find(a) != find(b):
                label[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(400)]
    rows = [(1000, None), (1001, ""), (1002, " \t\x0b"), (1003, "Solo"), (1004, "solo"), (1005, "a b c d e"), (None, "Solo")]
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.randrange(1, 300))]
        for j in range(rng.randrange(1, 5)):
            copy = list(base)
            for _ in range(j):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((i * 10 + j, " ".join(copy).upper() if j == 1 else "\n".join(copy)))
    prints = {t: plain_fingerprint(t) for _, t in rows}
    label = components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    smallest = {}
    for doc, text in rows:
        if doc is not None:
            of = label[prints[text]]
            smallest[of] = min(smallest.get(of, doc), doc)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    found = near_fingerprints(table).collect()
    assert {(r.doc_id, r.fingerprint & 2**64 - 1, r.component_id) for r in found} == {
        (doc, prints[text], smallest[label[prints[text]]]) for doc, text in rows
    }
    assert len(found) == len(rows)
    assert len({r.component_id for r in found}) < len(set(prints.values()))


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(str(i % 997) for i in range(3000))
    whole = fingerprint(text) & 2**64 - 1
    monkeypatch.setattr("tillroll.llm.fingerprints.pieces", lambda t: grouping.pieces(t, 50))
    assert fingerprint(text) & 2**64 - 1 == whole == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [4096, 40])
def test_crowds_keep_all_links(spark, crowd):
    """Many values around few centres, so that groups have to be split several times."""
    rng = random.Random(9)
    values = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(150):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))))
    signed = lambda x: int(np.uint64(x).astype(np.int64))
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = {r.node: r.class_id for r in connected(link_fingerprints(prints, crowd=crowd)).collect()}
    label = components([signed(v) for v in values], lambda a, b: ((a ^ b) & 2**64 - 1).bit_count() <= 4)
    assert {v: found.get(v, v) for v in label} == label


def test_no_documents(spark):
    assert near_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
