"""Vector compression against plain integer arithmetic."""

import hashlib
import math
import random

import numpy as np
import pytest

from tillroll.llm.vector_codes import compress_vectors, nearest, walsh


def brute(rows, parts=8, entries=16, rounds=6):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = -(-max(len(r[1]) for r in kept) // parts) * parts
    size = width // parts
    whole = [[math.floor(4096 * x) for x in v] + [0] * (width - len(v)) for _, v, _ in kept]
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for v in whole]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def assign(p):
        far = lambda x, e: sum((a - b) ** 2 for a, b in zip(x, e))
        return [min((far(v[p], e), i) for i, e in enumerate(books[p])) for v in cut]

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for (_, i), v in zip(assign(p), cut):
                groups.setdefault(i, []).append(v[p])
            for i, g in groups.items():
                books[p][i] = [sum(x) // len(g) for x in zip(*g)]
    found = [assign(p) for p in range(parts)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    errors, by_label = [sum(f[i][0] for f in found) for i in range(len(kept))], {}
    for r, e in zip(kept, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    return {
        (r[0], tuple(f[i][1] for f in found), e, by_label[r[2]], digest) for i, (r, e) in enumerate(zip(kept, errors))
    }


def coded(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code int, vector string")
    return {(r.vec_id, tuple(r.code), r.error, r.label_error, r.codebooks_sha256) for r in compress_vectors(table.repartition(3)).collect()}


def made_up(count, width, seed, scale=1.0):
    rng = random.Random(seed)
    grid = lambda: float(np.float32(rng.choice([rng.gauss(0, 0.2), 0.25, -0.25]) * scale))
    rows = [(i * 3, [grid() for _ in range(width)], rng.choice([None, 1, 2]), 0, None) for i in range(count)]
    return rows + [(10**6 + i, r[1], r[2], 0, None) for i, r in enumerate(rows[:20])]


@pytest.mark.parametrize("count, width, scale", [(150, 64, 1.0), (90, 40, 1.0), (9, 16, 1.0), (60, 13, 1.0), (40, 24, 1e5)])
def test_codes_equal_plain_arithmetic(spark, count, width, scale):
    rows = made_up(count, width, count, scale)
    odd = [(1, None, 1, 0, None), (4, [None] + [0.5] * (width - 1), 2, 0, None), (7, [float("nan")] * width, 2, 0, None),
           (10, [float("inf")] * width, None, 0, None), (13, [0.5] * 3, None, 0, None), (16, [], 7, 0, None)]
    assert coded(spark, rows + odd) == set(brute([r[:3] for r in rows + odd]))


def test_no_vectors(spark):
    assert coded(spark, [(1, None, 1, 0, None)]) == set()


def test_components_too_large_for_an_error_of_64_bits(spark):
    rows = [(i, [3e38 if i == 20 else float(i)] * 8, 1, 0, None) for i in range(21)]
    assert len(coded(spark, rows)) == 21


def test_early_elimination_keeps_the_first_nearest_entry():
    rng = np.random.default_rng(5)
    parts, entries = rng.integers(-4, 5, (500, 12)), rng.integers(-4, 5, (16, 12))
    entries[9] = entries[2]
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, least = nearest(parts, entries)
    assert (entry == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_coefficients_come_by_sign_changes():
    changes = (np.diff(walsh(16), axis=0) != 0).sum(axis=0)
    assert changes.tolist() == list(range(16))
    assert (walsh(16).T @ walsh(16) == 16 * np.eye(16)).all()
