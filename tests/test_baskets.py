"""Basket analysis against brute-force counting on small made-up baskets."""

from itertools import combinations

from pyspark.sql import functions as F

from tillroll.operators import baskets

# Made-up invoices: product codes bought together.
INVOICES = {
    "1": ["10A", "20B", "30C"],
    "2": ["10A", "20B"],
    "3": ["10A", "20B", "30C", "40D"],
    "4": ["20B", "30C"],
    "5": ["10A", "30C", "POST"],
    "6": ["10A", "20B", "20B"],
    "7": ["40D"],
    "8": ["10A", "20B", "30C"],
}


def _fact(spark):
    rows = [(inv, p, True) for inv, items in INVOICES.items() for p in items]
    return spark.createDataFrame(rows, "invoice_id string, product_id string, is_sale boolean")


def _brute():
    sets = [set(p for p in items if p[0].isdigit()) for items in INVOICES.values()]
    sets = [s for s in sets if s]
    counts = {}
    for s in sets:
        for k in range(1, len(s) + 1):
            for combo in combinations(sorted(s), k):
                counts[combo] = counts.get(combo, 0) + 1
    return counts, len(sets)


def test_itemsets_match_brute_force(spark):
    counts, n = _brute()
    got = {tuple(r["items"]): (r.baskets, r.support, r.size) for r in baskets.frequent_itemsets(_fact(spark), 0.25).collect()}
    want = {k: (v, v / n, len(k)) for k, v in counts.items() if v >= 0.25 * n}
    assert got == want


def test_rules_follow_from_itemsets(spark):
    counts, n = _brute()
    rules = baskets.association_rules(_fact(spark), 0.25, 0.3).collect()
    assert rules
    for r in rules:
        whole = tuple(sorted([*r.antecedent, r.consequent]))
        conf = counts[whole] / counts[tuple(r.antecedent)]
        assert abs(r.confidence - conf) < 1e-12 and conf >= 0.3
        assert abs(r.lift - conf / (counts[(r.consequent,)] / n)) < 1e-9
        assert abs(r.support - counts[whole] / n) < 1e-12


def test_pairs_match_brute_force(spark):
    counts, n = _brute()
    got = {(r.product_a, r.product_b): r.invoices for r in baskets.product_pairs(_fact(spark), 3).collect()}
    want = {k: v for k, v in counts.items() if len(k) == 2 and v >= 3}
    assert got == want


def test_empty_input(spark):
    empty = _fact(spark).where(F.lit(False))
    assert baskets.product_pairs(empty).count() == 0


def _many(spark, copies=300):
    """Made-up invoices: those above many times over, spread over several tasks."""
    rows = [(f"{k}-{inv}", p, True) for k in range(copies) for inv, items in INVOICES.items() for p in items]
    return spark.createDataFrame(rows, "invoice_id string, product_id string, is_sale boolean").repartition(5)


def test_itemsets_of_many_baskets_over_several_tasks(spark):
    counts, n = _brute()
    got = {tuple(r["items"]): (r.baskets, r.support) for r in baskets.frequent_itemsets(_many(spark), 0.25).collect()}
    assert got == {k: (300 * v, v / n) for k, v in counts.items() if v >= 0.25 * n}


def test_rules_keep_no_trees_of_baskets(spark, monkeypatch):
    """Pattern trees grow with the baskets until an executor runs out of memory."""
    from pyspark.ml.fpm import FPGrowth

    monkeypatch.setattr(FPGrowth, "fit", lambda *_: (_ for _ in ()).throw(MemoryError("trees of all baskets")))
    rules = baskets.association_rules(_many(spark), 0.25, 0.3).collect()
    assert {(tuple(r.antecedent), r.consequent) for r in rules} >= {(("10A",), "20B"), (("20B", "30C"), "10A")}


def test_no_baskets_give_no_itemsets_and_no_rules(spark):
    empty = _fact(spark).where(F.lit(False))
    assert baskets.frequent_itemsets(empty).count() == 0 and baskets.association_rules(empty).count() == 0
