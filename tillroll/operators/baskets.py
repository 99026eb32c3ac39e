"""Market-basket analysis: co-purchased products, frequent itemsets, rules.

Baskets are invoices: the set of distinct merchandise codes on an invoice's
sale lines.  Pairs are counted directly.  Larger frequent itemsets are found
level by level: sets that can be frequent are counted in all baskets at once,
from one bitmap per item, so a task needs no more memory for more baskets;
rules follow from the itemsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dimensions import is_merchandise
from tillroll.session import materialize


def _basket_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_sale") & is_merchandise()).select("invoice_id", "product_id")


def baskets(fact: DataFrame) -> DataFrame:
    """(invoice_id, items): distinct merchandise codes per invoice, sorted."""
    return _basket_lines(fact).groupBy("invoice_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def _basket_count(basket_rows: DataFrame) -> DataFrame:
    return basket_rows.agg(F.count(F.lit(1)).alias("_baskets"))


def _longer(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one item more, all of whose subsets of the given size are among ``sets``."""
    known, lasts = set(sets), {}
    for s in sorted(sets):
        lasts.setdefault(s[:-1], []).append(s[-1])
    joined = (start + pair for start, last in lasts.items() for pair in combinations(last, 2))
    return [s for s in joined if all(s[:i] + s[i + 1 :] in known for i in range(len(s) - 2))]


def _supports(rows: DataFrame, names: list[str], sets: list[tuple[int, ...]], least: int) -> dict[tuple[int, ...], int]:
    """How many baskets hold each of ``sets`` (places in ``names``, in order), for those in at least ``least``."""
    wanted, values = np.array(sets), pa.array(names, pa.string())
    # Sets that differ in their last item only are counted together.
    first = np.flatnonzero(np.append(True, (wanted[1:, :-1] != wanted[:-1, :-1]).any(axis=1)))
    spans = list(zip(first, np.append(first[1:], len(wanted))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            items = batch["items"]
            item = pc.index_in(items.flatten().cast(pa.string()), value_set=values)
            known = item.is_valid().to_numpy(zero_copy_only=False)
            held = np.zeros((len(names), -(-len(items) // 64) * 64), bool)
            held[item.drop_null().to_numpy(), pc.list_parent_indices(items).to_numpy()[known]] = True
            bits = np.packbits(held, axis=1).view(np.uint64)
            for start, end in spans:
                common = np.bitwise_and.reduce(bits[wanted[start, :-1]], axis=0)
                total[start:end] += np.bitwise_count(bits[wanted[start:end, -1]] & common).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": found, "n": total[found]})

    counted = rows.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    return {sets[r["at"]]: r["n"] for r in counted.where(F.col("n") >= least).collect()}


def frequent_itemsets(fact: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set in at least ``min_support`` of baskets, any size.

    The sets of a level are known to the driver and all tasks.  Their number
    follows from the support and the size of baskets, not from how many there are.
    """
    rows = materialize(baskets(fact).select("items"))
    total = rows.count()
    least = max(1, math.ceil(min_support * total))
    single = rows.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    items = {r["item"]: r["n"] for r in single.where(F.col("n") >= least).collect()}
    names = sorted(items)
    level = {(i,): items[name] for i, name in enumerate(names)}
    found = dict(level)
    while sets := _longer(list(level)):
        level = _supports(rows, names, sets, least)
        found |= level
    listed = [([names[i] for i in s], len(s), n, n / total) for s, n in found.items()]
    return rows.sparkSession.createDataFrame(listed, "items array<string>, size int, baskets bigint, support double")


def association_rules(fact: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules 'antecedent -> consequent' from the frequent itemsets.

    confidence = baskets(S) / baskets(antecedent); lift = confidence /
    support(consequent); support = support(S).
    """
    sets = frequent_itemsets(fact, min_support)
    split = sets.where("size > 1").select("baskets", "support", "items", F.explode("items").alias("consequent"))
    split = split.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    before = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("_before"))
    after = sets.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("support").alias("_after"))
    rules = split.join(before, "antecedent").join(after, "consequent")
    return rules.withColumn("confidence", F.col("baskets") / F.col("_before")).where(F.col("confidence") >= min_confidence).select(
        "antecedent", "consequent", "support", "confidence", (F.col("confidence") / F.col("_after")).alias("lift")
    )


def product_pairs(fact: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_invoices`` invoices.

    Products on fewer invoices than that are dropped first and the others
    numbered in code order; the pairs of each basket are then listed as numbers
    and counted, partly before the shuffle.  The number of different pairs is
    bounded by the catalogue.
    """
    held = _basket_lines(fact).distinct()
    common = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_invoices)
    # One row per product of the catalogue.
    places = common.select("product_id", F.row_number().over(Window.orderBy("product_id")).alias("place"))
    kept = held.join(places, "product_id").groupBy("invoice_id").agg(F.sort_array(F.collect_list("place")).alias("places"))
    first = kept.select("places", F.posexplode("places").alias("i", "a"))
    listed = first.select("a", F.explode(F.slice("places", F.col("i") + 2, F.size("places"))).alias("b"))
    pairs = listed.groupBy("a", "b").agg(F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") >= min_invoices)
    name = lambda place, product: places.select(F.col("place").alias(place), F.col("product_id").alias(product))
    named = pairs.join(name("a", "product_a"), "a").join(name("b", "product_b"), "b")
    return named.crossJoin(F.broadcast(_basket_count(held.select("invoice_id").distinct()))).select(
        "product_a", "product_b", "invoices", (F.col("invoices") / F.col("_baskets")).alias("support")
    )
