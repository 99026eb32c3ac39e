"""Interleave sources so that every prefix of the corpus has the target mix.

Documents are put into blocks, each of one source.  A source with weight w has
to deliver its k-th block between k / w and (k + 1) / w, counted in blocks of
the whole mix.  Serving the most urgent block that is released meets all these
deadlines, so no source is ever a whole block ahead of or behind its weight.
The plan covers the whole corpus and holds one number for each block; Spark
places all documents by joining with it.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weights are whole numbers that add up to about this: exact to a block over four billion blocks.
WEIGHT_UNITS = 1 << 31
BLOCK_DOCS = 16
#: Documents of a source that one task numbers, about.
NUMBERED_TOGETHER = 4000
#: Places of a source in one row of the plan.
PLACES = 1000


def units(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole numbers, at least one each."""
    total = sum(weights.values())
    return {s: max(1, round(w / total * WEIGHT_UNITS)) for s, w in sorted(weights.items())}


def places(weights: dict[str, int], blocks: dict[str, int]) -> dict[str, list[int]]:
    """The place of every block of each source: of those released, the one with the earliest deadline is next."""
    total = sum(weights.values())
    plan: dict[str, list[int]] = {s: [] for s in blocks}
    coming = [(0, s, 0) for s in sorted(blocks) if blocks[s]]
    ready: list[tuple[int, str]] = []
    place = 0
    while coming or ready:
        if not ready:
            place = max(place, coming[0][0])
        while coming and coming[0][0] <= place:
            _, s, k = coming[0]
            heapq.heappush(ready, (-(-(k + 1) * total // weights[s]), s))
            if k + 1 < blocks[s]:
                heapq.heapreplace(coming, ((k + 1) * total // weights[s], s, k + 1))
            else:
                heapq.heappop(coming)
        plan[heapq.heappop(ready)[1]].append(place)
        place += 1
    return plan


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Give every document its place in a mix of sources.

    ``weights`` maps sources to target shares; sources not named, and all if
    it is left out, weigh the square root of their number of documents, which
    lifts small sources.  Returns all columns of ``docs`` (but for its own ``mix_`` ones) and ``mix_release``
    and ``mix_deadline`` (the places between which the block is due),
    ``mix_place`` (of the block; read the corpus in this order) and
    ``mix_source`` (null sources count as one named '').  Nothing is dropped or
    repeated: once a source has run out, its places stay empty and the others go
    on in proportion.  Within a source the order is pseudo-random by id; rows of
    the same id are neighbours.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    # One row a source, as there is one weight a source.
    sizes = {r["s"]: r["count"] for r in docs.groupBy(source.alias("s")).count().collect()}
    weights = {s: (weights or {}).get(s) or math.sqrt(n) for s, n in sizes.items()}
    weight = units(weights) if weights else {}
    total = sum(weight.values())
    plan = places(weight, {s: -(-n // BLOCK_DOCS) for s, n in sizes.items()})
    rows = [
        {"mix_source": s, "_part": i // PLACES, "_places": at[i : i + PLACES], "_weight": weight[s]}
        for s, at in plan.items()
        for i in range(0, len(at), PLACES)
    ]
    plan_type = "array<struct<mix_source:string,_part:bigint,_places:array<bigint>,_weight:bigint>>"
    planned = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), plan_type)))

    # Large sources are numbered in groups, by a hash of the id.
    groups = max([1, *(-(-n // NUMBERED_TOGETHER) for n in sizes.values())])
    order = F.xxhash64(id_col)
    # The whole row in one column: its names can't clash with those used here.
    dealt = docs.select(
        F.struct("*").alias("row"), source.alias("mix_source"), order.alias("_order"), F.pmod(order, F.lit(groups)).alias("_group")
    )
    before = Window.partitionBy("mix_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("mix_source", "_group")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    within = Window.partitionBy("mix_source", "_group").orderBy("_order", F.col("row")[id_col])
    numbered = (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(offsets, ["mix_source", "_group"])
        .withColumn("_k", F.floor((F.col("_before") + F.col("_row")) / BLOCK_DOCS))
        .withColumn("_part", F.floor(F.col("_k") / PLACES))
    )
    # The plan has one number for each block.
    return numbered.join(F.broadcast(planned), ["mix_source", "_part"]).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if not c.startswith("mix_")),
        "mix_source",
        F.expr(f"_k * {total}L div _weight").alias("mix_release"),
        F.expr(f"((_k + 1) * {total}L + _weight - 1) div _weight").alias("mix_deadline"),
        F.get("_places", (F.col("_k") % PLACES).cast("int")).alias("mix_place"),
    )
