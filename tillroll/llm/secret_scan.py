"""Find secrets in texts with a trigram index.

Each rule's pattern is turned into a condition on the three-byte strings that
any match must hold.  Every block of texts gets an inverted index of those
strings: their postings are intersected and united as the condition says, and
only the texts left are searched with the pattern itself.  A pattern without
such strings (long hex runs) searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import LOWER, blocks


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long a group of the match must be at least."""

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    at_least: int = 0

    def regex(self) -> re.Pattern[bytes]:
        return re.compile(self.pattern.encode(), re.IGNORECASE if self.any_case else 0)


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        any_case=True,
        group=2,
        at_least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", at_least=20),
    # As long runs only: a shorter run holds no match to drop, and a longer one starts the same.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

_MOST_WAYS = 64


def mandatory_trigrams(pattern: str) -> list[frozenset[bytes]]:
    """Sets of lower-case trigrams, one of which every match holds in full; empty if there is no such condition."""
    ops = re._parser
    # Each way through the pattern: its fixed strings, the last of which may still grow.
    def follow(ways: list[tuple[str, ...]], items: Sequence) -> list[tuple[str, ...]]:
        for op, value in items:
            if op is ops.LITERAL:
                ways = [(*w[:-1], w[-1] + chr(value).lower()) for w in ways]
            elif op is ops.SUBPATTERN:
                ways = follow(ways, value[3])
            elif op is ops.BRANCH:
                ways = [w for branch in value[1] for w in follow(ways, branch)]
            elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
                ways = ways + follow(ways, value[2])
            elif op is ops.MAX_REPEAT and value[0] > 0:
                ways = [(*w, "") for w in follow(ways, value[2])]
            else:
                ways = [(*w, "") for w in ways]
            # Too many ways: what was found so far still holds, one way for each set of strings.
            ways = list(dict.fromkeys(ways))
            if len(ways) > _MOST_WAYS:
                ways = list(dict.fromkeys((*w[:1], "") for w in ways))
        return ways

    ways = follow([("",)], ops.parse(pattern))
    found = [frozenset(s[i : i + 3].encode() for s in w for i in range(len(s) - 2)) for w in ways]
    least = [x for x in found if not any(y < x for y in found)]
    return list(dict.fromkeys(least)) if all(found) else []


def _rows_with(trigrams: set[bytes], data: np.ndarray, starts: np.ndarray) -> dict[bytes, np.ndarray]:
    """The inverted index of a block: for each trigram, the rows that hold it."""
    low = LOWER[data].astype(np.uint32)
    codes = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    postings = {}
    for t in trigrams:
        at = np.flatnonzero(codes == int.from_bytes(t, "big"))
        row = np.searchsorted(starts, at, "right") - 1
        postings[t] = np.unique(row[at + 3 <= starts[row + 1]])
    return postings


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All secrets of every text: ``doc_id, spans`` with an array of ``kind, start, end``.

    Matches of one rule don't overlap; start and end count code points and the
    end is exclusive.  Spans are ordered by start, then as the rules are listed.
    Null and empty texts have none; every input row gives one row.
    """
    queries = [mandatory_trigrams(r.pattern) for r in rules]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {t for query in queries for way in query for t in way}
        patterns = [r.regex() for r in rules]
        for batch in batches:
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            for first, data, starts in blocks(batch["text"]):
                raw, postings = data.tobytes(), _rows_with(wanted, data, starts)
                found: dict[int, list[tuple[int, int, int]]] = {}
                for k, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                    rows = range(len(starts) - 1)
                    if query:
                        ways = [reduce(np.intersect1d, (postings[t] for t in way)) for way in query]
                        rows = np.unique(np.concatenate(ways)).tolist()
                    for row in rows:
                        for m in pattern.finditer(raw, int(starts[row]), int(starts[row + 1])):
                            if len(m[rule.group]) >= rule.at_least:
                                found.setdefault(row, []).append((m.start(), k, m.end()))
                for row, hits in found.items():
                    at, count = int(starts[row]), 0
                    for start, k, end in sorted(hits):
                        count += len(raw[at:start].decode())
                        at = start
                        # Matches are ASCII, so their bytes are their code points.
                        spans[first + row].append({"kind": rules[k].kind, "start": count, "end": count + end - start})
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(search, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")
