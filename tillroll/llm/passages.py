"""Remove word passages that an earlier document already holds.

Recompression shrinks each text in rounds: runs of one symbol, then pairs of
neighbours, are replaced by names.  A name is a fingerprint of what it stands
for and the side a symbol takes in a pair depends on the symbol alone, so
equal passages get equal symbols everywhere but at their edges, without a
global dictionary.  The phrases around the symbol borders that survive are the
high-level names that documents share; a name found in one document only
proves that no window around it repeats.  Windows under shared names are then
compared as whole windows, and only those decide.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import exchange
from tillroll.llm.arrays import Spans, Words, blocks, is_in, mix, run_starts, sliding_min

WINDOW = 13
ROUNDS = 2
#: Words from a window's edge within which two rounds may join symbols across that edge.
EDGE = 4
_NONE = np.uint64(2**64 - 1)


def _symbols(names: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the symbols start that are left after the rounds of naming."""
    start, symbol, row = np.arange(len(names)), names, rows
    for level in range(ROUNDS):
        # Runs: one name for the symbol and its number of repeats.
        first = run_starts(symbol, row)
        count = np.diff(np.append(first, len(symbol))).astype(np.uint64)
        one = symbol[first]
        symbol = np.where(count > 1, mix(one + count * np.uint64(0xA24BAED4963EE407)), one)
        start, row = start[first], row[first]
        # Pairs: a left symbol and the right one after it.
        right = (mix(symbol + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        joined = np.flatnonzero(~right[:-1] & right[1:] & (row[:-1] == row[1:]))
        symbol = symbol.copy()
        symbol[joined] = mix(symbol[joined] * np.uint64(0xD6E8FEB86659FD93) + symbol[joined + 1])
        keep = np.ones(len(symbol), bool)
        keep[joined + 1] = False
        start, symbol, row = start[keep], symbol[keep], row[keep]
    return start


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a block: first word, own fingerprint, and the shared name that stands for it."""
    n = len(words.name) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    spans = Spans(words.name)
    whole = spans.every(window)
    phrase = np.full(len(words.name) + 1, _NONE, np.uint64)
    border = _symbols(words.name, words.row)
    border = border[(border >= EDGE) & (border + EDGE <= len(words.name))]
    phrase[border] = spans.span(border - EDGE, border + EDGE)
    name = sliding_min(phrase[EDGE:], window - 2 * EDGE + 1)[:n]
    # Repeats inside a window may go on outside it; such windows stand for themselves.
    same1, same2 = np.zeros(len(words.name), bool), np.zeros(len(words.name), bool)
    same1[:-1] = words.name[1:] == words.name[:-1]
    same2[:-2] = words.name[2:] == words.name[:-2]
    same2[:-1] &= same2[1:]
    ones, twos = np.cumsum(np.append(0, same1)), np.cumsum(np.append(0, same2))
    own = (ones[window - 1 :][:n] > ones[:n]) | (twos[window - 3 :][:n] > twos[:n]) | (name == _NONE)
    # Least values crowd at the low end; names are dealt out by range.
    name = np.where(own, whole, mix(name))
    at = np.flatnonzero(words.row[:n] == words.row[window - 1 :])
    return at, whole[at], name[at]


def _unique_min(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    first = run_starts(keys)
    return keys[first], values[first]


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Drop every word inside a ``window``-word passage that also starts in a document with a smaller id.

    Words are what stands between white space (ASCII); case and marks count.
    Passages are judged on the input, not on what is left.  Returns one row per
    input row: ``doc_id, text`` (kept words joined by one space), ``n_words,
    n_removed, kept_sha256``.  Null, empty and shorter texts keep all their
    words; rows of the same id are one document, and a null id counts as the
    smallest.  Other columns of ``docs`` are ignored.
    """
    if window < 13:
        raise ValueError("two rounds of naming need windows of 13 words or more")
    n = exchange.ranges(docs.sparkSession)
    texts = exchange.parted(docs, id_col, text_col)
    smallest = np.iinfo(np.int64).min

    def ids(rows: pa.Table) -> np.ndarray:
        return rows["doc_id"].fill_null(smallest).to_numpy().astype(np.int64)

    def names(key: tuple, rows: pa.Table) -> pa.Table:
        """Each phrase name of the part, and whether two of its documents hold it."""
        doc, found, owner = ids(rows), [], []
        for row, data, starts in blocks(rows["text"]):
            words = Words(data, starts)
            at, _, name = _windows(words, window)
            first = run_starts(name, words.row[at])
            found.append(name[first])
            owner.append(doc[row + words.row[at[first]]])
        found, owner = np.concatenate(found), np.concatenate(owner)
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        first = run_starts(found)
        last = np.append(first[1:], len(found)) - 1
        return exchange.ask(key[0].as_py(), n, found[first], (owner[first] != owner[last]).astype(np.uint8))

    def shared(_: tuple, rows: pa.Table) -> pa.Table:
        """Names that two documents hold, back to every part with one of them."""
        keys, twice, parts = exchange.gathered(rows, np.dtype(np.uint8))
        first = run_starts(keys)
        size = np.diff(np.append(first, len(keys)))
        many = np.repeat((size > 1) | (twice[first] > 0), size)
        return exchange.answer(parts[many], keys[many], twice[many])

    def candidates(key: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        """Windows under shared names, with the smallest document of the part that holds each."""
        table = exchange.gathered(known, np.dtype(np.uint8))[0]
        doc, found, owner = ids(rows), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, data, starts in blocks(rows["text"]) if len(table) else ():
            words = Words(data, starts)
            at, whole, name = _windows(words, window)
            first = run_starts(name)
            hit = np.repeat(is_in(name[first], table), np.diff(np.append(first, len(name))))
            found.append(whole[hit])
            owner.append(doc[row + words.row[at[hit]]])
        return exchange.ask(key[0].as_py(), n, *_unique_min(np.concatenate(found), np.concatenate(owner)))

    def owners(_: tuple, rows: pa.Table) -> pa.Table:
        """For windows in several parts or documents: the smallest document that holds each."""
        keys, owner, parts = exchange.gathered(rows, np.dtype(np.int64))
        first = run_starts(keys)
        size = np.diff(np.append(first, len(keys)))
        least = np.minimum.reduceat(owner, first) if len(first) else owner
        return exchange.answer(parts, keys, np.repeat(least, size))

    def finish(_: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        keys, least, _ = exchange.gathered(known, np.dtype(np.int64))
        doc = ids(rows)
        text, n_words, n_removed, digest = [], [], [], []
        for row, data, starts in blocks(rows["text"]):
            words = Words(data, starts)
            at, whole, _ = _windows(words, window)
            drop = np.zeros(len(words.name) + 1, np.int64)
            if len(keys) and len(at):
                spot = np.minimum(np.searchsorted(keys, whole), len(keys) - 1)
                hit = at[(keys[spot] == whole) & (least[spot] < doc[row + words.row[at]])]
                np.add.at(drop, hit, 1)
                np.add.at(drop, hit + window, -1)
            drop = np.cumsum(drop[:-1]) > 0
            raw = data.tobytes()
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                kept = np.flatnonzero(~drop[a:b]) + a
                if len(kept) == b - a and b > a:
                    left = b" ".join(raw[words.start[a] : words.end[b - 1]].split())
                else:
                    left = b" ".join([raw[s:e] for s, e in zip(words.start[kept].tolist(), words.end[kept].tolist())])
                text.append(left.decode())
                n_words.append(b - a)
                n_removed.append(b - a - len(kept))
                digest.append(hashlib.sha256(left).hexdigest())
        out = {"doc_id": rows["doc_id"], "text": text, "n_words": n_words, "n_removed": n_removed}
        return pa.table(out | {"kept_sha256": digest}).cast(
            pa.schema(
                [("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64())]
                + [("n_removed", pa.int64()), ("kept_sha256", pa.string())]
            )
        )

    by_part = texts.groupBy("part")
    common = by_part.applyInArrow(names, exchange.ASK).groupBy("range").applyInArrow(shared, exchange.ANSWER)
    windows = by_part.cogroup(common.groupBy("part")).applyInArrow(candidates, exchange.ASK)
    first_seen = windows.groupBy("range").applyInArrow(owners, exchange.ANSWER)
    return by_part.cogroup(first_seen.groupBy("part")).applyInArrow(
        finish, "doc_id bigint, text string, n_words bigint, n_removed bigint, kept_sha256 string"
    )
