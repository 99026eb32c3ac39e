"""Cut repeated byte strings out of a corpus with distributed suffix sorting.

Sorting every suffix of a corpus would move many times its size, and most
suffixes repeat nowhere.  The text is therefore cut into stretches first: a
stretch is a run of neighbouring windows (strings of the repeat length) whose
least 32-byte fingerprint is the same.  That fingerprint depends on the window
alone, so equal windows always lie in stretches of the same name, and three
cases remain:

* no other stretch has the name: nothing in it repeats;
* another stretch is equal as a whole: all of it repeats;
* others share the name but not the text, or its fingerprint occurs twice in
  the stretch itself: these stretches meet in one task, which sorts their
  suffixes by the difference-cover algorithm and compares neighbouring prefixes.

A name with very many different stretches (a common line in ever new
surroundings) is not gathered; its windows are counted one by one instead,
each part of the corpus naming every distinct window once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from tillroll.llm import exchange
from tillroll.llm.arrays import Spans, blocks, is_in, mix, run_starts, sliding_min
from tillroll.llm.suffixes import repeated_starts

LENGTH = 200
GRAM = 32
#: Different stretches of one name that one task sorts together; beyond it, windows are counted one by one.
SORTED_TOGETHER = 2048
#: Bytes of stretches whose suffixes are sorted in one go.
SORT_BYTES = 1 << 18

# What is known of a stretch: all of it repeats; its text is to be sorted; its windows are to be counted.
WHOLE, WANTED, SINGLY = 1, 2, 4
_STATUS = np.dtype([("id", "<u8"), ("status", "u1")])
_RUN = np.dtype([("from", "<i4"), ("to", "<i4")])
_PIECES = "range int, part int, kind int, names binary, ids binary, sizes binary, texts binary"
_PIECE_TYPES = {
    "range": pa.int32(), "part": pa.int32(), "kind": pa.int32(),
    "names": pa.binary(), "ids": pa.binary(), "sizes": pa.binary(), "texts": pa.binary(),
}


class _Stretches:
    """The stretches of a block: first and last window start, name and identity."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, length: int):
        self.spans = Spans.of_bytes(data)
        grams, width = self.spans.every(GRAM), length - GRAM + 1
        least = sliding_min(grams, width)
        ends = np.repeat(starts[1:], np.diff(starts))[: len(least)]
        at = np.flatnonzero(np.arange(len(least)) + length <= ends)
        first = run_starts(least[at], at - np.arange(len(at)))
        last = np.append(first[1:], len(at)) - 1
        self.first, self.last = at[first], at[last] if len(first) else at[:0]
        lowest = least[self.first]
        # Least values crowd at the low end; names are dealt out by range.
        self.name = mix(lowest)
        text = self.spans.span(self.first, self.last + length)
        self.id = mix(self.name * np.uint64(0x9FB21C651E98DF25) + text)
        inside = np.arange(width)
        left = (grams[self.first[:, None] + inside] == lowest[:, None]).argmax(axis=1)
        right = (grams[self.last[:, None] + inside[::-1]] == lowest[:, None]).argmax(axis=1)
        self.periodic = self.first + left < self.last + width - 1 - right


def _compare(keys: np.ndarray, facts: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For stretches sorted by name: what is known of each and what must still be compared."""
    order = np.lexsort((facts["id"], keys))
    keys, facts, parts = keys[order], facts[order], parts[order]
    first = run_starts(keys, facts["id"])
    size = np.diff(np.append(first, len(keys)))
    whole = size > 1
    if len(first):
        whole |= np.maximum.reduceat(facts["status"] & WHOLE, first) > 0
    name = run_starts(keys[first])
    texts = np.diff(np.append(name, len(first)))
    texts = np.repeat(texts, texts)
    status = np.repeat(whole * WHOLE, size).astype(np.uint8)
    # One copy of each different text is enough to compare with.
    status[first[(texts > 1) | ((facts["status"][first] & WANTED) > 0)]] |= WANTED
    status[first[texts > SORTED_TOGETHER]] ^= WANTED | SINGLY
    some = status > 0
    out = np.zeros(int(some.sum()), _STATUS)
    out["id"], out["status"] = facts["id"][some], status[some]
    return parts[some], keys[some], out


def _sorted_repeats(names: np.ndarray, sizes: np.ndarray, text: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch (ordered by name), which of its windows repeat among them."""
    begin = np.cumsum(sizes) - sizes
    out: list[np.ndarray] = []
    name = np.append(run_starts(names), len(names))
    a = 0
    while a < len(name) - 1:
        b = a + 1
        while b < len(name) - 1 and begin[name[b]] + sizes[name[b]] - begin[name[a]] < SORT_BYTES:
            b += 1
        low, high = name[a], name[b]
        data = text[begin[low] : begin[high - 1] + sizes[high - 1]]
        windows = sizes[low:high] - length + 1
        start = begin[low:high] - begin[low]
        at = np.repeat(start - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
        found = repeated_starts(data, at, length, Spans.of_bytes(data).span(at, at + length))
        out += np.split(found, np.cumsum(windows)[:-1])
        a = b
    return out


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are taken as UTF-8 bytes.  Both copies go, copies may overlap and may
    lie in one document, and strings are judged on the input.  No match crosses
    a document's end.  Returns one row per input row: ``doc_id, kept`` (binary),
    ``n_bytes, n_removed, n_spans`` (removed runs) and ``kept_sha256``.  Null,
    empty and shorter texts are kept whole; equal rows count as copies of each
    other; other columns of ``docs`` are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} bytes or more")
    n = exchange.ranges(docs.sparkSession)
    texts = exchange.parted(docs, id_col, text_col)

    def names(key: tuple, rows: pa.Table) -> pa.Table:
        found = [_Stretches(data, starts, length) for _, data, starts in blocks(rows["text"])]
        name = np.concatenate([x.name for x in found])
        facts = np.zeros(len(name), _STATUS)
        facts["id"] = np.concatenate([x.id for x in found])
        facts["status"] = np.concatenate([x.periodic for x in found]) * WANTED
        order = np.lexsort((facts["id"], name))
        name, facts = name[order], facts[order]
        first = run_starts(name, facts["id"])
        facts["status"][first] |= np.diff(np.append(first, len(name))) > 1
        return exchange.ask(key[0].as_py(), n, name[first], facts[first])

    def compare(_: tuple, rows: pa.Table) -> pa.Table:
        return exchange.answer(*_compare(*exchange.gathered(rows, _STATUS)))

    def pieces(key: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        """Texts to sort (1), windows to count (2), and stretches already known to repeat (0)."""
        part = key[0].as_py()
        facts = exchange.gathered(known, _STATUS)[1]
        facts = facts[np.argsort(facts["id"])]
        name, ident, text, single = [], [], [], [np.zeros(0, np.uint64)]
        sent: set[int] = set()
        for _, data, starts in blocks(rows["text"]) if len(facts) else ():
            s = _Stretches(data, starts, length)
            spot = np.minimum(np.searchsorted(facts["id"], s.id), len(facts) - 1)
            status = np.where(facts["id"][spot] == s.id, facts["status"][spot], 0)
            raw = data.tobytes()
            for i in np.flatnonzero(status & WANTED).tolist():
                if (x := int(s.id[i])) not in sent:
                    sent.add(x)
                    name.append(s.name[i])
                    ident.append(x)
                    text.append(raw[s.first[i] : s.last[i] + length])
            for i in np.flatnonzero(status & SINGLY).tolist():
                if (x := int(s.id[i])) not in sent:
                    sent.add(x)
                    at = np.arange(s.first[i], s.last[i] + 1)
                    single.append(s.spans.span(at, at + length))
        out: dict[str, list] = {k: [] for k in _PIECE_TYPES}

        def add(where: int, kind: int, names: bytes, ids: bytes, sizes: bytes = b"", texts: bytes = b"") -> None:
            for k, v in zip(out, (where, part, kind, names, ids, sizes, texts)):
                out[k].append(v)

        whole = facts["id"][(facts["status"] & WHOLE) > 0]
        if len(whole):
            add(part % n, 0, b"", whole.tobytes())
        order = np.argsort(np.array(name, np.uint64), kind="stable")
        name, ident = np.array(name, np.uint64)[order], np.array(ident, np.uint64)[order]
        for where, cut in exchange.cut(name, n):
            chosen = [text[i] for i in order[cut]]
            sizes = np.array([len(x) for x in chosen], np.int64)
            add(where, 1, name[cut].tobytes(), ident[cut].tobytes(), sizes.tobytes(), b"".join(chosen))
        windows, count = np.unique(np.concatenate(single), return_counts=True)
        for where, cut in exchange.cut(windows, n):
            add(where, 2, windows[cut].tobytes(), (count[cut] > 1).astype(np.uint8).tobytes())
        return exchange.table(out, _PIECE_TYPES)

    def settle(_: tuple, rows: pa.Table) -> pa.Table:
        """Back to the parts: runs of repeated windows by stretch, or single repeated windows."""
        to, keys, runs = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)], [np.zeros(0, _RUN)]
        whole = [(r["part"], np.frombuffer(r["ids"], np.uint64)) for r in rows.filter(pa.compute.equal(rows["kind"], 0)).select(["part", "ids"]).to_pylist()]
        for part, ids in whole:
            run = np.zeros(len(ids), _RUN)
            run["to"] = np.iinfo(np.int32).max
            to.append(np.full(len(ids), part, np.int32)), keys.append(ids), runs.append(run)

        texts = rows.filter(pa.compute.equal(rows["kind"], 1)).to_pylist()
        if texts:
            name, ident, size = (np.concatenate([np.frombuffer(r[k], t) for r in texts]) for k, t in (("names", np.uint64), ("ids", np.uint64), ("sizes", np.int64)))
            part = np.repeat(np.array([r["part"] for r in texts], np.int32), [len(r["ids"]) // 8 for r in texts])
            data = b"".join(r["texts"] for r in texts)
            del texts
            begin, order = np.cumsum(size) - size, np.argsort(name, kind="stable")
            text = np.frombuffer(b"".join(data[b : b + z] for b, z in zip(begin[order].tolist(), size[order].tolist())), np.uint8)
            del data
            for i, found in zip(order.tolist(), _sorted_repeats(name[order], size[order], text, length)):
                edge = np.flatnonzero(np.diff(found, prepend=False, append=False))
                run = np.zeros(len(edge) // 2, _RUN)
                run["from"], run["to"] = edge[::2], edge[1::2]
                to.append(np.full(len(run), part[i], np.int32)), keys.append(np.full(len(run), ident[i])), runs.append(run)

        single = rows.filter(pa.compute.equal(rows["kind"], 2)).select(["part", "names", "ids"]).rename_columns(["part", "keys", "facts"])
        window, twice, part = exchange.gathered(single, np.dtype(np.uint8))
        first = run_starts(window)
        size = np.diff(np.append(first, len(window)))
        many = np.repeat((size > 1) | (twice[first] > 0), size)
        run = np.zeros(int(many.sum()), _RUN)
        run["from"] = -1
        to.append(part[many]), keys.append(window[many]), runs.append(run)
        return exchange.answer(np.concatenate(to), np.concatenate(keys), np.concatenate(runs))

    def finish(_: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        keys, runs, _ = exchange.gathered(known, _RUN)
        single = np.unique(keys[runs["from"] < 0])
        keys, runs = keys[runs["from"] >= 0], runs[runs["from"] >= 0]
        kept, n_bytes, n_removed, n_spans, digest = [], [], [], [], []
        for _, data, starts in blocks(rows["text"]):
            s = _Stretches(data, starts, length)
            low, high = np.searchsorted(keys, s.id, "left"), np.searchsorted(keys, s.id, "right")
            hit = np.repeat(np.arange(len(s.id)), high - low)
            run = runs[np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low) + np.arange(len(hit))]
            begin = s.first[hit] + run["from"]
            end = np.minimum(s.first[hit] + run["to"].astype(np.int64), s.last[hit] + 1) + length - 1
            if len(single):
                at = np.repeat(s.first - (np.cumsum(s.last - s.first + 1) - (s.last - s.first + 1)), s.last - s.first + 1)
                at = at + np.arange(len(at))
                at = at[is_in(s.spans.span(at, at + length), single)]
                begin, end = np.append(begin, at), np.append(end, at + length)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, end, -1)
            gone = np.cumsum(depth[:-1]) > 0
            new = gone.copy()
            new[1:] &= ~gone[:-1]
            new[starts[:-1][np.diff(starts) > 0]] = gone[starts[:-1][np.diff(starts) > 0]]
            removed, spans = np.append(0, np.cumsum(gone))[starts], np.append(0, np.cumsum(new))[starts]
            for a, b, cut in zip(starts[:-1].tolist(), starts[1:].tolist(), np.diff(removed).tolist()):
                left = (data[a:b][~gone[a:b]] if cut else data[a:b]).tobytes()
                kept.append(left)
                digest.append(hashlib.sha256(left).hexdigest())
            n_bytes += np.diff(starts).tolist()
            n_removed += np.diff(removed).tolist()
            n_spans += np.diff(spans).tolist()
        types = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
        out = exchange.table(dict(zip(types, (kept, n_bytes, n_removed, n_spans, digest))), types)
        return out.add_column(0, "doc_id", rows["doc_id"])

    by_part = texts.groupBy("part")
    known = by_part.applyInArrow(names, exchange.ASK).groupBy("range").applyInArrow(compare, exchange.ANSWER)
    open_texts = by_part.cogroup(known.groupBy("part")).applyInArrow(pieces, _PIECES)
    repeats = open_texts.groupBy("range").applyInArrow(settle, exchange.ANSWER)
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(
        finish, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
