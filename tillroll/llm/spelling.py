"""Group words that differ by one letter under their most frequent spelling.

The sorted vocabulary is scanned with the rows of an edit-distance table.  Only
three cells of a row matter when one edit is allowed, and words that begin alike
share the rows of that beginning, so they are worked out once for each run of
words; a run whose beginning is already more than one edit away is skipped whole.
All words of a task scan its list together, one letter at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.grouping import grouped, new_group, pieces, split_crowds, whole_groups
from tillroll.session import materialize

LETTERS = "a-zÀ-ÿ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A form has to be this many times as frequent as the word.
DOMINANCE = 5
#: Words in a group; larger groups are split by more of their shared letters.
CROWD = 20_000
_HELD_WORDS = 200_000


def count_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slip_every: int | None = None
) -> DataFrame:
    """``word, n``: occurrences of each run of letters of at least ``LEAST_LENGTH``, A-Z lower-cased.

    With ``slip_every`` some words lose a letter first, as typing slips would:
    those for which the number divides the crc32 of "<id>:<word>".  A null text has
    no words; a null id is written as nothing.
    """
    run = re.compile(f"[{LETTERS}]{{{LEAST_LENGTH},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                seed = crc32(f"{doc or ''}:".encode())
                for piece in pieces((text.as_py() or "").encode().lower()):
                    for word, n in Counter(run.findall(piece.decode())).items():
                        if slip_every and not (h := crc32(word.encode(), seed)) % slip_every:
                            at = h % len(word)
                            word = word[:at] + word[at + 1 :]
                        if len(word) >= LEAST_LENGTH:
                            total[word] += n
                if len(total) > _HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})
                    total.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(total, pa.string()), "n": pa.array(total.values(), pa.int64())})

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_apart(words: np.ndarray, size: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of one group that are one edit apart, with a of ``length`` letters and b of as many or one more.

    ``words`` holds one row of letters a word, ending in zeros, sorted by group and letters.
    """
    n = len(words)
    differs = np.ones(n, bool)  # from the word before, within the letters read so far
    differs[1:] = group[1:] != group[:-1]
    start = np.flatnonzero(differs)
    end = np.append(start[1:], n)
    query = np.flatnonzero(size == length)
    at = np.searchsorted(start, query, "right") - 1
    low, high = start[at], end[at]
    # Distances of what has been read to the query's first depth - 1, depth and depth + 1 letters.
    short, even, long = (np.full(len(query), x, np.int8) for x in (9, 0, 1))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    letters = np.zeros((n, length + 3), words.dtype)
    letters[:, : words.shape[1]] = words
    for depth in range(length + 1):
        differs[1:] |= words[1:, depth] != words[:-1, depth]
        start = np.flatnonzero(differs)
        # Each run splits into those that go on with one letter.
        first, last = np.searchsorted(start, low), np.searchsorted(start, high)
        count = last - first
        each = np.repeat(np.arange(len(query)), count)
        run = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + first[each]
        query, short, even, long = query[each], short[each], even[each], long[each]
        low, high = start[run], np.append(start[1:], n)[run]
        letter = letters[low, depth]
        goes_on = letter > 0
        query, short, even, long, low, high, letter = (x[goes_on] for x in (query, short, even, long, low, high, letter))
        other = lambda i: letters[query, i] != letter
        shorter = np.minimum(short + other(depth - 1), even + 1) if depth else np.ones(len(query), np.int8)
        same = np.minimum(np.minimum(even + other(depth), long + 1), shorter + 1)
        longer = np.minimum(long + other(depth + 1), same + 1)
        short, even, long = (x.astype(np.int8) for x in (shorter, same, longer))
        # A word that ends here comes first in its run.
        if depth + 1 >= length:
            done = (size[low] == depth + 1) & ((even if depth + 1 == length else short) == 1)
            left.append(query[done])
            right.append(low[done])
        near = np.minimum(np.minimum(short, even), long) <= 1
        query, short, even, long, low, high = (x[near] for x in (query, short, even, long, low, high))
    return np.concatenate(left), np.concatenate(right)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["length", "shared"], 1 << 15):
        lengths = table["length"].to_numpy()
        group = np.cumsum(new_group(table, ["length", "shared"]))
        cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), len(lengths)]
        for begin, end in zip(cuts, cuts[1:]):
            rows = table.slice(begin, end - begin)
            length = int(lengths[begin])
            texts = np.array([w.encode("latin-1") for w in rows["word"].to_pylist()], f"S{length + 1}")
            order = np.lexsort((texts, group[begin:end]))
            letters = texts[order].view(np.uint8).reshape(len(texts), length + 1)
            a, b = one_edit_apart(letters, (letters > 0).sum(axis=1), group[begin:end][order], length)
            # Both ways round; pairs of equal length are found from either side.
            once = (letters[b, length] > 0) | (a < b)
            a, b = order[a[once]], order[b[once]]
            one, two = rows.take(pa.array(np.append(a, b))), rows.take(pa.array(np.append(b, a)))
            found = pa.table({"word": one["word"], "n": one["n"], "near": two["word"], "near_n": two["n"]})
            yield from found.combine_chunks().to_batches()


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``word, n, near, near_n``: all pairs of ``words`` one edit apart, each both ways round.

    Words meet in groups that share their first or their last letters: one edit
    leaves all letters alike before or behind it.
    """
    col, whole = F.col, lambda x: x.cast("int")
    middle = col("length") - col("head") - col("tail")

    def keyed(rows: DataFrame) -> DataFrame:
        shared = [col("head").cast("string"), F.left("word", "head"), col("tail").cast("string"), F.right("word", "tail")]
        return rows.withColumn("shared", F.concat_ws(" ", *shared))

    def finer(rows: DataFrame) -> DataFrame:
        """Share half of what is left of the shorter word, at the front or at the end."""
        front = whole(F.floor(middle / 2))
        options: list[tuple[Column, Column]] = [
            (col("head") + front, col("tail")),
            (col("head"), col("tail") + whole(middle - front)),
        ]
        ways = F.explode(F.array(*(F.struct(h.alias("head"), t.alias("tail")) for h, t in options)))
        return keyed(rows.withColumn("way", ways).select("word", "n", "length", "way.head", "way.tail"))

    # Each word is once the shorter one of a pair and once the longer one.
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1))
    rows = words.select("word", "n", lengths.alias("length"), F.lit(0).alias("head"), F.lit(0).alias("tail"))
    keys = ["length", "shared"]
    groups = split_crowds(finer(rows), keys, finer, crowd).select("word", "n", *keys)
    found = grouped(groups, keys).mapInArrow(_near_words, "word string, n bigint, near string, near_n bigint")
    return found.distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """The usual spelling of each word of ``words`` (``word, n``), if another one is far more frequent.

    A word's form is the most frequent word one edit away (ties: the first in
    code-point order), if it is at least ``DOMINANCE`` times as frequent.  Returns ``word, form,
    root, n, n_near, form_n``; ``root`` is where following the forms ends, the word itself if it has none.
    """
    words = materialize(words)
    first = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("first")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first)
    form_n = -F.col("first.minus_n")
    is_form = form_n >= DOMINANCE * F.col("n")
    forms = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("first.near")).alias("form"), F.when(is_form, form_n).alias("form_n"),
        )
    )
    # Forms get more frequent at every step, so this ends; each time the way followed doubles.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = materialize(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        roots = after.select("word", "root")
        if after.where("further is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
