"""Identify the languages of texts, word by word.

Every word gets a score for each language from the letter triples it is made
of.  The script of its letters rules out languages that don't use it.  A
Viterbi pass over the words, with a penalty for each change of language, then
labels spans, so a quotation is found and a stray word is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import BLOCK_BYTES, IS_SPACE, LOWER, Words, blocks, mix

UNKNOWN = "und"
#: Log-probability that a change of language costs.
SWITCH = 20.0
_GRAMS = 1 << 15
_RULED_OUT = -100.0
# First code points of the blocks that mainly hold one script, in order.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0F00, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"), (0x32000, "other"),
)
_NAMES = list(dict.fromkeys(name for _, name in SCRIPTS))
_NO_LETTER = len(_NAMES)


@cache
def _script_of() -> np.ndarray:
    """The script of every code point, by number; code points that aren't letters come last."""
    starts = np.array([x for x, _ in SCRIPTS])
    kinds = np.array([_NAMES.index(x) for _, x in SCRIPTS], np.uint8)
    points = np.arange(0x110000)
    letter = np.fromiter((chr(x).isalpha() for x in points), bool, len(points))
    return np.where(letter, kinds[np.searchsorted(starts, points, "right") - 1], _NO_LETTER).astype(np.uint8)


def _features(data: np.ndarray, starts: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a block, the triple at each byte (white space: the last one), and each word's script."""
    words = Words(data, starts)
    low = np.full(len(data) + 2, 32, np.uint64)
    low[1:-1] = np.where(IS_SPACE[data], 32, LOWER[data])
    inner = starts[(starts > 0) & (starts < len(data))]
    before = low[:-2].copy()
    before[inner] = 32
    after = low[2:].copy()
    after[inner - 1] = 32
    grams = (mix((before << np.uint64(16)) | (low[1:-1] << np.uint64(8)) | after) % np.uint64(_GRAMS)).astype(np.int32)
    grams[IS_SPACE[data]] = _GRAMS

    b = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
    head = b[:-3]
    point = head.copy()
    for low_byte, mask, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        at = np.flatnonzero(head >= low_byte)
        value = head[at] & mask
        for i in range(1, more + 1):
            value = (value << 6) | (b[at + i] & 0x3F)
        point[at] = value
    script = _script_of()[point]
    script[(data >= 0x80) & (data < 0xC0)] = _NO_LETTER
    # The least common script of a word decides: marks and Latin letters occur in texts of any script.
    rank = np.where(script == _NO_LETTER, 0, script + 1)
    found = np.maximum.reduceat(rank, words.start).astype(np.int64) if len(words.start) else np.zeros(0, np.int64)
    return words, grams, np.where(found == 0, _NO_LETTER, found - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    size = _GRAMS + 1 + _NO_LETTER + 1
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for row, data, starts in blocks(batch["text"]):
            words, grams, script = _features(data, starts)
            here = langs[row : row + len(starts) - 1]
            for lang in set(here):
                mine = np.array([x == lang for x in here])
                by_lang = total.setdefault(lang, np.zeros(size, np.int64))
                by_lang += np.bincount(grams[np.repeat(mine, np.diff(starts))], minlength=size)
                by_lang += np.bincount(script[mine[words.row]] + _GRAMS + 1, minlength=size)
    for lang, counts in total.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "slot", "n"]
        )


class LanguageModel:
    """Letter-triple scores and scripts of each language."""

    def __init__(self, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang"):
        """Learn from all rows with a text and a language; what is kept is bounded by the languages."""
        rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
        counted = rows.mapInArrow(_count, "lang string, slot bigint, n bigint")
        table = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
        self.langs = sorted(table["lang"].unique())
        counts = np.zeros((_GRAMS + 2 + _NO_LETTER, len(self.langs)))
        counts[table["slot"], [self.langs.index(x) for x in table["lang"]]] = table["n"]
        grams = counts[:_GRAMS] + 0.5
        self.score = np.zeros((_GRAMS + 1, len(self.langs)), np.float32)
        self.score[:_GRAMS] = np.log(grams / grams.sum(axis=0)) if self.langs else 0
        scripts = counts[_GRAMS + 1 :]
        uses = scripts >= 0.01 * scripts[:-1].sum(axis=0)
        uses[~uses.any(axis=1)] = True
        uses[_NO_LETTER] = True
        self.script = np.where(uses, 0, _RULED_OUT).astype(np.float32)

    def word_scores(self, data: np.ndarray, starts: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
        words, grams, script = _features(data, starts)
        if not len(words.start):
            return words, np.zeros((0, len(self.langs))), script
        score = np.add.reduceat(self.score[grams], words.start, axis=0) + self.script[script]
        score[script == _NO_LETTER] = 0
        return words, score.astype(np.float64), script


def _single(score: np.ndarray, words: Words, best: np.ndarray, switch: float) -> np.ndarray:
    """Texts that surely stay in their best language: nowhere does another gain as much as one change costs."""
    stays = np.ones(len(words.bounds) - 1, bool)
    own = score[np.arange(len(score)), best[words.row]]
    for k in range(score.shape[1]):
        gain = score[:, k] - own
        total = np.cumsum(gain)
        # Each text far below the one before, so that the least so far is always its own.
        drop = words.row * (np.abs(gain).sum() + 1.0)
        least = np.minimum.accumulate(total - gain - drop) + drop
        stays[words.row[total - least > switch]] = False
    return stays


def _viterbi(score: np.ndarray, switch: float) -> np.ndarray:
    """The best language of each word, given what changes cost."""
    langs = range(score.shape[1])
    total, back = [0.0] * len(langs), []
    for word in score.tolist():
        top = max(langs, key=total.__getitem__)
        change = total[top] - switch
        back.append([k if total[k] >= change else top for k in langs])
        total = [max(total[k], change) + word[k] for k in langs]
    k, path = max(langs, key=total.__getitem__), []
    for step in reversed(back):
        path.append(k)
        k = step[k]
    return np.array(path[::-1])


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", switch: float = SWITCH
) -> DataFrame:
    """The main language of every text and the spans of each language in it.

    Returns one row per input row: ``doc_id, lang_pred, score`` (the share of the
    words with letters that are in that language) and ``spans``, an array of
    ``lang, start, end`` in words.  Texts that are null, empty or without a
    letter get ``und``, score 0 and no spans, and so does every text when the
    model knows no language.  Of equally frequent languages the first by name wins.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = model.langs
        size = max(1 << 16, BLOCK_BYTES * 4 // max(4, len(langs)))
        for batch in batches:
            main, share, spans = [], [], []
            for _, data, starts in blocks(batch["text"], size):
                words, score, script = model.word_scores(data, starts)
                lettered = script != _NO_LETTER
                rows = len(starts) - 1
                n_letter = np.bincount(words.row[lettered], minlength=rows)
                if langs:
                    total = np.stack([np.bincount(words.row, score[:, k], rows) for k in range(len(langs))], axis=1)
                    best = total.argmax(axis=1)
                    stays = _single(score, words, best, switch).tolist()
                for r, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    if not n_letter[r] or not langs:
                        main.append(UNKNOWN), share.append(0.0), spans.append([])
                    elif stays[r]:
                        name = langs[best[r]]
                        main.append(name), share.append(1.0), spans.append([{"lang": name, "start": 0, "end": b - a}])
                    else:
                        path = _viterbi(score[a:b], switch)
                        count = np.bincount(path[lettered[a:b]], minlength=len(langs))
                        main.append(langs[count.argmax()]), share.append(float(count.max() / count.sum()))
                        cut = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), b - a]
                        spans.append([{"lang": langs[path[x]], "start": x, "end": y} for x, y in zip(cut, cut[1:])])
            kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(main, pa.string()), pa.array(share, pa.float64()), pa.array(spans, kind)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(
        label, "doc_id bigint, lang_pred string, score double, spans array<struct<lang:string,start:bigint,end:bigint>>"
    )
