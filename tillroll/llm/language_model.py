"""Score texts with a log-bilinear language model.

Each word before the next one has a vector; scaled by place and added up, they
predict a vector, and a candidate scores by its dot product with it.  To
normalise over a large vocabulary, a word's class comes first, then the word
within its class.  Classes come from word endings, so they are known for words
never seen.  All words above a share of the corpus have vectors of their own;
the rare words of a class share one, and are told apart by their counts.

Vocabulary and training grow with the corpus.  Every word of every text is
learnt as the next word.  Training runs in rounds, each over its own share of the texts: tasks go on from the same model with
noise-contrastive estimation, and Spark averages what they learnt.  Counts of
rare words never leave Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import exchange
from tillroll.llm.arrays import Words, blocks, mix, run_starts
from tillroll.session import checkpoint_root

CLASSES = 96
END = 0
#: Words before the next one that predict it.
CONTEXT = 4
SIZE = 23
#: Training rounds; every text takes part in one of them.
ROUNDS = 4
#: Tokens that one task learns from in a round, at least: fewer would learn too little to average.
LEAST_TOKENS = 1_000_000
#: Numbers of the model in one row while it is averaged.
SLICE = 4096
_END_NAME = np.uint64(0x1F83D9ABFB41BD6B)
_COUNT = np.dtype([("n", "<i8"), ("class", "u1")])


def most_words(tokens: int) -> int:
    """Most words that can have vectors of their own: those that make up at least one in so many tokens."""
    return int(64 * tokens ** (1 / 3)) + 1


@dataclass(frozen=True)
class Vocabulary:
    """Units that have vectors, sorted by class; the first of each class stands for its rare words."""

    names: np.ndarray  # of frequent words, sorted
    units: np.ndarray  # the unit of each name
    starts: np.ndarray  # the first unit of each class; one more entry ends the last
    share: np.ndarray  # of the training tokens, for each unit

    @classmethod
    def of(cls, names: np.ndarray, counts: np.ndarray, kinds: np.ndarray, class_tokens: np.ndarray) -> Vocabulary:
        order = np.lexsort((names, kinds))
        names, counts, kinds = names[order], counts[order], kinds[order]
        starts = np.append(0, np.cumsum(1 + np.bincount(kinds, minlength=CLASSES)))
        units = np.arange(len(names)) + kinds + 1
        share = np.zeros(starts[-1])
        share[units] = counts
        share[starts[:-1]] = class_tokens - np.bincount(kinds, counts, CLASSES)
        by_name = np.argsort(names)
        return cls(names[by_name], units[by_name], starts, (share + 1) / (share + 1).sum())

    def find(self, names: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        found = self.starts[kinds]
        if len(self.names):
            at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
            found = np.where(self.names[at] == names, self.units[at], found)
        return found


def _log_softmax_at(score: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of one column for each row; scores are held within what ``exp`` can take."""
    np.clip(score, -40, 40, out=score)
    picked = score[np.arange(len(score)), at]
    return picked - np.log(np.exp(score, out=score) @ np.ones(score.shape[1], np.float32))


@dataclass
class LogBilinear:
    """Vectors and biases of the model, with the squared slopes that set each row's learning rate."""

    words: Vocabulary
    values: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if self.values:
            return
        rng = np.random.default_rng(7)
        share, starts = self.words.share, self.words.starts
        in_class = np.add.reduceat(share, starts[:-1])
        kinds = np.repeat(np.arange(CLASSES), np.diff(starts))
        # The last column of what is predicted is a bias; contexts hold a one there.
        make = lambda rows: rng.normal(0, 0.1, (rows, SIZE + 1)).astype(np.float32)
        v = {"before": make(len(share)), "class": make(CLASSES), "word": make(len(share))}
        v["class"][:, -1], v["word"][:, -1] = np.log(in_class), np.log(share / in_class[kinds])
        v["place"] = np.tile(1 / np.arange(1, CONTEXT + 1, dtype=np.float32)[:, None], SIZE + 1)
        self.values = v | {f"{k}_slopes": np.full(len(x), 1e-4, np.float32) for k, x in v.items()}

    def _context(self, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.values["before"][before]
        context = np.einsum("nkd,kd->nd", vectors, self.values["place"])
        context[:, -1] = 1
        return vectors, context

    def log10(self, before: np.ndarray, units: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each unit after the units before it."""
        out = np.empty(len(units))
        starts = self.words.starts
        for at in range(0, len(units), 1 << 15):
            part = slice(at, at + (1 << 15))
            _, context = self._context(before[part])
            unit, kind = units[part], kinds[part]
            log = _log_softmax_at(context @ self.values["class"].T, kind)
            order = np.argsort(kind, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(kind, minlength=CLASSES)))
            for k in np.flatnonzero((np.diff(ends) > 0) & (np.diff(starts) > 1)):
                rows = order[ends[k] : ends[k + 1]]
                score = context[rows] @ self.values["word"][starts[k] : starts[k + 1]].T
                log[rows] += _log_softmax_at(score, unit[rows] - starts[k])
            out[part] = log
        return out / np.log(10)

    def _learn(self, name: str, rows: np.ndarray, slopes: np.ndarray, rate: float = 0.1) -> None:
        """Move rows along the sum of their slopes, less the more they have moved (Adagrad)."""
        order = np.argsort(rows, kind="stable")
        first = run_starts(rows[order])
        at, total = rows[order[first]], np.add.reduceat(slopes[order], first)
        seen = self.values[f"{name}_slopes"]
        seen[at] += np.einsum("nd,nd->n", total, total) / total.shape[1]
        self.values[name][at] += rate * total / np.sqrt(seen[at])[:, None]

    def train(
        self,
        before: np.ndarray,
        units: np.ndarray,
        kinds: np.ndarray,
        rng: np.random.Generator,
        batch: int = 2048,
        noise: int = 32,
        noise_words: int = 8,
    ) -> None:
        """One pass of noise-contrastive estimation.

        The right class is told from classes drawn by their share, and the right
        word from words of its class drawn likewise.  What is drawn serves all
        tokens of a batch, or all of a class in it.
        """
        starts, share = self.words.starts, self.words.share
        upto = np.append(0, np.cumsum(share))
        in_class = np.diff(upto[starts])
        class_offset = np.log(noise * in_class).astype(np.float32)
        word_offset = np.log(noise_words * share / np.repeat(in_class, np.diff(starts))).astype(np.float32)
        # Classes of one unit have nothing to tell apart.
        several = (np.diff(starts) > 1).astype(np.float32)
        sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        for i in range(0, len(units), batch):
            drawn = slice(i, i + batch)
            order = np.argsort(kinds[drawn].astype(np.uint8), kind="stable")
            b, u, k = before[drawn][order], units[drawn][order], kinds[drawn][order]
            vectors, context = self._context(b)
            classes, words = self.values["class"], self.values["word"]

            false = rng.choice(CLASSES, noise, p=in_class / in_class.sum())
            right = 1 - sigmoid((context * classes[k]).sum(1) - class_offset[k])
            wrong = -sigmoid(context @ classes[false].T - class_offset[false])
            to_context = right[:, None] * classes[k] + wrong @ classes[false]
            class_slopes = np.concatenate([right[:, None] * context, wrong.T @ context])

            right = several[k] * (1 - sigmoid((context * words[u]).sum(1) - word_offset[u]))
            to_context += right[:, None] * words[u]
            first = run_starts(k)
            kind = k[first]
            point = upto[starts[kind]][:, None] + rng.random((len(kind), noise_words)) * in_class[kind][:, None]
            other = np.searchsorted(upto, point, "right") - 1
            other = np.clip(other, starts[kind][:, None], starts[kind + 1][:, None] - 1)
            other_vectors, other_slopes = words[other], np.zeros((*other.shape, SIZE + 1), np.float32)
            for j in np.flatnonzero(several[kind]):
                same = slice(first[j], first[j + 1] if j + 1 < len(first) else None)
                wrong = -sigmoid(context[same] @ other_vectors[j].T - word_offset[other[j]])
                to_context[same] += wrong @ other_vectors[j]
                other_slopes[j] = wrong.T @ context[same]
            to_context[:, -1] = 0
            word_slopes = np.concatenate([right[:, None] * context, other_slopes.reshape(-1, SIZE + 1)])

            place_slopes = np.einsum("nkd,nd->kd", vectors, to_context)
            before_slopes = to_context[:, None] * self.values["place"]
            self._learn("class", np.concatenate([k, false]), class_slopes)
            self._learn("word", np.concatenate([u, other.ravel()]), word_slopes)
            self._learn("before", b.ravel(), before_slopes.reshape(-1, SIZE + 1))
            self._learn("place", np.arange(CONTEXT), place_slopes, 0.01)

    def packed(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.values.values()])

    def unpacked(self, flat: np.ndarray) -> LogBilinear:
        """The same model with other numbers."""
        ends = np.cumsum([x.size for x in self.values.values()])[:-1]
        parts = np.split(flat.astype(np.float32), ends)
        return LogBilinear(self.words, {k: p.reshape(x.shape) for (k, x), p in zip(self.values.items(), parts)})


class _Tokens:
    """The words of a block, lower-cased, with one end after each text."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        words = Words(data, starts, lower=True)
        rows = len(starts) - 1
        at = np.arange(len(words.name)) + words.row
        self.first = words.bounds[:-1] + np.arange(rows)
        self.row = np.repeat(np.arange(rows), np.diff(words.bounds) + 1)
        self.name = np.full(len(at) + rows, _END_NAME)
        self.name[at] = words.name
        last, before = words.data[words.end - 1], words.data[np.maximum(words.end - 2, words.start)]
        ending = mix(last.astype(np.uint64) * np.uint64(256) + before)
        self.kind = np.full(len(self.name), END, np.int64)
        self.kind[at] = 1 + (ending % np.uint64(CLASSES - 1)).astype(np.int64)

    def before(self, units: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The units before each token of ``at``, the nearest first; texts begin after ends."""
        token = np.arange(len(units))[at]
        place = token - self.first[self.row[at]]
        return np.stack([np.where(place > k, units[token - k - 1], END) for k in range(CONTEXT)], axis=1)


def train(texts: DataFrame, words: Vocabulary, tokens: int) -> LogBilinear:
    """Fit the model to the column ``text`` of parted documents, which holds about ``tokens`` tokens."""
    model = LogBilinear(words)
    size = len(model.packed())
    # What tasks send is at most a fixed share of what they read.
    tasks = max(1, tokens // ROUNDS // max(LEAST_TOKENS, 4 * size))
    for turn in range(ROUNDS if tokens else 0):

        def learn(batches: Iterator[pa.RecordBatch], start: LogBilinear = model, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, rng, seen = start.unpacked(start.packed()), np.random.default_rng(turn), 0
            for batch in batches:
                for _, data, starts in blocks(batch["text"]):
                    t = _Tokens(data, starts)
                    units = words.find(t.name, t.kind)
                    at = rng.permutation(len(units))
                    own.train(t.before(units, at), units[at], t.kind[at], rng)
                    seen += len(units)
            if seen:
                flat = own.packed().astype(np.float64) * seen
                cuts = [flat[i : i + SLICE].tobytes() for i in range(0, size, SLICE)]
                yield pa.RecordBatch.from_pydict({"slice": range(len(cuts)), "seen": [seen] * len(cuts), "sums": cuts})

        def average(key: tuple, rows: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_buffer()) for x in rows["sums"]) / sum(rows["seen"].to_pylist())
            return pa.table({"slice": [key[0].as_py()], "mean": [total.tobytes()]})

        share = texts.where(F.col("part") % ROUNDS == turn).select("text").coalesce(tasks)
        learnt = share.mapInArrow(learn, "slice bigint, seen bigint, sums binary")
        means = learnt.groupBy("slice").applyInArrow(average, "slice bigint, mean binary").orderBy("slice").collect()
        if means:
            model = model.unpacked(np.concatenate([np.frombuffer(r["mean"]) for r in means]))
    return model


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``learn`` holds.

    Words are what stands between white space, A-Z lower-cased; each text has one
    end after its words.  Returns one row per input row: ``doc_id, learnt,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens, base_score``
    (add-one unigram model) and ``score`` (the log-bilinear model).  A null text
    counts as empty and scores its end only; where ``learn`` is null the row is
    not learnt from; without training rows every word is unknown.
    """
    spark = docs.sparkSession
    n = exchange.ranges(spark)
    texts = exchange.parted(docs, id_col, text_col, learnt=F.coalesce(learn, F.lit(False)))

    def counts(key: tuple, rows: pa.Table) -> pa.Table:
        learnt = np.asarray(rows["learnt"].to_numpy(), bool)
        name, facts = [], []
        for row, data, starts in blocks(rows["text"]):
            t = _Tokens(data, starts)
            order = np.argsort(t.name)
            first = run_starts(t.name[order])
            fact = np.zeros(len(first), _COUNT)
            fact["n"] = np.add.reduceat(learnt[row + t.row[order]].astype(np.int64), first)
            fact["class"] = t.kind[order[first]]
            name.append(t.name[order[first]])
            facts.append(fact)
        name, facts = np.concatenate(name), np.concatenate(facts)
        order = np.argsort(name, kind="stable")
        name, facts = name[order], facts[order]
        first = run_starts(name)
        total = np.add.reduceat(facts["n"], first)
        facts = facts[first]
        facts["n"] = total
        return exchange.ask(key[0].as_py(), n, name[first], facts)

    def totals(_: tuple, rows: pa.Table) -> pa.Table:
        """Each word's count back to its parts; to part -1 the range's tokens and types by class, to -2 its frequent words."""
        name, facts, parts = exchange.gathered(rows, _COUNT)
        first = run_starts(name)
        size = np.diff(np.append(first, len(name)))
        total, kind = np.add.reduceat(facts["n"], first), facts["class"][first]
        seen = total > 0
        tokens = np.bincount(kind, total, CLASSES)
        types = np.bincount(kind[seen], minlength=CLASSES).astype(np.float64)
        known = np.repeat(seen, size)
        back = exchange.answer(parts[known], name[known], np.repeat(total, size)[known])
        # A range has no more tokens than the corpus, so no frequent word is missed.
        often = seen & (total * most_words(int(total.sum())) >= total.sum())
        top = np.zeros(int(often.sum()), _COUNT)
        top["n"], top["class"] = total[often], kind[often]
        own = {
            "part": [-1, -2],
            "keys": [b"", name[first][often].tobytes()],
            "facts": [np.concatenate([tokens, types]).tobytes(), top.tobytes()],
        }
        return pa.concat_tables([back, pa.table(own, back.schema)])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * CLASSES)
        for batch in batches:
            for x in batch["facts"]:
                total += np.frombuffer(x.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * CLASSES), pa.int32()), pa.array(total)], ["slot", "n"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, facts in zip(batch["keys"], batch["facts"]):
                name, fact = np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(facts.as_buffer(), _COUNT)
                yield pa.RecordBatch.from_pydict({"name": name, "n": fact["n"].copy(), "class": fact["class"].astype(np.int64)})

    by_part = texts.groupBy("part")
    # Written out, as both the model and the scores need the counts.
    path = f"{checkpoint_root(spark).rstrip('/')}/word-counts-{uuid.uuid4().hex}"
    by_part.applyInArrow(counts, exchange.ASK).groupBy("range").applyInArrow(totals, exchange.ANSWER).write.parquet(path)
    answers = spark.read.schema(exchange.ANSWER).parquet(path)
    slots = answers.where("part = -1").mapInArrow(summed, "slot int, n double").groupBy("slot").agg(F.sum("n").alias("n"))
    by_class = np.zeros(2 * CLASSES)
    for r in slots.collect():
        by_class[r["slot"]] = r["n"]
    class_tokens, class_types = by_class[:CLASSES], by_class[CLASSES:]
    all_tokens, all_types = int(class_tokens.sum()), int(class_types.sum())
    frequent = answers.where("part = -2").mapInArrow(listed, "name bigint, n bigint, class bigint")
    frequent = frequent.where(F.col("n") * most_words(all_tokens) >= all_tokens).where(F.col("class") != END).toPandas()
    kinds, often = frequent["class"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64)
    words = Vocabulary.of(frequent["name"].to_numpy(np.int64).view(np.uint64), often, kinds, class_tokens)
    model = train(texts.where("learnt"), words, all_tokens)
    # Rare words share their class's first unit by their counts; one more place is for all unseen ones.
    rare = class_tokens - np.bincount(kinds, often, CLASSES) + class_types - np.bincount(kinds, minlength=CLASSES) + 1
    log_rare, log_all = np.log10(rare), np.log10(all_tokens + all_types + 1)

    def score(_: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        keys, count, _ = exchange.gathered(known, np.dtype(np.int64))
        out = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for _, data, starts in blocks(rows["text"]):
            t = _Tokens(data, starts)
            c = np.zeros(len(t.name), np.int64)
            if len(keys):
                spot = np.minimum(np.searchsorted(keys, t.name), len(keys) - 1)
                c = np.where(keys[spot] == t.name, count[spot], 0)
            log = np.log10(c + 1.0)
            units = words.find(t.name, t.kind)
            shared = (units == words.starts[t.kind]) & (t.kind != END)
            found = model.log10(t.before(units), units, t.kind) + np.where(shared, log - log_rare[t.kind], 0)
            out["n_tokens"] += np.diff(np.append(t.first, len(t.name))).tolist()
            out["n_known"] += np.add.reduceat((c > 0).astype(np.int64), t.first).tolist()
            out["base_score"] += np.add.reduceat(log - log_all, t.first).tolist()
            out["score"] += np.add.reduceat(found, t.first).tolist()
        types = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
        table = exchange.table(out, types)
        return table.add_column(0, "doc_id", rows["doc_id"]).add_column(1, "learnt", rows["learnt"])

    scored = by_part.cogroup(answers.where("part >= 0").groupBy("part")).applyInArrow(
        score, "doc_id bigint, learnt boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select(
        "doc_id", "learnt", "n_tokens", "n_known", F.lit(all_tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
