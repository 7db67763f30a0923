"""Log-bilinear language model trained with noise-contrastive estimation.

The model predicts units: frequent words have one each, all others share one by
their last two bytes. A unit's score is its bias plus the product of its vector
with the sum of the two vectors that the units before it have as context. A word
that shares a unit takes its part of it by its count in the training texts.
So every word has a probability, and the probabilities add up to one.

Training takes rounds. In each, tasks go on from the same parameters, learn to tell the units
of their texts from noise drawn by frequency, and their results are averaged. How many tasks
train follows from the number of tokens, not from how the table is split, and a small corpus
is gone through several times. The sums that normalise scores
are needed for pairs of contexts only, and one matrix product gives them all.

Word counts are kept as arrays, dealt by hash into buckets. Counts of frequent
words go to every task; the others meet the texts' words bucket by bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import hashes, map_batches, sum_over_tasks, utf8, words

#: Unit 0 is the end of a text and, as context, its beginning; then come frequent words, then shared units.
OWN_UNITS, SHARED_UNITS = 511, 512
UNITS = 1 + OWN_UNITS + SHARED_UNITS
WIDTH = 16
BATCH, NOISE, RATE = 2048, 64, 0.1
#: A large corpus is dealt to this many rounds; a smaller one is repeated until so many tokens are seen.
ROUNDS, LEAST_SEEN = 4, 2_000_000
#: Tokens that a task learns from in one round.
TASK_TOKENS = 1_500_000
#: A word is frequent if it makes up at least this part of all tokens, so no more words than its inverse are.
FREQUENT = 1 / 500_000
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 400_000
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def endings(text: bytes) -> np.ndarray:
    """Shared unit of each word of a lower-cased text, by its last two bytes."""
    b = np.frombuffer(text, np.uint8)
    space = SPACE[b]
    last = np.flatnonzero(~space & np.r_[space[1:], True]) if len(b) else np.empty(0, int)
    before = np.where((last > 0) & ~space[last - 1], b[last - 1], 0).astype(np.int64) if len(last) else last
    return 1 + OWN_UNITS + (b[last] * np.int64(61) + before * 7) % SHARED_UNITS


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of hashes and the places of their members, in order."""
    if not len(keys):
        return
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
    for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield int(bucket[order[a]]), order[a:b]


def count_words(texts: DataFrame, buckets: int) -> DataFrame:
    """Counts of all words: per ``bucket`` sorted hashes, counts and shared units as arrays of numbers."""

    def rows(counts: Counter) -> pa.RecordBatch:
        w = list(counts)
        h, n, unit = hashes(w), np.fromiter(counts.values(), np.int64, len(w)), endings(b" ".join(w))
        parts = [(k, h[i].tobytes(), n[i].tobytes(), unit[i].tobytes()) for k, i in _dealt(h, buckets)]
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*parts, strict=True), [pa.int32()] + [pa.binary()] * 3, strict=True)], ["bucket", "hashes", "counts", "units"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(words(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    def merge(t: pa.Table) -> pa.Table:
        h, n, unit = (np.frombuffer(b"".join(t.column(c).to_pylist()), k) for c, k in (("hashes", np.uint64), ("counts", np.int64), ("units", np.int64)))
        order = np.argsort(h, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(h[order]) != 0])
        out = (h[order][starts], np.add.reduceat(n[order], starts), unit[order][starts])
        return pa.table({"bucket": t.column("bucket")[:1], **{c: pa.array([x.tobytes()], pa.binary()) for c, x in zip(("hashes", "counts", "units"), out, strict=True)}})

    schema = "bucket int, hashes binary, counts binary, units binary"
    return texts.mapInArrow(count, schema).groupBy("bucket").applyInArrow(merge, schema)


@dataclass
class Vocabulary:
    """What every task knows of the training texts' words."""

    tokens: int
    types: int
    ends: int
    frequent: np.ndarray  # sorted hashes
    counts: np.ndarray
    own: np.ndarray  # sorted hashes of the words with a unit of their own
    unit_tokens: np.ndarray
    unit_types: np.ndarray

    def units(self, text: bytes, h: np.ndarray) -> np.ndarray:
        """Units of a lower-cased text's words, with hashes ``h``, and its end."""
        place = np.searchsorted(self.own, h)
        found = np.r_[self.own, np.uint64(0)][place] == h if len(self.own) else np.zeros(len(h), bool)
        return np.r_[np.where(found, 1 + place, endings(text)), 0]


def read_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """Sum up counted words and collect the frequent ones; ``ends`` is the number of texts."""

    def totals(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = [np.frombuffer(x, np.int64) for x in batch.column("counts").to_pylist()]
        return pa.record_batch([pa.array([int(x.sum()) for x in n]), pa.array([len(x) for x in n])], ["n", "types"])

    all_n = map_batches(counts.select("counts"), totals, "n long, types long").agg(F.sum("n"), F.sum("types")).first()
    tokens, types = (all_n[0] or 0) + ends, (all_n[1] or 0) + (ends > 0)

    def often(batch: pa.RecordBatch) -> pa.RecordBatch:
        h, n = (np.frombuffer(b"".join(batch.column(c).to_pylist()), k) for c, k in (("hashes", np.int64), ("counts", np.int64)))
        keep = n >= max(2, tokens * FREQUENT)
        return pa.record_batch([pa.array(h[keep]), pa.array(n[keep])], ["hash", "n"])

    table = map_batches(counts.select("hashes", "counts"), often, "hash long, n long").toArrow()
    h, n = np.asarray(table.column("hash")).astype(np.int64).view(np.uint64), np.asarray(table.column("n")).astype(np.int64)
    order = np.argsort(h)
    h, n = h[order], n[order]
    own = np.sort(h[np.lexsort((h, -n))[:OWN_UNITS]])

    def by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_of, types_of = np.zeros(UNITS), np.zeros(UNITS)
        for batch in batches:
            h, n, unit = (np.frombuffer(b"".join(batch.column(c).to_pylist()), k) for c, k in (("hashes", np.uint64), ("counts", np.int64), ("units", np.int64)))
            place = np.searchsorted(own, h)
            unit = np.where(np.r_[own, np.uint64(0)][place] == h, 1 + place, unit) if len(own) else unit
            n_of += np.bincount(unit, n, UNITS)
            types_of += np.bincount(unit, minlength=UNITS)
        yield pa.record_batch([pa.array(np.arange(UNITS)), pa.array(n_of), pa.array(types_of)], ["unit", "n", "types"])

    units = counts.mapInArrow(by_unit, "unit long, n double, types double").groupBy("unit").agg(F.sum("n"), F.sum("types")).collect()
    unit_tokens, unit_types = np.zeros(UNITS), np.zeros(UNITS)
    for u, a, b in units:
        unit_tokens[u], unit_types[u] = a, b
    unit_tokens[0], unit_types[0] = ends, 1
    return Vocabulary(tokens, types, ends, h, n, own, unit_tokens, unit_types)


class LogBilinear:
    """Vectors of units as predicted, as last and as last but one, with a bias for each unit."""

    def __init__(self, parameters: np.ndarray, squares: np.ndarray | None = None) -> None:
        self.parameters = parameters  # one row for each unit: the three vectors and the bias
        self.squares = np.full_like(parameters, 1e-3) if squares is None else squares  # of all steps so far, which shorten the next ones

    @classmethod
    def start(cls, shares: np.ndarray) -> LogBilinear:
        """A model that predicts units by their shares alone."""
        p = np.random.default_rng(11).normal(0, 0.1, (UNITS, 3 * WIDTH + 1))
        p[:, -1] = np.log(shares)
        return cls(p)

    def train(self, sequences: Iterator[np.ndarray], shares: np.ndarray, seed: int = 5) -> int:
        """One pass of noise-contrastive estimation over ends of unit sequences; returns the number of units seen."""
        rng = np.random.default_rng(seed)
        seen, w = 0, WIDTH
        offset = np.log(NOISE * shares)
        for units in sequences:
            last = np.r_[0, units[:-1]]
            before = np.where(last == 0, 0, np.r_[0, last[:-1]])
            order = rng.permutation(len(units))
            for i in range(0, len(units), BATCH):
                pick = order[i : i + BATCH]
                u, a, b = units[pick], last[pick], before[pick]
                noise = rng.choice(UNITS, NOISE, p=shares)
                p = self.parameters
                context = p[a, w : 2 * w] + p[b, 2 * w : 3 * w]
                real = np.einsum("ij,ij->i", context, p[u, :w]) + p[u, -1] - offset[u]
                false = context @ p[noise, :w].T + p[noise, -1] - offset[noise]
                real = 1 / (1 + np.exp(-real)) - 1
                false = 1 / (1 + np.exp(-false))
                back = real[:, None] * p[u, :w] + false @ p[noise, :w]
                grad = np.zeros_like(p)
                for rows, part, columns in ((u, np.c_[real[:, None] * context, real], np.r_[0:w, 3 * w]), (a, back, np.r_[w : 2 * w]), (b, back, np.r_[2 * w : 3 * w])):
                    order_of = np.argsort(rows, kind="stable")
                    starts = np.flatnonzero(np.r_[True, np.diff(rows[order_of]) != 0])
                    grad[rows[order_of[starts]][:, None], columns] += np.add.reduceat(part[order_of], starts)
                np.add.at(grad, (noise[:, None], np.r_[0:w, 3 * w]), np.c_[false.T @ context, false.sum(axis=0)])
                grad /= len(pick)
                self.squares = self.squares + grad * grad
                self.parameters = p - RATE * grad / np.sqrt(self.squares)
            seen += len(units)
        return seen

    def normalisers(self) -> np.ndarray:
        """Logarithm of the sum of all units' scores for each last and last but one unit."""
        p, w = self.parameters, WIDTH
        return np.log(np.exp(p[:, w : 2 * w] @ p[:, :w].T + p[:, -1]) @ np.exp(p[:, 2 * w : 3 * w] @ p[:, :w].T).T).astype(np.float32)

    def log_probabilities(self, units: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each unit of one text."""
        p, w = self.parameters, WIDTH
        last = np.r_[0, units[:-1]]
        before = np.r_[0, last[:-1]]
        return np.einsum("ij,ij->i", p[last, w : 2 * w] + p[before, 2 * w : 3 * w], p[units, :w]) + p[units, -1] - normalisers[last, before]


def train_model(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Train on all texts in rounds and average the tasks' models by the units they saw."""
    shares = (vocabulary.unit_tokens + 1) / (vocabulary.unit_tokens + 1).sum()
    model = LogBilinear.start(shares)
    if not vocabulary.tokens:
        return model
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)
    portions = ROUNDS if vocabulary.tokens >= LEAST_SEEN else 1
    rounds = portions if portions > 1 else -(-LEAST_SEEN // vocabulary.tokens)
    tasks = max(1, round(vocabulary.tokens / portions / TASK_TOKENS))
    for k in range(rounds):
        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(portions)) == k % portions).coalesce(tasks)
        model = _train_round(part, known, model, shares, seed=k)
    return model


def _train_round(texts: DataFrame, known: Broadcast, start: LogBilinear, shares: np.ndarray, seed: int) -> LogBilinear:
    def train(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model = LogBilinear(start.parameters, start.squares)

        def sequences() -> Iterator[np.ndarray]:
            for batch in batches:
                low = [t.lower() for t in batch.column("text").to_pylist()]
                if low:
                    yield np.concatenate([known.value.units(t, hashes(t.split())) for t in low])

        seen = model.train(sequences(), shares, seed)
        return np.r_[seen, seen * model.parameters.ravel(), seen * model.squares.ravel()]

    total = sum_over_tasks(texts, train)
    if not total[0]:
        return start
    return LogBilinear(*(total[1:] / total[0]).reshape(2, UNITS, -1))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``training`` holds.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty and consists of its end
    alone. Rows that repeat an id are added up, and rows without one are left out. Returns ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (by smoothed word counts alone) and
    ``score`` (by the model).
    """
    docs = docs.filter("doc_id is not null")
    texts = utf8(docs.filter(training))
    buckets = 4 * max(1, texts.rdd.getNumPartitions())
    counts = count_words(texts, buckets).checkpoint()
    vocabulary = read_vocabulary(counts, docs.filter(training).count())
    model = train_model(texts, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model, model.normalisers()))
    log_n = np.log10(vocabulary.tokens + 0.5 * (vocabulary.types + 1))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        v, m, z = shared.value
        within = np.log10(v.unit_tokens + 0.5 * (v.unit_types + 1))
        ids, sums, rare = batch.column("doc_id").to_pylist(), [], []
        for text in batch.column("text").to_pylist():
            low = text.lower()
            h = hashes(low.split())
            units = v.units(low, h)
            place = np.minimum(np.searchsorted(v.frequent, h), max(0, len(v.frequent) - 1))
            found = v.frequent[place] == h if len(v.frequent) else np.zeros(len(h), bool)
            rare.append(h[~found])
            base = np.log10(v.counts[place[found]] + 0.5).sum() + np.log10(v.ends + 0.5)
            own = units <= OWN_UNITS  # these have their unit for themselves
            model_score = m.log_probabilities(units, z).sum() / np.log(10)
            in_unit = np.log10(v.counts[place[found & ~own[:-1]]] + 0.5).sum() - within[units[~own]].sum()
            sums.append((len(units), int(found.sum()) + (v.ends > 0), base - len(units) * log_n, model_score + in_unit))
        h, doc = np.concatenate(rare), np.repeat(np.array(ids, np.int64), [len(x) for x in rare])
        dealt = [(k, doc[i].tobytes(), h[i].tobytes()) for k, i in _dealt(h, buckets)]
        n, k = len(ids), len(dealt)
        columns = [pa.array([None] * n + [x[0] for x in dealt], pa.int32()), pa.array(ids + [None] * k, pa.int64())]
        columns += [pa.array([x[i] for x in sums] + [None] * k, t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
        columns += [pa.array([None] * n + [x[i] for x in dealt], pa.binary()) for i in (1, 2)]
        return pa.record_batch(columns, ["bucket", "doc_id", "n_tokens", "n_known", "base_score", "score", "docs", "hashes"])

    sums = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = map_batches(utf8(docs, "doc_id"), score, f"bucket int, {sums}, docs binary, hashes binary").checkpoint()

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        doc, h = (np.frombuffer(b"".join(left.column(c).to_pylist()), k) for c, k in (("docs", np.int64), ("hashes", np.uint64)))
        known, n = (np.frombuffer(b"".join(right.column(c).to_pylist()), k) for c, k in (("hashes", np.uint64), ("counts", np.int64)))
        place = np.searchsorted(known, h)
        c = np.where(np.r_[known, np.uint64(0)][place] == h, np.r_[n, 0][place], 0)
        ids, at = np.unique(doc, return_inverse=True)
        part = np.bincount(at, np.log10(c + 0.5), len(ids)).astype(np.float64)
        return pa.table({"doc_id": ids, "n_tokens": np.zeros(len(ids), np.int64), "n_known": np.bincount(at, c > 0, len(ids)).astype(np.int64), "base_score": part, "score": part})

    rare = scored.filter("bucket is not null").select("bucket", "docs", "hashes").groupBy("bucket")
    looked_up = rare.cogroup(counts.groupBy("bucket")).applyInArrow(look_up, sums)
    found = scored.filter("bucket is null").select("doc_id", "n_tokens", "n_known", "base_score", "score").unionByName(looked_up)
    totals = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return found.groupBy("doc_id").agg(*totals).withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long"))
