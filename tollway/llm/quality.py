"""Text quality by positive-unlabelled learning.

Good texts are known from trusted labels; what is bad is never shown. A small
network learns from the trusted texts and a sample of unlabelled ones by the
non-negative unbiased risk: the share of good texts among all, the class prior,
tells how much of the unlabelled risk the good texts account for, and the rest,
which belongs to bad texts, is kept from falling below zero.

A text is described by a few measures of its characters and words, taken over
the whole text. Two of them tell whether words, and letters, follow each other
as they do in trusted texts, so the same words in another order score lower.
What a language without trusted texts looks like counts neither for nor against
it. No labels, ids, languages or sources enter the measures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import documents
from .tables import hashed_sample, labels, stored
from .text_arrays import WordHasher, mix, text_bytes, text_slices

# The network is fitted on at most this many trusted and as many unlabelled texts, picked by a hash of their ids.
TRAINING_TEXTS = 10_000
GOOD_SCORE = 0.7
# Counts of neighbours in trusted texts are kept in two tables with this many bits of hash.
TABLE_BITS = 18
# An item seen this often is trusted half to tell what follows it; no pair counts for more than the limit.
PRIOR_COUNT = 5.0
LIMIT = 3.0

_LETTER, _UPPER, _DIGIT, _SPACE, _STOP, _SIGN = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SIGN, dtype=np.uint8)
    kinds[97:123] = kinds[128:] = _LETTER
    kinds[65:91] = _UPPER
    kinds[48:58] = _DIGIT
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[list(b".,;:'\"()-?")] = _STOP
    return kinds


_KINDS = _byte_kinds()


class Neighbours(NamedTuple):
    """Table slots of items that follow each other in a text: the first, the second, both as a pair, and the text's number."""

    first: np.ndarray
    second: np.ndarray
    pair: np.ndarray
    text: np.ndarray
    total: int


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64) + (table << TABLE_BITS)


def neighbours(texts: pa.Array, hasher: WordHasher, other_table: bool = False) -> Iterator[Neighbours]:
    """Neighbouring words, then neighbouring pairs of bytes.

    The words of a text decide which of two tables it is counted in. It is
    measured by the other one, so no text vouches for itself or for its copies.
    """
    offsets, data = text_bytes(texts)
    words, bounds = hasher.words(texts)
    sums = np.append(np.uint64(0), np.cumsum(words, dtype=np.uint64))[bounds]
    tables = (np.diff(sums) & np.uint64(1)).astype(np.int64) ^ int(other_table)
    codes = data.astype(np.uint64)
    twos = codes[:-1] << np.uint64(8) | codes[1:]
    for kind, items, edges, apart in ((1, words, bounds, 1), (2, twos, offsets, 2)):
        text = np.repeat(np.arange(len(texts)), np.diff(edges))
        at = np.flatnonzero(np.arange(len(text)) + 2 * apart <= edges[1:][text])
        text = text[at]
        hashes = mix(items + np.uint64(kind))
        first, second, table = hashes[at], hashes[at + apart], tables[text]
        total = int(mix(np.full(1, kind, dtype=np.uint64))[0] >> np.uint64(64 - TABLE_BITS))
        yield Neighbours(_slots(first, table), _slots(second, table), _slots(mix(first + second * np.uint64(3)), table), text, total)


def association(found: Neighbours, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """How much more often than by chance the neighbours of each text follow each other in trusted texts, as a mean logarithm."""
    totals = counts[found.total + (found.first >> TABLE_BITS << TABLE_BITS)]
    # A pair seen once may be chance or share its slot with another.
    together = np.maximum(counts[found.pair] - 1, 0) * totals / (counts[found.second] + 1)
    gain = np.clip(np.log((together + PRIOR_COUNT) / (counts[found.first] + PRIOR_COUNT)), -LIMIT, LIMIT)
    return np.bincount(found.text, gain, n_texts) / np.maximum(np.bincount(found.text, minlength=n_texts), 1)


def text_measures(texts: pa.Array, hasher: WordHasher, counts: np.ndarray) -> np.ndarray:
    """One row of measures per text, given the neighbour ``counts`` of trusted texts; an empty or null text has zeros."""
    offsets, data = text_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    kinds = _KINDS[data]
    shares = [np.diff(np.append(0, np.cumsum(kinds == k))[offsets]) / sizes for k in range(6)]
    words, bounds = hasher.words(texts)
    n_words = np.diff(bounds)
    some = np.maximum(n_words, 1)
    again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
    repeats = np.diff(again[bounds]) / some
    distinct = np.array([len(np.unique(words[i:j])) for i, j in zip(bounds[:-1], bounds[1:])]) / some
    lines = np.diff(np.append(0, np.cumsum(data == 10))[offsets]) / some
    # Signs that stand alone between white space, as in a table drawn with bars.
    gap = np.concatenate([[True], kinds == _SPACE, [True]])
    alone = np.diff(np.append(0, np.cumsum((kinds == _SIGN) & gap[:-2] & gap[2:]))[offsets]) / some
    letters = np.maximum(shares[_LETTER] + shares[_UPPER], 1e-9)
    columns = [
        np.log1p(n_words) / 5,
        shares[_LETTER] + shares[_UPPER],
        np.sqrt(shares[_UPPER] / letters),
        np.sqrt(shares[_DIGIT]),
        shares[_SPACE],
        np.sqrt(shares[_STOP]),
        np.sqrt(shares[_SIGN]),
        np.sqrt(repeats),
        distinct,
        np.sqrt(lines),
        np.sqrt(alone),
        np.log1p(sizes / some) / 3,
        *[association(found, counts, len(texts)) for found in neighbours(texts, hasher, other_table=True)],
    ]
    return np.stack(columns, axis=1) * (n_words > 0)[:, None]


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """The estimated probability that each text is good."""
        x = np.clip((measures - self.mean) / self.scale, -8, 8)
        w1, b1, w2, b2 = self.weights
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ w1 + b1) @ w2 + b2, -30, 30)))


def fit_positive_unlabelled(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 12, steps: int = 800, decay: float = 1e-3, seed: int = 7
) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss, by Adam over all rows in every step."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    rng = np.random.default_rng(seed)
    n = good.shape[1]
    weights = [rng.normal(0, n**-0.5, (n, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    x = np.clip((np.concatenate([good, unlabelled]) - mean) / scale, -8, 8)
    is_good = np.arange(len(x)) < len(good)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = weights
        layer = np.tanh(x @ w1 + b1)
        score = layer @ w2 + b2
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_bad = np.logaddexp(0, score)
        bad_risk = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
        # Derivatives by score: loss as good is p - 1, loss as bad is p.
        of_bad = np.where(is_good, -prior * p / len(good), p / len(unlabelled))
        slope = np.where(is_good, prior * (p - 1) / len(good), 0) + of_bad if bad_risk >= 0 else -of_bad
        back = slope[:, None] * w2 * (1 - layer**2)
        gradients = [x.T @ back + decay * w1, back.sum(axis=0), layer.T @ slope + decay * w2, np.array([slope.sum()])]
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for part in text_slices(batch, "text"):
            for found in neighbours(part.column("text"), hasher):
                totals = found.total + (found.first >> TABLE_BITS << TABLE_BITS)
                slots, n = np.unique(np.concatenate([found.first, found.pair, totals]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], ["slot", "n"])


def neighbour_counts(texts: DataFrame) -> np.ndarray:
    """How often items and pairs of neighbours occur in ``texts`` (text), in two tables of a fixed size."""
    counts = np.zeros(2 << TABLE_BITS, dtype=np.float32)
    counted = texts.select("text").mapInArrow(_count_neighbours, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    rows = counted.where("n > 1").select(F.col("slot").cast("int"), F.col("n").cast("float")).toPandas()
    counts[rows["slot"]] = rows["n"]
    return counts


def _measure(counts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in text_slices(batch, "text"):
                values = text_measures(part.column("text"), hasher, counts.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "measures"]
                )

    return measure


def _sample(measured: DataFrame) -> np.ndarray:
    rows = hashed_sample(measured, "doc_id", TRAINING_TEXTS).select("measures").toPandas()
    return np.array(rows["measures"].tolist(), dtype=float)


def score_quality(docs: DataFrame, trusted: DataFrame, learnable: str = "true") -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1, higher is better) and predicted (1 from 0.7 on, else 0).

    ``trusted`` has doc_id and quality (1 good, 0 bad); rows with a null in
    either are left out. Only documents for which the SQL condition
    ``learnable`` on doc_id holds take part in learning. Of the labels, the good ones
    are learned from and the share of good ones is the class prior. Without any
    good label every score is 0.5. Empty and null texts are scored like any other.
    """
    known = trusted.select("doc_id", "quality").where("quality is not null").where(learnable)
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good_ids = F.broadcast(hashed_sample(known.where("quality = 1").select("doc_id").distinct(), "doc_id", TRAINING_TEXTS))
    counts = docs.sparkSession.sparkContext.broadcast(neighbour_counts(docs.select("doc_id", "text").join(good_ids, "doc_id", "left_semi")))
    measured = stored(docs.select("doc_id", "text").mapInArrow(_measure(counts), "doc_id bigint, measures array<double>"), "text-measures")
    good = _sample(measured.join(good_ids, "doc_id", "left_semi"))
    if not len(good):
        return measured.select("doc_id", F.lit(0.5).alias("score"), F.lit(0).alias("predicted"))
    model = fit_positive_unlabelled(good, _sample(measured.where(learnable)), prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("measures").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(values))], ["doc_id", "score"])

    scored = measured.mapInArrow(score, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels; ``held_out`` marks the other documents."""
    held_out = "crc32(cast(doc_id as string)) % 4 = 2"
    scored = score_quality(documents(spark, root), labels(spark, root), f"not ({held_out})")
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "score", "predicted")
