"""Language identification with one character language model per language.

Each language has an interpolated Kneser-Ney model over runs of four
characters. Spark counts the four-character runs of every training text; the
lower orders follow from the distinct runs, as Kneser-Ney smoothing asks. A
model is a few sorted arrays of packed runs with their log-probabilities,
searched by bisection. A text gets the language with the lowest cross-entropy
per character, and is rejected when that is higher than almost all training
texts of the language reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import documents
from .tables import HASH_RANGE, ROW, numbered
from .text_arrays import text_slices

ORDER = 4
# Models are learned from about this many labelled texts per language.
TRAINING_TEXTS = 5_000
UNKNOWN = "und"
# A task passes its counts of a language on once it holds this many different runs of it.
HELD_RUNS = 2_000_000
# Rejection is calibrated on one in so many training texts, picked by their content.
CALIBRATION_SHARE = 4
# Texts above the highest calibrated cross-entropy by this many nats per character are rejected.
REJECTION_MARGIN = 1.0

_GAP = 32


def _folding_table() -> np.ndarray:
    """For each 16-bit code: its lower-case letter, or a space for all that is no letter."""
    table = np.full(1 << 16, _GAP, dtype=np.uint16)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            lower = ord(char.lower()[0])
            table[code] = lower if lower < 1 << 16 else code
    return table


class RunReader:
    """Turns texts into packed runs of four folded characters."""

    def __init__(self) -> None:
        self._fold = _folding_table()

    def runs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs of all texts in order, the bounds of each text among them, and which texts hold a letter.

        A text starts after three spaces and ends with one; white space, digits and signs between words count as one space.
        """
        joined, sizes = [], []
        for text in texts.to_pylist():
            codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            astral = codes >> 16 > 0
            if astral.any():
                letters = np.array([chr(c).isalpha() for c in codes[astral]])
                codes = codes.copy()
                codes[astral] = np.where(letters, 0xE000 + codes[astral] % 0x1900, _GAP)
                folded = np.where(codes >= 0xE000, codes, self._fold[codes & 0xFFFF]).astype(np.uint16)
            else:
                folded = self._fold[codes]
            joined.append(folded)
            sizes.append(len(folded) + ORDER)
        bounds = np.zeros(len(sizes) + 1, dtype=np.int64)
        np.cumsum(sizes, out=bounds[1:])
        chars = np.full(bounds[-1], _GAP, dtype=np.uint16)
        for start, folded in zip(bounds[:-1].tolist(), joined):
            chars[start + ORDER - 1 : start + ORDER - 1 + len(folded)] = folded
        keep = chars != _GAP
        lettered = np.add.reduceat(keep, bounds[:-1], dtype=np.int64) > 0 if len(sizes) else np.zeros(0, dtype=bool)
        keep[1:] |= chars[:-1] != _GAP
        for lead in range(ORDER - 1):
            keep[bounds[:-1] + lead] = True
        chars, kept = chars[keep].astype(np.uint64), np.append(0, np.cumsum(keep))[bounds]
        packed = np.zeros(max(len(chars) - ORDER + 1, 0), dtype=np.uint64)
        for k in range(ORDER):
            packed = packed << np.uint64(16) | chars[k : k + len(packed)]
        # Runs that would reach into the next text are left out.
        inside = np.ones(len(packed), dtype=bool)
        for back in range(1, ORDER):
            at = kept[1:-1] - back
            inside[at[(at >= 0) & (at < len(inside))]] = False
        starts = np.append(0, np.cumsum(inside))[np.minimum(kept, len(packed))]
        return packed[inside], starts, lettered


@dataclass
class _Order:
    """Sorted packed runs of one length, and per language the discounted share and the weight left to shorter runs."""

    runs: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


@dataclass
class LanguageModels:
    """Kneser-Ney models of all languages over shared sorted arrays, with a rejection threshold each."""

    languages: list[str]
    orders: list[_Order]
    alphabet: int
    thresholds: np.ndarray

    def log_probabilities(self, runs: np.ndarray) -> np.ndarray:
        """Natural log-probability of the last character of each run, given the others, per language."""
        p = np.full((len(runs), len(self.languages)), 1.0 / self.alphabet)
        for length, order in enumerate(self.orders, start=1):
            key = runs & np.uint64((1 << 16 * length) - 1)
            p *= _found(order.contexts, order.left, key >> np.uint64(16), 1.0)
            p += _found(order.runs, order.share, key, 0.0)
        return np.log(p)

    def cross_entropies(self, runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean negative log-probability per character of each text, per language."""
        distinct, where = np.unique(runs, return_inverse=True)
        table = self.log_probabilities(distinct).astype(np.float32)
        sizes = np.diff(bounds)
        out = np.zeros((len(sizes), len(self.languages)))
        full = sizes > 0
        for k in range(len(self.languages)):
            if full.any():
                out[full, k] = -np.add.reduceat(table[:, k][where], bounds[:-1][full], dtype=np.float64) / sizes[full]
        return out


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    sums = np.zeros((len(distinct), values.shape[1]))
    np.add.at(sums, where, values)
    return distinct, sums


def kneser_ney(languages: list[str], runs: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from distinct runs of four characters and their counts, one column per language.

    Shorter runs count in how many distinct longer runs they end. Each order
    subtracts one discount, estimated from the runs seen once and twice, and
    hands that weight to the next shorter order; below single characters all
    characters are equally likely.
    """
    orders: list[_Order] = []
    for length in range(ORDER, 0, -1):
        if length < ORDER:
            runs, counts = _grouped(runs & np.uint64((1 << 16 * length) - 1), (counts > 0).astype(float))
        once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, totals = _grouped(runs >> np.uint64(16), counts)
        _, kinds = _grouped(runs >> np.uint64(16), (counts > 0).astype(float))
        left = np.where(totals > 0, discount * kinds / np.maximum(totals, 1), 1.0)
        per_run = totals[np.searchsorted(contexts, runs >> np.uint64(16))]
        share = np.maximum(counts - discount, 0) / np.maximum(per_run, 1)
        orders.append(_Order(runs, share.astype(np.float32), contexts, left.astype(np.float32)))
    return LanguageModels(languages, orders[::-1], 1 << 16, np.full(len(languages), np.inf))


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = RunReader()
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        runs, where = np.unique(np.concatenate([r for r, _ in parts]), return_inverse=True)
        return runs, np.bincount(where, np.concatenate([n for _, n in parts]), len(runs)).astype(np.int64)

    def emitted(lang: str) -> pa.RecordBatch:
        runs, counts = merged(held.pop(lang))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(counts)], ["lang", "run", "n"])

    for batch in batches:
        for part in text_slices(batch, "text"):
            runs, bounds, _ = reader.runs(part.column("text"))
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            owner = np.repeat(np.arange(len(langs)), np.diff(bounds))
            for lang in set(langs):
                own = runs[(langs == lang)[owner]]
                distinct, counts = np.unique(own, return_counts=True)
                parts = held.setdefault(lang, [])
                parts.append((distinct, counts))
                if len(parts) >= 8:
                    held[lang] = [merged(parts)]
                    if len(held[lang][0][0]) > HELD_RUNS:
                        yield emitted(lang)
    for lang in list(held):
        yield emitted(lang)


def fit_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModels:
    """Models of every language in ``labelled`` (columns text, lang), from about ``texts`` of its texts per language.

    Texts or languages that are null are left out. Without any labelled text the model has no language and finds none.
    The texts are picked by their hash; a language with fewer gives all of them. Every run they hold counts, however
    rare: small languages and the discounts rest on runs seen once or twice. Since the texts are bounded, so are the
    models that reach the driver and every task, whatever the size of the corpus.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    rows = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    crowded = {lang: int(HASH_RANGE * texts / n) for lang, n in rows.items() if n > texts}
    if crowded:
        share = F.create_map(*[F.lit(x) for pair in crowded.items() for x in pair])
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE)) < F.coalesce(share[F.col("lang")], F.lit(HASH_RANGE)))
    counted = known.mapInArrow(_count_runs, "lang string, run bigint, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    if not languages:
        return LanguageModels([], [], 1 << 16, np.zeros(0))
    runs, where = np.unique(table["run"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(runs), len(languages)))
    counts[where, pc.index_in(table["lang"], pa.array(languages)).to_numpy()] = table["n"].to_numpy()
    models = kneser_ney(languages, runs, counts)
    return _calibrated(models, known)


def _calibrated(models: LanguageModels, known: DataFrame) -> LanguageModels:
    """Set each language's threshold above the cross-entropy that almost all of its sampled training texts stay under."""
    shared = known.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, models = RunReader(), shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                runs, bounds, lettered = reader.runs(part.column("text"))
                column = np.minimum(np.searchsorted(models.languages, part.column("lang").to_pylist()), len(models.languages) - 1)
                own = models.cross_entropies(runs, bounds)[np.arange(part.num_rows), column]
                yield pa.RecordBatch.from_arrays([part.column("lang").filter(pa.array(lettered)), pa.array(own[lettered])], ["lang", "entropy"])

    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0).mapInArrow(measure, "lang string, entropy double")
    highest = {row[0]: row[1] for row in sample.groupBy("lang").agg(F.percentile_approx("entropy", 0.999, 10_000)).collect()}
    models.thresholds = np.array([highest.get(x, np.inf) + REJECTION_MARGIN for x in models.languages])
    return models


def _predict(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, models = RunReader(), shared.value
        names = np.array([*models.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in text_slices(batch, "text"):
                runs, bounds, lettered = reader.runs(part.column("text"))
                best = np.full(part.num_rows, len(models.languages))
                score, entropy, accepted = np.zeros(part.num_rows), np.full(part.num_rows, np.nan), np.zeros(part.num_rows, dtype=bool)
                if models.languages and lettered.any():
                    each = models.cross_entropies(runs, bounds)
                    lowest = each.argmin(axis=1)
                    least = each.min(axis=1)
                    sure = 1 / np.exp(np.clip((least[:, None] - each) * np.diff(bounds)[:, None], -700, 0)).sum(axis=1)
                    best = np.where(lettered, lowest, best)
                    score, entropy = np.where(lettered, sure, 0.0), np.where(lettered, least, np.nan)
                    accepted = lettered & (least <= models.thresholds[lowest])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(entropy), pa.array(accepted)],
                    ["id", "lang_pred", "score", "cross_entropy", "accepted"],
                )

    return predict


def identify_languages(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, lang_pred, score (0 to 1, the chosen language's share of the likelihood),
    cross_entropy (nats per character) and accepted.

    A text that is null or has no letter is ``und`` with score 0, no
    cross-entropy, and is not accepted. Equal cross-entropies go to the first
    language in code point order. Only the id and ``text`` are read.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(models)
    found = rows.mapInArrow(_predict(shared), "id bigint, lang_pred string, score double, cross_entropy double, accepted boolean")
    return found.withColumnRenamed("id", id_column)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised by models learned from its own text and lang columns.

    Without any labelled text nothing can be recognised or rejected, and all rows stay.
    """
    models = fit_languages(docs)
    if not models.languages:
        return docs
    rows = numbered(docs)
    rejected = identify_languages(rows, models, ROW).where(~F.col("accepted")).select(ROW)
    return rows.join(rejected, ROW, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; ``held_out`` marks the others."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = fit_languages(docs.where(~held_out))
    return identify_languages(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted"
    )
