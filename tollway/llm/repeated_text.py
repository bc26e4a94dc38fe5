"""Removal of passages that an earlier document has too, by longest previous factors in suffix order.

A byte goes if it lies in a passage of at least ``size`` bytes that also starts
in a document with a smaller id. In suffix order, all suffixes that begin with
the same ``size`` bytes lie side by side; ordered by document among themselves,
the first of them is the nearest previous one from a smaller document, and no
following one is. So a suffix has an earlier match of ``size`` bytes exactly if
the first of its neighbours comes from a smaller document.

Sorting every suffix of a corpus would shuffle it many times over, so suffixes are dealt out first:

1. Each string of ``size`` bytes belongs to the least hash of the shorter
   strings in it. Neighbouring strings mostly share it, so a text falls into
   runs of strings, and equal strings meet wherever they stand. A hash that only
   one document has rules its strings out; finding these takes four bytes per run.
2. Blocks of documents sort the suffixes that are left and settle what repeats
   within them. Only the first occurrence of each string goes on, so a passage
   that a third of all documents share leaves each block once.
3. The others are dealt by their hash, sorted together, and the spans found are sent back to their blocks.

Candidates are compared byte by byte; hashes only decide where they meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import documents
from .tables import ROW, numbered
from .text_arrays import mix, text_bytes

SIZE = 50
# Documents are handled in blocks of this many consecutive rows.
BLOCK_BITS = 9
PIECE_BYTES = 4 << 20
SORT_ROWS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_FIRST_ID = np.iinfo(np.int64).min
_RUN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("n", "<u4"), ("row", "<u2")])
_SPAN = np.dtype([("start", "<u4"), ("stop", "<u4"), ("row", "<u2")])


def _gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, joined from hashes of 1, 2, 4 ... bytes."""
    part, width = mix(data.astype(np.uint64) + np.uint64(1)), 1
    whole, covered = None, 0
    while True:
        if length & width:
            # Longer parts stand in front of the shorter ones already joined.
            whole = part if whole is None else part[: len(part) - covered] * np.uint64(pow(_BASE, covered, 1 << 64)) + whole[width:]
            covered += width
        if covered == length:
            return mix(whole[: len(data) - length + 1])
        part = part[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + part[width:]
        width *= 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def string_runs(offsets: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of ``size`` bytes within each text, in runs that share a hash: start in ``data``, number of strings, hash."""
    gram = max(size // 2 - 1, 1)
    found = []
    for at in range(0, len(data) - size + 1, PIECE_BYTES):
        least = _sliding_least(_gram_hashes(data[at : at + PIECE_BYTES + size - 1], gram), size - gram + 1)
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, at + len(least))] - at
        ends = offsets[(offsets > at) & (offsets < at + len(least) + size)] - at
        crossing = np.zeros(len(least) + 1, dtype=np.int32)
        np.add.at(crossing, np.maximum(ends - size + 1, 0), 1)
        np.add.at(crossing, np.minimum(ends, len(least)), -1)
        whole = np.cumsum(crossing[:-1]) == 0
        breaks = np.ones(len(least), dtype=bool)
        breaks[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
        breaks[inner] = True
        starts = np.flatnonzero(breaks)
        lengths = np.diff(np.append(starts, len(least)))
        kept = whole[starts]
        found.append((starts[kept] + at, lengths[kept], least[starts[kept]]))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _unfold(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def earlier_elsewhere(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix of ``data`` in ``starts`` shares its first ``size`` bytes with one of a smaller document."""
    out = np.zeros(len(starts), dtype=bool)
    if not len(starts):
        return out
    strings = sliding_window_view(data, size)
    # Suffixes are sorted a range of leading bytes at a time.
    lead = data[starts].astype(np.uint16) << 8 | data[starts + min(1, size - 1)]
    by_lead = np.argsort(lead, kind="stable")
    firsts = np.flatnonzero(np.append(True, np.diff(lead[by_lead]) != 0))
    cuts = firsts[np.append(True, np.diff(firsts // SORT_ROWS) != 0)].tolist()
    for low, high in zip(cuts, [*cuts[1:], len(starts)]):
        own = by_lead[low:high]
        own = own[np.argsort(docs[own], kind="stable")]
        keys = np.ascontiguousarray(strings[starts[own]]).view(f"S{size}").ravel()
        order = np.argsort(keys, kind="stable")
        keys, own = keys[order], own[order]
        head = np.zeros(len(own), dtype=np.int64)
        head[1:] = np.where(keys[1:] != keys[:-1], np.arange(1, len(own)), 0)
        out[own] = docs[own] > docs[own[np.maximum.accumulate(head)]]
    return out


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows of ``batch`` that stand in one block, with its number."""
    blocks = batch.column("block").to_numpy()
    cuts = np.flatnonzero(np.append(True, np.diff(blocks) != 0)).tolist()
    for low, high in zip(cuts if len(blocks) else [], [*cuts[1:], len(blocks)]):
        yield int(blocks[low]), batch.slice(low, high - low)


def _deal_hashes(size: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hashes of each block, dealt to ``parts``; one that several documents of the block have is sent twice."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in _blocks(batch):
                offsets, data = text_bytes(rows.column("text"))
                starts, _, hashes = string_runs(offsets, data, size)
                owner = np.searchsorted(offsets, starts, side="right")
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                hashes = hashes[np.append(True, (np.diff(hashes) != 0) | (np.diff(owner) != 0))[: len(hashes)]]
                hashes = hashes[np.append([True, True], hashes[2:] != hashes[:-2])[: len(hashes)]]
                part = (hashes % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                short = (hashes[order] >> np.uint64(32)).astype(np.uint32)
                dealt = [(p, short[i:j].tobytes()) for p, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
                columns = [pa.array([p for p, _ in dealt], pa.int32()), pa.array([block] * len(dealt), pa.int64()), pa.array([h for _, h in dealt], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "hashes"])

    return deal


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each part, from batches sorted by ``part``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = np.flatnonzero(np.append(True, np.diff(parts) != 0)).tolist()
        for low, high in zip(cuts if len(parts) else [], [*cuts[1:], len(parts)]):
            if parts[low] != last and held:
                yield last, pa.Table.from_batches(held)
                held = []
            last = int(parts[low])
            held.append(batch.slice(low, high - low))
    if held:
        yield last, pa.Table.from_batches(held)


def _repeated_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its hashes another document has too."""
    for part, rows in _by_part(batches):
        each = [np.frombuffer(h, dtype=np.uint32) for h in rows["hashes"].to_pylist()]
        every = np.sort(np.concatenate(each))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        if not len(twice):
            continue
        repeated = [np.unique(h[twice[np.minimum(np.searchsorted(twice, h), len(twice) - 1)] == h]) for h in each]
        columns = [pa.array([part] * len(each), pa.int32()), rows["block"].combine_chunks(), pa.array([r.tobytes() for r in repeated], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "block", "hashes"]).filter(pa.array([len(r) > 0 for r in repeated]))


def _packed_spans(rows: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Spans that cover the strings at ``starts`` of each row, in order."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    first = np.append(True, (np.diff(rows) != 0) | (np.diff(starts) > 1))[: len(rows)]
    last = np.append(first[1:], True)[: len(rows)]
    spans = np.zeros(int(first.sum()), dtype=_SPAN)
    spans["row"], spans["start"], spans["stop"] = rows[first], starts[first], starts[last] + size
    return spans


def _settle_block(size: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Find what repeats within a block, and hand on the first occurrence of every string that may repeat elsewhere."""

    def settle(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if texts.num_rows and repeated.num_rows:
            block = texts["block"][0].as_py()
            offsets, data = text_bytes(texts["text"].combine_chunks())
            starts, lengths, hashes = string_runs(offsets, data, size)
            wanted = np.sort(np.concatenate([np.frombuffer(h, dtype=np.uint32).astype(np.uint64) | np.uint64(p << 32) for p, h in zip(repeated["part"].to_pylist(), repeated["hashes"].to_pylist())]))
            own = hashes % np.uint64(parts) << np.uint64(32) | hashes >> np.uint64(32)
            meets = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own
            starts, lengths, hashes = starts[meets], lengths[meets], hashes[meets]
            at = _unfold(starts, lengths)
            row = np.searchsorted(offsets, at, side="right") - 1
            ids = texts["doc_id"].combine_chunks().fill_null(_FIRST_ID).to_numpy()
            places = (texts[ROW].combine_chunks().to_numpy() & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
            gone = earlier_elsewhere(data, at, ids[row], size)
            spans = _packed_spans(places[row[gone]], (at - offsets[row])[gone], size)
            if len(spans):
                out.append((block % parts, block, spans.tobytes(), None, None))
            part = np.repeat(hashes % np.uint64(parts), lengths)[~gone]
            at, row = at[~gone], row[~gone]
            first = np.append(True, (np.diff(at) != 1) | (np.diff(part) != 0) | (np.diff(row) != 0))[: len(at)]
            runs = np.zeros(int(first.sum()), dtype=_RUN)
            begins, owner = at[first], row[first]
            runs["n"] = np.diff(np.append(np.flatnonzero(first), len(at)))
            runs["doc"], runs["row"], runs["start"] = ids[owner], places[owner], begins - offsets[owner]
            part = part[first]
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            for p, (low, high) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                if high > low:
                    chosen = order[low:high]
                    text = data[_unfold(begins[chosen], runs["n"][chosen].astype(np.int64) + size - 1)]
                    out.append((p, block, None, runs[chosen].tobytes(), text.tobytes()))
        columns = list(zip(*out)) or [()] * 5
        types = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "block", "spans", "runs", "text"])

    return settle


def _settle_part(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sort the suffixes of all blocks that share a part and send each block the spans it loses."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_part(batches):
            known = [(b, s) for b, s in zip(rows["block"].to_pylist(), rows["spans"].to_pylist()) if s]
            sent = rows.filter(rows["runs"].is_valid())
            packed = [np.frombuffer(r, dtype=_RUN) for r in sent["runs"].to_pylist()]
            if packed:
                runs = np.concatenate(packed)
                data = np.frombuffer(b"".join(sent["text"].to_pylist()), dtype=np.uint8)
                block = np.repeat(np.arange(len(packed)), [len(p) for p in packed])
                lengths = runs["n"].astype(np.int64)
                inside = np.cumsum(lengths + size - 1) - (lengths + size - 1)
                at, run = _unfold(inside, lengths), np.repeat(np.arange(len(runs)), lengths)
                gone = earlier_elsewhere(data, at, runs["doc"][run], size)
                run, starts = run[gone], (runs["start"][run] + (at - inside[run]))[gone]
                cuts = np.searchsorted(block[run], np.arange(len(packed) + 1))
                for b, low, high in zip(sent["block"].to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                    if high > low:
                        known.append((b, _packed_spans(runs["row"][run[low:high]], starts[low:high], size).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in known], pa.int64()), pa.array([s for _, s in known], pa.binary())], ["block", "spans"])

    return settle


def _without_spans(texts: pa.Table, found: pa.Table) -> pa.Table:
    """The rows of a block with the spans they lose and the bytes they keep."""
    offsets, data = text_bytes(texts["text"].combine_chunks())
    spans = np.frombuffer(b"".join(found["spans"].to_pylist()), dtype=_SPAN)
    index = np.zeros(1 << BLOCK_BITS, dtype=np.int64)
    index[texts[ROW].combine_chunks().to_numpy() & ((1 << BLOCK_BITS) - 1)] = np.arange(texts.num_rows)
    base = offsets[index[spans["row"]]]
    steps = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(steps, base + spans["start"], 1)
    np.add.at(steps, base + spans["stop"], -1)
    gone = np.cumsum(steps)[:-1] > 0
    edge = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
    # A removed run that touches the end of one text and the start of the next is two.
    starts = np.union1d(np.flatnonzero(edge == 1), offsets[:-1][gone[np.minimum(offsets[:-1], len(data) - 1)] & (np.diff(offsets) > 0)]) if len(data) else np.zeros(0, dtype=np.int64)
    ends = np.union1d(np.flatnonzero(edge == -1), offsets[1:][gone[np.maximum(offsets[1:] - 1, 0)] & (np.diff(offsets) > 0)]) if len(data) else starts
    owner = np.searchsorted(offsets, starts, side="right") - 1
    bounds = np.searchsorted(owner, np.arange(texts.num_rows + 1)).astype(np.int32)
    span = pa.StructArray.from_arrays([pa.array(starts - offsets[owner], pa.int64()), pa.array(ends - offsets[owner], pa.int64())], ["start", "stop"])
    kept_before = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int64)
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), texts.num_rows, [None, pa.py_buffer(kept_before), pa.py_buffer(data[~gone])])
    columns = [texts[ROW].combine_chunks(), texts["doc_id"].combine_chunks(), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(bounds), span), kept.cast(pa.binary())]
    return pa.table(columns, [ROW, "doc_id", "n_bytes", "spans", "kept"])


def without_repeated_text(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Each row of ``docs`` without what a document of smaller id has too: doc_id, n_bytes, spans, kept and the row number ``_row_number``.

    ``spans`` are the removed runs of the text's UTF-8 bytes as (start, stop),
    ``kept`` the bytes that remain, which can begin or end within a character.
    Strings are judged on the texts as they come. A null text counts as empty,
    a null id as smaller than all others. Rows that repeat an id do not lose text to one another. An
    empty table gives an empty result.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = numbered(docs).select(ROW, F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.shiftright(ROW, BLOCK_BITS).alias("block"))
    repeated = (
        texts.select("block", "text")
        .mapInArrow(_deal_hashes(size, parts), "part int, block bigint, hashes binary")
        .repartition(parts, "part")
        .sortWithinPartitions("part")
        .mapInArrow(_repeated_hashes, "part int, block bigint, hashes binary")
    )
    by_block = texts.groupBy("block")
    settled = by_block.cogroup(repeated.groupBy("block")).applyInArrow(
        _settle_block(size, parts), "part int, block bigint, spans binary, runs binary, text binary"
    )
    spans = settled.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_settle_part(size), "block bigint, spans binary")
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        _without_spans, f"{ROW} bigint, doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when passages of 50 bytes or more stay only in the document of smallest id, and a digest of the rest."""
    found = without_repeated_text(documents(spark, root))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
