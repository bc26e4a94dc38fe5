"""Tokens per document, counted in flat token files by scanning for separators.

Token files hold nothing but token ids, two bytes each, with an end-of-document
id after every document. They are read in blocks of fixed length. Each block
finds its separators in one vectorised search. A document may begin in one block
and end in another, so running sums over the short block summaries of a file
tell every block how many tokens and documents came before it and where the
last document ended.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import documents
from .tables import stored
from .text_arrays import text_slices

BLOCK_TOKENS = 1 << 18
# How byte-level vocabularies split a text before merging bytes to tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def write_tokens(docs: DataFrame, ranks: dict[bytes, int], block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The texts of ``docs`` as token streams: stream, block, tokens, and the doc_ids that end in each block.

    Every input partition becomes a stream of blocks of ``block_tokens`` ids,
    the last one shorter. The separator is the first id after the vocabulary,
    which must stay within two bytes. Null texts are empty documents. The
    result is stored, so all later reads see the same streams.
    """
    separator = len(ranks)
    if separator >= 1 << 16:
        raise ValueError("token ids must fit two bytes")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        stream, block = TaskContext.get().partitionId(), 0
        held, ends, ids = np.zeros(0, dtype=np.uint16), [], []

        def row(tokens: np.ndarray, doc_ids: list[int]) -> pa.RecordBatch:
            columns = [pa.array([stream]), pa.array([block]), pa.array([tokens.tobytes()]), pa.array([doc_ids], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["stream", "block", "tokens", "doc_ids"])

        for batch in batches:
            for part in text_slices(batch, "text"):
                encoded = [held]
                at = len(held)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    tokens = np.array([*encoding.encode_ordinary(text or ""), separator], dtype=np.uint16)
                    encoded.append(tokens)
                    at += len(tokens)
                    ends.append(at)
                    ids.append(doc_id)
                held = np.concatenate(encoded)
                while len(held) >= block_tokens:
                    done = int(np.searchsorted(ends, block_tokens, side="right"))
                    yield row(held[:block_tokens], ids[:done])
                    held, ends, ids = held[block_tokens:], [e - block_tokens for e in ends[done:]], ids[done:]
                    block += 1
        if len(held):
            yield row(held, ids)

    schema = "stream bigint, block bigint, tokens binary, doc_ids array<bigint>"
    return stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, schema), "token-streams")


def read_token_files(spark: SparkSession, path: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Raw token files under ``path`` as blocks: stream (the file's name), block and tokens. A file may have up to 2 GB."""
    size = 2 * block_tokens
    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("length") - 1) / size))
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select(F.col("path").alias("stream"), "content", F.explode(blocks).alias("block")).select(
        "stream", "block", F.substring("content", F.col("block").cast("int") * size + 1, F.lit(size)).alias("tokens")
    )


def _find(separator: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(x.as_buffer() or b"", dtype=np.uint16) for x in batch.column("tokens")]
            ends = [np.flatnonzero(t == separator) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [batch.column("stream"), batch.column("block"), pa.array([len(t) for t in tokens], pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                ["stream", "block", "n", "ends"],
            )

    return find


def document_lengths(blocks: DataFrame, separator: int) -> DataFrame:
    """Per document in the token ``blocks`` (stream, block, tokens): stream, ordinal (from 0), start and n_tokens.

    ``start`` is the document's first token in its stream; the separator is not
    counted. Tokens after the last separator are no document.
    """
    kind = blocks.schema["stream"].dataType.simpleString()
    found = blocks.select("stream", "block", "tokens").mapInArrow(_find(separator), f"stream {kind}, block bigint, n bigint, ends array<bigint>")
    before = Window.partitionBy("stream").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn(
        "earlier", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))
    )
    last_end = F.col("offset") + F.element_at("ends", -1) + 1
    stitched = placed.withColumn("last_end", F.when(F.size("ends") > 0, last_end)).withColumn(
        "open", F.coalesce(F.max("last_end").over(before), F.lit(0))
    )
    ends = F.transform("ends", lambda e: e + F.col("offset"))
    starts = F.concat(F.array("open"), F.transform(ends, lambda e: e + 1))
    return stitched.where(F.size("ends") > 0).select("stream", "earlier", starts.alias("starts"), F.posexplode(ends).alias("at", "end")).select(
        "stream",
        (F.col("earlier") + F.col("at")).alias("ordinal"),
        F.get("starts", F.col("at")).alias("start"),
        (F.col("end") - F.get("starts", F.col("at"))).alias("n_tokens"),
    )


def token_counts(docs: DataFrame, ranks: dict[bytes, int], block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens per document of ``docs``: doc_id and n_tokens, with the document's stream, ordinal and start in it."""
    streams = write_tokens(docs, ranks, block_tokens)
    before = Window.partitionBy("stream").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    names = streams.select("stream", "doc_ids", F.coalesce(F.sum(F.size("doc_ids")).over(before), F.lit(0)).alias("earlier")).select(
        "stream", "earlier", F.posexplode("doc_ids").alias("at", "doc_id")
    )
    names = names.select("stream", (F.col("earlier") + F.col("at")).alias("ordinal"), "doc_id")
    return document_lengths(streams, len(ranks)).join(names, ["stream", "ordinal"]).select("doc_id", "n_tokens", "stream", "ordinal", "start")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document under the vocabulary ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return token_counts(documents(spark, root), read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
