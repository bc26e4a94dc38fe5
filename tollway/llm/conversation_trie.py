"""A trie of conversations: every shared beginning of turns is one node.

The trie is built as a burst trie. Conversations start in one container under
the root. A container that more than a stated number of different
conversations reach bursts: its head becomes a node, and they move on to the
containers of their next turns. What is left are containers that each fit one
task. Their conversations are sorted, so that shared beginnings lie side by
side, and one sweep with a stack turns each container into nodes. The nodes
above the containers are then summed up from what is below them.

A beginning is known by a running digest of its turns, so no text is shuffled
and which containers burst is counted for all depths in one pass. Equal
conversations are folded into one before that, with their ids held in blocks:
a conversation that fills a third of the corpus passes through the trie once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import conversations, stored

# A container bursts when more different conversations than this reach it, or a share of all turns that bounds the heads.
CONTAINER_CONVERSATIONS = 256
MAX_HEADS = 1_000_000
# Ids of equal conversations are held in blocks of this many consecutive ids.
ID_BLOCK_BITS = 16
NOBODY = hashlib.sha256(b"").hexdigest()
ROOT = b""

_NODE = (
    "key binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved bigint, ends_sha256 string, above array<binary>, above_bytes array<bigint>"
)
_NODE_TYPES = [
    pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64()),
]
_NODE_NAMES = [c.split()[0] for c in _NODE.split(", ")]


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): conv_id and its turns in order, each a digest and its text's bytes.

    Turns are ordered by number, null first; turns that repeat a number follow
    their digests. A null role or text counts as empty. Turns travel as 32 bytes each, whatever their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text).cast("binary")).alias("id"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def with_shared_openings(convs: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Each conversation with its first h turns replaced by those of the first conversation of its family.

    A family is ``family`` consecutive ids; h is the CRC-32 of the id, in
    decimal, modulo ``most`` + 1. A family without its first conversation gives no opening.
    """
    opener = convs.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("family"), F.slice("turns", 1, most).alias("opening"))
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    own = convs.select("conv_id", "turns", h.alias("h"), (F.col("conv_id") - F.col("conv_id") % family).alias("family"))
    opening = F.coalesce(F.when(F.col("h") > 0, F.slice("opening", F.lit(1), F.greatest("h", F.lit(1)))), F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("h") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return own.join(opener, "family", "left").select("conv_id", F.concat(opening, rest).alias("turns"))


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation the digest of every beginning of it, the whole conversation last."""
    for batch in batches:
        paths = []
        for ids in batch.column("ids").to_pylist():
            running, path = hashlib.md5(), []
            for turn in ids:
                running.update(turn.encode())
                path.append(running.digest())
            paths.append(path)
        keys = [path[-1] if path else ROOT for path in paths]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(keys, pa.binary()), pa.array(paths, pa.list_(pa.binary())), batch.column("bytes")],
            ["conv_id", "key", "path", "bytes"],
        )


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal conversations as one, from id blocks sorted by conversation and id."""
    names = ["path", "bytes", "n", "conv_id", "ends_sha256"]
    types = [pa.list_(pa.binary()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    last, row, digest = None, None, None
    for batch in batches:
        rows = []
        for key, first, n, ids, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("key", "first", "n", "ids", "path", "bytes"))):
            if key == last:
                digest.update(b",")
                row[2] += n
            else:
                if row:
                    rows.append([*row, digest.hexdigest()])
                last, row, digest = key, [path, sizes, n, first], hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names)
    if row:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip([*row, digest.hexdigest()], types)], names)


def distinct_conversations(convs: DataFrame) -> DataFrame:
    """Each different conversation once: path (digests of its beginnings), bytes, n (how often), conv_id (the smallest) and ends_sha256."""
    turns = convs.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.bytes").alias("bytes"))
    paths = turns.mapInArrow(_running_digests, "conv_id bigint, key binary, path array<binary>, bytes array<bigint>")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = paths.groupBy("key", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(
        F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"), ids.alias("ids"), F.first("path").alias("path"), F.first("bytes").alias("bytes")
    )
    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInArrow(
        _folded, "path array<binary>, bytes array<bigint>, n bigint, conv_id bigint, ends_sha256 string"
    )


def _contained(heads) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to each conversation how many burst heads lie above its container, and the container's key."""

    def contain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        burst = heads.value
        for batch in batches:
            levels, containers = [], []
            for path in batch.column("path").to_pylist():
                level = 0
                while level < len(path) and path[level] in burst:
                    level += 1
                levels.append(level)
                containers.append(path[level] if level < len(path) else path[-1] if path else ROOT)
            columns = [*batch.columns, pa.array(levels, pa.int32()), pa.array(containers, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "level", "container"])

    return contain


class _Sweep:
    """Turns the sorted conversations of one container after another into nodes."""

    def __init__(self) -> None:
        self.done: list[list] = []
        self.nodes: list[dict] = []
        self.stack: list[int] = []

    def add(self, path: list[bytes], sizes: list[int], n: int, conv: int, ends: str, level: int) -> None:
        """Take the next conversation; its nodes start below the first ``level`` beginnings, which burst."""
        above = [ROOT, *path[:level]]
        if level == len(path):
            # It ends at a burst head and only adds to the heads.
            self.finish()
            self.done.append([path[-1] if path else ROOT, None, conv, None, None, n, 0, 0, 0, ends, above, [0, *sizes[:level]]])
            return
        while self.stack and (len(self.stack) > len(path) - level or path[level + len(self.stack) - 1] != self.nodes[self.stack[-1]]["key"]):
            self.close()
        if not self.stack:
            self.finish()
        for depth in range(level + len(self.stack), len(path)):
            if self.stack:
                self.nodes[self.stack[-1]]["children"] += 1
            node = {"key": path[depth], "up": self.stack[-1] if self.stack else None, "depth": depth + 1, "bytes": sizes[depth]}
            node |= {"n": 0, "conv": conv, "children": 0, "leaves": 0, "saved": 0, "ends": NOBODY, "above": above, "above_bytes": [0, *sizes[:level]]}
            self.stack.append(len(self.nodes))
            self.nodes.append(node)
        last = self.nodes[self.stack[-1]]
        last["n"] += n
        last["conv"] = min(last["conv"], conv)
        last["ends"] = ends

    def close(self) -> None:
        """Complete the deepest open node and add its sums to the one above."""
        node = self.nodes[self.stack.pop()]
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["bytes"]
        if self.stack:
            up = self.nodes[self.stack[-1]]
            up["n"] += node["n"]
            up["leaves"] += node["leaves"]
            up["saved"] += node["saved"]
            up["conv"] = min(up["conv"], node["conv"])

    def finish(self) -> None:
        """Complete the container; only its first node still lacks its parent's conversation."""
        while self.stack:
            self.close()
        for node in self.nodes:
            top = node["up"] is None
            self.done.append([
                node["key"], node["above"][-1] if top else None, node["conv"], node["depth"], None if top else self.nodes[node["up"]]["conv"],
                node["n"], node["children"], node["leaves"], node["saved"], node["ends"], node["above"] if top else None, node["above_bytes"] if top else None,
            ])
        self.nodes = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * len(_NODE_TYPES)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NODE_TYPES)], _NODE_NAMES)


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sweep = _Sweep()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "bytes", "n", "conv_id", "ends_sha256", "level"))):
            sweep.add(*row)
            if len(sweep.done) >= 10_000:
                yield sweep.take()
    sweep.finish()
    yield sweep.take()


def _burst_nodes(below: DataFrame) -> DataFrame:
    """The nodes of the burst heads, from the first nodes of the containers and the conversations that end at a head."""
    each = below.select("depth", "conv_id", "n_convs", "n_leaves", "saved", "ends_sha256", "above", "above_bytes", F.posexplode("above").alias("level", "key"))
    nearest = F.col("level") == F.size("above") - 1
    heads = each.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.count_if(nearest & F.col("depth").isNotNull()).alias("containers"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("saved"),
        F.coalesce(F.max(F.when(nearest & F.col("depth").isNull(), F.col("ends_sha256"))), F.lit(NOBODY)).alias("ends_sha256"),
        F.first(F.slice("above", F.lit(1), F.col("level") + 1)).alias("above"),
        F.first(F.get("above_bytes", F.col("level"))).alias("bytes"),
    )
    heads = stored(heads.withColumn("own", (F.col("n_convs") - 1) * F.col("bytes")), "burst-heads")
    # Heads under heads: what each saves itself counts for all above it, and it is a child of the nearest.
    level = F.posexplode("above").alias("level", "key")
    upward = heads.select("own", F.size("above").alias("depth"), level).groupBy("key").agg(
        F.sum("own").alias("own_saved"), F.count_if(F.col("level") == F.col("depth") - 2).alias("heads")
    )
    parent = F.get("above", F.size("above") - 2).alias("parent")
    return heads.join(upward, "key").select(
        "key",
        parent,
        "conv_id",
        (F.size("above") - 1).cast("bigint").alias("depth"),
        "n_convs",
        (F.col("containers") + F.col("heads")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved") + F.col("own_saved")).alias("saved"),
        "ends_sha256",
    )


def prefix_trie(convs: DataFrame, container: int = CONTAINER_CONVERSATIONS) -> DataFrame:
    """The nodes of the trie of ``convs`` (conv_id, turns): one row per different beginning, the empty one included.

    conv_id is the smallest conversation that starts so, depth the turns of the
    beginning, parent_conv_id the conv_id of the node one turn shorter (null at
    the root), n_convs the conversations that start so, n_children the
    different next turns, n_leaves the nodes below without children, the node
    itself included, and saved_tokens the text bytes that sharing spares in the
    subtree. ends_sha256 hashes the ids of the conversations that end here. No conversations, no nodes.
    """
    spark = convs.sparkSession
    distinct = stored(distinct_conversations(convs), "distinct-conversations")
    turns = distinct.agg(F.sum(F.size("path"))).first()[0] or 0
    room = max(container, turns // MAX_HEADS)
    reached = distinct.select(F.explode("path").alias("key")).groupBy("key").count().where(F.col("count") > room)
    # At most MAX_HEADS digests of 16 bytes, since every head has its share of all turns.
    heads = spark.sparkContext.broadcast(frozenset(bytes(r.key) for r in reached.collect()))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    contained = distinct.mapInArrow(_contained(heads), f"{schema}, level int, container binary")
    swept = stored(contained.repartition("container").sortWithinPartitions("container", "path").mapInArrow(_swept, _NODE), "trie-nodes")
    top = stored(_burst_nodes(swept.where(F.col("above").isNotNull())), "trie-top")
    parents = F.broadcast(top.select(F.col("key").alias("parent"), F.col("conv_id").alias("_up")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256"]
    lower = swept.where(F.col("depth").isNotNull()).join(parents, "parent", "left")
    upper = top.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("_up"))
    return lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_up")).select(*columns).unionByName(upper.select(*columns))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations, whose openings are shared within families of five."""
    return prefix_trie(with_shared_openings(conversation_turns(conversations(spark, root))))
