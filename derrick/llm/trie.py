"""The prefix trie of conversations: which beginnings are shared, by how many, and what storing them once would save.

A node stands for a distinct sequence of first turns. The nodes come from one grouping of all turns by the hash of the
sequence that ends there. Totals over subtrees are then passed upwards by time-forward processing: nodes are sorted
deepest level first, and each one sends its totals to its parent, which lies later in that order, through a priority
queue that spills. Nodes with much below them are set aside; each subtree under them is a shard of bounded size, and the
totals of the shards' roots go to the nodes set aside, which are processed last.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derrick.llm.common import materialised

#: A subtree with up to so many turns below it is processed whole, in one task.
SHARD_TURNS = 1_000
#: That number grows with the table, so that at most so many subtrees of each level are larger.
LARGE_PER_LEVEL = 4_096
#: Messages held in memory before a part of the queue is written to disk.
QUEUE_MESSAGES = 1 << 18
#: Ids that differ in so many low bits only are joined in one row before they are hashed.
ID_RANGE_BITS = 14
OUTPUT_ROWS = 1 << 14

KEYS = ["depth", "id_a", "id_b"]
_NODE = [*KEYS, "parent_a", "parent_b", "conv_id", "n_convs"]
_TOTALS = [*_NODE, "n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples that keeps ``limit`` of them in memory and sorted runs of the others on disk."""

    def __init__(self, limit: int = QUEUE_MESSAGES):
        self.limit = limit
        self.heap: list[tuple] = []
        self.runs: list[tuple[tuple, int]] = []  # the first message of each run, and its number
        self.readers: list[Iterator[tuple]] = []

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            file.seek(0)
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _advance(self, number: int) -> None:
        message = next(self.readers[number], None)
        if message is not None:
            heapq.heappush(self.runs, (message, number))

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.limit:
            self.heap.sort()
            file = tempfile.TemporaryFile()
            for at in range(0, len(self.heap), 1024):
                pickle.dump(self.heap[at : at + 1024], file)
            self.heap = []
            self.readers.append(self._read(file))
            self._advance(len(self.readers) - 1)

    def pop_until(self, key: tuple) -> Iterator[tuple]:
        """Take out the messages that start with ``key`` or less, in order."""
        n = len(key)
        while True:
            in_memory = self.heap and (not self.runs or self.heap[0] <= self.runs[0][0])
            if not in_memory and not self.runs:
                return
            message = self.heap[0] if in_memory else self.runs[0][0]
            if message[:n] > key:
                return
            if in_memory:
                heapq.heappop(self.heap)
            else:
                self._advance(heapq.heappop(self.runs)[1])
            yield message


def pass_upwards(nodes: Iterable[tuple], queue: SpillingQueue | None = None) -> Iterator[tuple]:
    """Add the totals of their subtrees to ``nodes``, which come deepest first, then by id.

    A node is (depth, id_a, id_b, parent_a, parent_b, conv_id, n_convs, children, leaves, saved): what it saves itself and
    what reached it from subtrees that aren't among ``nodes``. Messages to parents that aren't among them are dropped.
    """
    queue = queue or SpillingQueue()
    for *node, children, leaves, saved in nodes:
        depth, a, b, parent_a, parent_b = node[:5]
        for *key, child_leaves, child_saved in queue.pop_until((-depth, a, b)):
            if key == [-depth, a, b]:
                children += 1
                leaves += child_leaves
                saved += child_saved
        leaves = leaves or 1
        if depth:
            queue.push((1 - depth, parent_a, parent_b, leaves, saved))
        yield *node, children, leaves, saved


def _with_totals(nodes: DataFrame) -> DataFrame:
    """:func:`pass_upwards` over each partition of ``nodes``."""
    schema = pa.schema([(name, pa.int64()) for name in _TOTALS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        totals = pass_upwards(rows)
        while held := list(islice(totals, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held)], schema=schema)

    dealt = nodes.sortWithinPartitions(F.col("depth").desc(), "id_a", "id_b").select(_TOTALS)
    return dealt.mapInArrow(run, ", ".join(f"{name} long" for name in _TOTALS))


def _sequences(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, its place from 1 (depth), the hashes of the sequence that it ends (id) and of that
    before it (parent), n_bytes, and the turns from it on (left)."""
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumns({f"own_{x}": F.xxhash64(F.lit(x), "depth", "role", "text") for x in "ab"})
    placed = placed.withColumns({f"id_{x}": F.bit_xor(f"own_{x}").over(so_far) for x in "ab"})
    return placed.select(
        "conv_id",
        *KEYS,
        *[F.col(f"id_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"parent_{x}") for x in "ab"],
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.count("*").over(whole) - F.col("depth") + 1).alias("left"),
    )


def _digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids that end at each node of ``ends``: decimals in ascending order with commas between.

    Ids are joined by ranges first, so that the task that hashes a node's text reads few rows however many end there.
    """
    ranges = ends.groupBy(*KEYS, F.shiftright("conv_id", ID_RANGE_BITS).alias("range"))
    parts = ranges.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:-1]):
            digest = hashlib.sha256(next(group)[-1].encode())
            for *_, ids in group:
                digest.update(b"," + ids.encode())
            yield *key, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = digests(chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches))
        while held := list(islice(found, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=[*KEYS, "ends_sha256"])

    dealt = parts.repartition(*KEYS).sortWithinPartitions(*KEYS, "range").select(*KEYS, "ids")
    return dealt.mapInArrow(run, "depth long, id_a long, id_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), one row per node.

    ``conversations`` (conv_id) names conversations that count even if they have no turns; those end at the root. A
    conversation's turns are ordered by number, NULL first, then by role and text; repeated rows are turns of their own.
    NULL roles and texts count as empty, rows without a conv_id are left out, other columns are ignored. Without any
    conversation there is no node. A subtree with more than ``shard_turns`` turns below it may be cut for more tasks.

    Columns: ``conv_id``, the smallest conversation that starts so, and ``depth`` name the node; ``parent_conv_id``
    (NULL for the root); ``n_convs``, the conversations that start so; ``n_children``; ``n_leaves``, the nodes without
    children in its subtree, itself included; ``saved_tokens``, the bytes of text that storing each node of its subtree
    once would save; ``ends_sha256``, the digest of the ids of the conversations that end there.
    """
    rows = materialised(_sequences(turns), "turn-sequences")
    known = rows.select("conv_id", F.lit(1).alias("turns"))
    if conversations is not None:
        others = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).alias("turns"))
        known = known.unionAll(others)
    starts = known.groupBy("conv_id").agg((F.sum("turns") + 1).alias("left"))
    starts = materialised(starts.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*KEYS, "n_bytes")], "left"), "roots")
    passed = rows.unionByName(starts, allowMissingColumns=True)
    nodes = materialised(
        passed.groupBy(*KEYS).agg(
            *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "conv_id")],
            F.count("*").alias("n_convs"),
            ((F.count("*") - 1) * F.min("n_bytes")).alias("saved"),
            F.sum("left").alias("below"),
        ),
        "trie-nodes",
    )

    # Nodes with much below them stay out of the shards, and so do all nodes above them.
    limit = max(shard_turns, rows.count() // LARGE_PER_LEVEL)
    large = materialised(nodes.where((F.col("below") > limit) | (F.col("depth") == 0)), "trie-tops")
    shards = rows.join(large.select(KEYS), KEYS, "left_anti").groupBy("conv_id").agg(F.min(F.struct(KEYS)).alias("shard"))
    small = nodes.where((F.col("below") <= limit) & (F.col("depth") > 0)).join(shards, "conv_id").repartition("shard")
    none = F.lit(0).cast("long")
    small = small.withColumns({"n_children": none, "n_leaves": none, "saved_tokens": F.col("saved")})
    small = materialised(_with_totals(small), "trie-shards")

    def parents(of: DataFrame, **columns: str) -> DataFrame:
        names = {"id_a": "parent_a", "id_b": "parent_b", **columns}
        return of.select((F.col("depth") + 1).alias("depth"), *[F.col(c).alias(name) for c, name in names.items()])

    above = ["depth", "parent_a", "parent_b"]
    named = {"conv_id": "parent_conv_id"}
    shard_roots = small.join(parents(large, **named), above)
    sent = shard_roots.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("id_a"), F.col("parent_b").alias("id_b"))
    sent = sent.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent"))
    top = large.join(sent, KEYS, "left").fillna(0, ["n_children", "n_leaves", "sent"])
    top = _with_totals(top.withColumn("saved_tokens", F.col("saved") + F.col("sent")).repartition(1))
    top = top.join(parents(large, **named), above, "left")

    inner = small.join(parents(small, **named), above)
    found = shard_roots.unionByName(inner).unionByName(top)
    ends = _digests(passed.where("left = 1"))
    return found.join(ends, KEYS, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
