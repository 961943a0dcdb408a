"""Packing documents into training sequences of fixed size by best fit, keeping related documents apart.

Open sequences ("bins") are ordered by the room left in them, and each knows the sources and the duplicate clusters it
holds. A document goes into the fullest bin that has room for it and shares neither with it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A shelf with more bins than this is halved.
SHELF = 1024


class Shelf:
    """Neighbouring bins in the order of their room, and how many of them hold each source and cluster."""

    def __init__(self, bins: list[tuple[int, int]], held: dict[int, tuple[int, ...]]):
        self.bins = bins
        self.holding = Counter(bit for _, number in bins for bit in held[number])


class BestFit:
    """Bins of one capacity, filled one item at a time; each stays open while it has room.

    A search passes over whole shelves whose bins all conflict with the item.
    """

    def __init__(self, capacity: int, first_bin: int = 0):
        self.capacity = capacity
        self.next_bin = first_bin
        self.shelves: list[Shelf] = []
        self.last: list[tuple[int, int]] = []  # (room left, bin) of each shelf's last bin
        self.held: dict[int, tuple[int, ...]] = {}  # bin -> its sources and clusters
        self.bits: dict[object, int] = {}

    def bit(self, kind: str, value: object) -> int | None:
        """The number of a source or cluster; NULL has none and conflicts with nothing."""
        return None if value is None else self.bits.setdefault((kind, value), len(self.bits))

    def place(self, size: int, source: int | None, cluster: int | None) -> tuple[int, int]:
        """Put an item into the tightest bin without a conflict: the bin and the item's offset in it."""
        left, number = self._take(size, source, cluster) or (self.capacity, self.next_bin)
        self.next_bin += number == self.next_bin
        held = self.held.pop(number, ())
        if left > size:
            self.held[number] = (*held, *(bit for bit in (source, cluster) if bit is not None))
            self._add((left - size, number))
        return number, self.capacity - left

    def _take(self, size: int, source: int | None, cluster: int | None) -> tuple[int, int] | None:
        """Remove the tightest bin without a conflict from its shelf."""
        for k in range(bisect_left(self.last, (size, -1)), len(self.shelves)):
            shelf = self.shelves[k]
            bins, holding = shelf.bins, shelf.holding
            if len(bins) in (holding.get(source), holding.get(cluster)):
                continue
            for i in range(bisect_left(bins, (size, -1)), len(bins)):
                held = self.held[bins[i][1]]
                if source not in held and cluster not in held:
                    found = bins.pop(i)
                    for bit in held:
                        holding[bit] -= 1
                        if not holding[bit]:
                            del holding[bit]
                    if bins:
                        self.last[k] = bins[-1]
                    else:
                        del self.shelves[k], self.last[k]
                    return found
        return None

    def _add(self, entry: tuple[int, int]) -> None:
        if not self.shelves:
            self.shelves, self.last = [Shelf([], self.held)], [entry]
        k = min(bisect_left(self.last, entry), len(self.last) - 1)
        shelf = self.shelves[k]
        insort(shelf.bins, entry)
        shelf.holding.update(self.held[entry[1]])
        if len(shelf.bins) > SHELF:
            halves = shelf.bins[: SHELF // 2], shelf.bins[SHELF // 2 :]
            self.shelves[k : k + 1] = [Shelf(half, self.held) for half in halves]
            self.last[k : k + 1] = [half[-1] for half in halves]
        else:
            self.last[k] = shelf.bins[-1]


def pack(documents: DataFrame, capacity: int, size: Column | None = None, cluster: Column | None = None) -> DataFrame:
    """Assign every document (doc_id, source, text) to sequences of ``capacity`` units.

    ``size`` is a document's length in units, by default the bytes of its text, which are the tokens of a byte-level
    model. ``cluster`` names its group of copies, by default a hash of the text. No sequence has two documents of one
    source or one cluster; a NULL source conflicts with nothing. Documents above the capacity are cut: all but the last
    part fill a sequence each.

    Returns doc_id, part (from 0), begin and length within the document, sequence_id and its offset there. Empty
    documents and NULL texts have one part of length 0 without a sequence.

    Rows without their texts are dealt evenly over as many tasks as there are shuffle partitions, so that every task sees
    all sources wherever they lie in the files. Each places its documents by their last part, the largest first; its
    memory grows with the number of sequences it leaves with room.
    """
    size = F.octet_length("text") if size is None else size
    cluster = F.xxhash64("text") if cluster is None else cluster
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "part", "begin", "length", "sequence_id", "offset")])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            rows = []
            for doc_id, n, source, group in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole = max(n - 1, 0) // capacity
                for part in range(whole):
                    rows.append((doc_id, part, part * capacity, capacity, bins.next_bin, 0))
                    bins.next_bin += 1
                n -= whole * capacity
                where = bins.place(n, bins.bit("source", source), bins.bit("cluster", group)) if n else (None, None)
                rows.append((doc_id, whole, whole * capacity, n, *where))
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    sized = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("n"),
        F.col("source").cast("string").alias("source"),
        cluster.alias("cluster"),
    )
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_part = F.when(F.col("n") > 0, (F.col("n") - 1) % capacity)
    dealt = sized.repartition(tasks, F.xxhash64("doc_id", "cluster")).sortWithinPartitions(last_part.desc(), "doc_id", "n")
    return dealt.mapInArrow(place, ", ".join(f"{name} long" for name in schema.names))
