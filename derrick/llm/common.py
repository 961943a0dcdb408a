"""Helpers shared by the text operators: materialised steps, Arrow text access and hashing of byte strings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derrick.sources.lake import materialised

#: An odd 64-bit multiplier for rolling hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string or binary array end to end, and the offsets of its rows; NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    return _powers(base, 1 << max(16, int(n).bit_length()))[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order and their low bits look random."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class RollingHash:
    """64-bit hashes of any slices of one byte string, after one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.empty(len(data) + 1, np.uint64)
        self.sums[0] = 0
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``data[start:end]``; equal slices have equal hashes wherever they stand."""
        inverse = powers(BASE_INVERSE, len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def grams(self, n: int) -> np.ndarray:
        """The hash of every run of ``n`` bytes."""
        count = len(self.sums) - n
        if count <= 0:
            return np.empty(0, np.uint64)
        return mixed((self.sums[n:] - self.sums[:count]) * powers(BASE_INVERSE, count))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int = 1 << 15) -> np.ndarray:
    """The hashes of ascending slices without overlap, as ``RollingHash`` gives them, from about ``size`` bytes at a time."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = max(int(np.searchsorted(ends, begin + size, "right")), first + 1)
        rolling = RollingHash(data[begin : ends[last - 1]])
        out[first:last] = rolling.slices(starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return out


def likely_members(df: DataFrame, members: DataFrame, key: str, bits: int = 26) -> DataFrame:
    """The rows of ``df`` whose ``key`` (64-bit hashes) ``members`` has, and a few others.

    The keys of ``members`` are marked in a bitmap of 2**``bits`` bits, which is broadcast: 8 MB however many there are.
    So rows without a match need not be shuffled for the exact join that must follow. The more of the bitmap is marked, the
    more other rows pass.
    """

    def place(shift: int, width: int) -> Column:
        return F.shiftrightunsigned(key, shift).bitwiseAND((1 << width) - 1).cast("long")

    page, bit = place(15, bits - 15), place(0, 15)
    marked = members.select(page.alias("_page"), bit.alias("_bit")).groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_marked"))
    byte = F.conv(F.hex(F.substr("_marked", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(marked), page == F.col("_page"))
    return found.where(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1).select(df.columns)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words (runs free of ASCII white space) of texts end to end start and end, and the offsets of each row's."""
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[inner] = solid[inner]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    last = inner[inner > 0] - 1
    ends[last] = solid[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def text_pieces(column: pa.Array, size: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``size`` bytes: the first row's number, their bytes end to end, and their offsets.

    A row is never cut, so a longer text comes alone.
    """
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1, first + 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches: columns node, component.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest neighbour, then
    its smaller ones. Each step is a grouped minimum and a join, so no component has to fit into one task. Nodes without
    a link to another node are not returned; links with a NULL end are ignored.
    """

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` has a > b."""
        if larger:
            around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
            found = edges.select(F.col("a").alias("big"), F.col("b").alias("a")).join(least, "a")
            found = found.select(F.col("big").alias("a"), F.col("least").alias("b"))
        else:
            least = edges.groupBy("a").agg(F.min("b").alias("least"))
            found = edges.join(least, "a")
            found = found.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
                least.select("a", F.col("least").alias("b"))
            )
        return found.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialised(edges.where("a <> b").distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = materialised(tied(tied(edges, True), False), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
