"""Near-duplicate documents by the Jaccard similarity of their word n-grams, with vertical partitioning.

The global order of n-gram hashes is cut into fragments. Each fragment counts on its own what the documents have in it,
and the counts are summed:

1. per document, the n-grams that any other document has. A document whose shared n-grams are too few for the
   threshold cannot have a partner, which leaves little more than the near copies;
2. per pair of the documents left, the n-grams common to both.

Documents left are put in blocks of similar ones, and only blocks that share a rare n-gram are compared. Pairs live in
count matrices inside the tasks; the rows that leave a task are the links that connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from derrick.llm.common import connected_components, likely_members, materialised, mixed, slice_hashes, text_pieces, word_bounds

#: At least so many fragments, so that each is a small part of the n-grams on few partitions too.
MIN_FRAGMENTS = 64
BLOCK_SETS = 512
BLOCK_GRAMS = 500_000
FRAGMENT_COLUMNS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words (runs free of ASCII white space) and the offsets of each row's words."""
    starts, ends, rows = word_bounds(data, offsets)
    return slice_hashes(_LOWER[data], starts, ends), rows


def gram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct runs of ``size`` words as sorted 64-bit hashes.

    A text with fewer words has one, its whole sequence; a text without words has none.
    """
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_pieces(column):
        words, at = word_hashes(data, offsets)
        grams = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for i in range(size):
            grams += words[i : i + len(grams)] * factors[i]
        grams = mixed(grams)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= size:
                held = np.sort(grams[a : b - size + 1])
                new = np.ones(len(held), bool)
                np.not_equal(held[1:], held[:-1], out=new[1:])
                yield held[new]
            elif b > a:
                yield mixed((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)


def _set_key(grams: np.ndarray) -> int:
    """A 64-bit name of a set of n-grams, never 0."""
    return int(mixed(grams.sum(keepdims=True) + np.uint64(len(grams)))[0].astype(np.int64)) or 1


def _sets(documents: DataFrame, size: int, keep: Sequence[str] = ()) -> DataFrame:
    """Each document's set: doc_id, the columns ``keep``, set_key (NULL when it is empty) and n_shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(_set_key(g) if len(g) else None, len(g)) for g in gram_sets(batch["text"], size)]
            keys, sizes = zip(*sets, strict=True) if sets else ((), ())
            columns = [*(batch[c] for c in kept.names), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept.names, "set_key", "n_shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, "text")
    kept = texts.drop("text").schema
    return texts.mapInArrow(read, StructType([*kept, *(StructField(c, LongType()) for c in ("set_key", "n_shingles"))]))


def shared_counts(documents: DataFrame, size: int, fragments: int) -> DataFrame:
    """For each set of n-grams, how many of them occur in another set: columns set_key, shared.

    Every batch of documents sends each fragment of the n-gram order its n-grams there, packed in one row. An n-gram
    that several sets of the batch have is counted on the spot and sent once, so a very frequent one stays cheap.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_set_key(g): g for g in gram_sets(batch["text"], size) if len(g)}
            if not sets:
                continue
            probes = np.array(list(sets), np.int64)
            sizes = np.array([len(g) for g in sets.values()])
            grams, owners = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
            order = np.argsort(grams)
            grams, owners = grams[order], owners[order]
            new = np.concatenate([[True], grams[1:] != grams[:-1]])
            alone = new & np.concatenate([new[1:], [True]])
            here = np.bincount(owners[~alone], minlength=len(sets))
            grams, owners, alone = grams[new], owners[new], alone[new]
            # The fragment is the high part of the hash, the low 32 bits name the n-gram inside it. Different n-grams that
            # share both count as one, which can only add sets to those that are compared in full later.
            part = ((grams >> np.uint64(40)) * np.uint64(fragments)) >> np.uint64(24)
            cuts = np.searchsorted(part, np.arange(fragments + 1, dtype=np.uint64))
            rows = []
            for f in range(fragments):
                a, b = cuts[f], cuts[f + 1]
                if a == b:
                    continue
                by_owner = np.argsort(np.where(alone[a:b], owners[a:b], -1), kind="stable") + a
                who, count = np.unique(np.where(alone[by_owner], owners[by_owner], -1), return_counts=True)
                low = grams[by_owner]
                rows.append(
                    (
                        f,
                        np.where(who < 0, 0, probes[who]).tobytes(),
                        count.astype(np.int32).tobytes(),
                        (low & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(),
                    )
                )
            rows.append((int(probes[0] % fragments), probes.tobytes(), here.astype(np.int32).tobytes(), None))
            yield pa.RecordBatch.from_pydict(dict(zip(sent.names, zip(*rows, strict=True), strict=True)), schema=sent)

    sent = pa.schema([("fragment", pa.int32()), *((c, pa.binary()) for c in ("probes", "counts", "low"))])

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        probes, grams, totals = [], [], []
        for _, who, n, low in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            who, n = np.frombuffer(who, np.int64), np.frombuffer(n, np.int32)
            if low is None:
                totals.append((who, n))
                continue
            probes.append(np.repeat(who, n))
            grams.append(np.frombuffer(low, np.uint32))
        if probes:
            who, held = np.concatenate(probes), np.concatenate(grams)
            order = np.argsort(held, kind="stable")
            who, held = who[order], held[order]
            starts = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]]))
            lengths = np.diff(np.append(starts, len(held)))
            # Shared: two different sets, or one entry that already stands for several sets (probe 0).
            several = (np.minimum.reduceat(who, starts) != np.maximum.reduceat(who, starts)) | (who[starts] == 0)
            found = who[np.repeat(several, lengths)]
            totals.append((found, np.ones(len(found), np.int64)))
        who, inverse = np.unique(np.concatenate([w for w, _ in totals]), return_inverse=True)
        n = np.bincount(inverse, np.concatenate([n for _, n in totals])).astype(np.int64)
        kept = (who != 0) & (n > 0)
        return pa.table({"set_key": who[kept], "shared": n[kept]})

    packed = documents.select("text").mapInArrow(
        send, "fragment int, probes binary, counts binary, low binary"
    )
    counted = packed.groupBy("fragment").applyInArrow(count, "set_key long, shared long")
    return counted.groupBy("set_key").agg(F.sum("shared").alias("shared"))


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``a`` has in common with each set of ``b``, summed over fragments of the order."""
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(flat_a, flat_b)
    total = np.zeros((len(a), len(b)), np.float32)
    places = []
    for sets, flat in ((a, flat_a), (b, flat_b)):
        row, column = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.searchsorted(common, flat)
        held = column < len(common)
        held[held] = common[column[held]] == flat[held]
        places.append((row[held], column[held]))
    for start in range(0, len(common), FRAGMENT_COLUMNS):
        parts = []
        for sets, (row, column) in zip((a, b), places, strict=True):
            inside = (column >= start) & (column < start + FRAGMENT_COLUMNS)
            part = np.zeros((len(sets), min(FRAGMENT_COLUMNS, len(common) - start)), np.float32)
            part[row[inside], column[inside] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total.astype(np.int64)


def connecting_links(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few links (a, b) as connect everything that the matrix ``linked`` connects."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for i, row in enumerate(linked):
        for j in np.flatnonzero(row):
            x, y = find(int(a[i])), find(int(b[j]))
            if x != y:
                root[max(x, y)] = min(x, y)
                out.append((int(a[i]), int(b[j])))
    return out


def _blocks(sets: DataFrame) -> DataFrame:
    """Pack sets (node, grams, region, label) into blocks of bounded size, sets of one region next to each other."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for node, grams in zip(batch["node"].to_pylist(), batch["grams"].to_pylist(), strict=True):
                if held and (len(held) >= BLOCK_SETS or size + len(grams) // 8 > BLOCK_GRAMS):
                    number, held, size = number + 1, [], 0
                held.append(node)
                size += len(grams) // 8
                yield pa.RecordBatch.from_pydict({"block": [number], "node": [node], "grams": [grams]}, schema=schema)

    schema = pa.schema([("block", pa.int64()), ("node", pa.int64()), ("grams", pa.binary())])
    order = ["region", "label", "node"]
    ordered = sets.repartitionByRange(*order).sortWithinPartitions(*order).select("node", "grams")
    return materialised(ordered.mapInArrow(pack, "block long, node long, grams binary"), "gram-blocks")


def _rare_grams(sets: DataFrame, percent: int) -> DataFrame:
    """The n-grams (node, gram, label) that a set shares with any set similar enough, rarest first.

    A set of n has at least ``percent`` % of them in common with a partner, so one of its rarest n minus that many plus
    one is common too. N-grams that no other set has come first in that order and are left out. ``label`` is the
    smallest set with the n-gram.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, grams in zip(batch["node"].to_pylist(), batch["grams"].to_pylist(), strict=True):
                held = np.frombuffer(grams, np.int64)
                nodes, sizes = np.full(len(held), node), np.full(len(held), len(held))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (nodes, sizes, held))], names=["node", "n", "gram"])

    grams = sets.select("node", "grams").mapInArrow(unpack, "node long, n long, gram long")
    known = grams.groupBy("gram").agg(F.count("*").alias("held_by"), F.min("node").alias("label")).where("held_by > 1")
    shared = (
        grams.join(known, "gram")
        .groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("held_by", "gram", "label"))).alias("grams"))
        .withColumn("rare", F.size("grams") - F.ceil(F.col("n") * percent / 100) + 1)
        .where("rare > 0")
    )
    rare = shared.select("node", F.explode(F.slice("grams", F.lit(1), F.col("rare").cast("int"))).alias("g"))
    return materialised(rare.select("node", "g.gram", "g.label"), "rare-grams")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets (node, grams) whose Jaccard similarity is at least ``percent`` %.

    Similar sets have a rare n-gram in common. Sets that such n-grams connect form a region and stand in the same blocks
    or in neighbouring ones; the n-grams then name the pairs of blocks to compare.
    """
    rare = _rare_grams(sets, percent)
    regions = connected_components(rare.select(F.col("node").alias("a"), F.col("label").alias("b")))
    placed = rare.groupBy("node").agg(F.min("label").alias("label")).join(regions, "node")
    blocks = _blocks(sets.join(placed.withColumnRenamed("component", "region"), "node"))
    places = rare.select("node", "gram").join(blocks.select("node", "block"), "node").select("gram", "block").distinct()
    pairs = (
        places.join(places.select("gram", F.col("block").alias("other")), "gram")
        .where("block <= other")
        .select(F.col("block").alias("left"), F.col("other").alias("right"))
        .distinct()
    )
    sides = F.array_distinct(F.array("left", "right"))
    asked = materialised(pairs.select("left", "right", F.explode(sides).alias("block")), "block-pairs")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        block, node = rows["block"].to_numpy(), rows["node"].to_numpy()
        grams = [np.frombuffer(g, np.uint64) for g in rows["grams"].to_pylist()]
        ends = [np.flatnonzero(block == k.as_py()) for k in key]
        a, b = ([grams[i] for i in end] for end in ends)
        common = _overlaps(a, b)
        union = np.array([len(g) for g in a])[:, None] + np.array([len(g) for g in b]) - common
        links = connecting_links(100 * common >= percent * union, node[ends[0]], node[ends[1]])
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return asked.join(blocks, "block").groupBy("left", "right").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, fragments: int | None = None) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams have a Jaccard similarity of at least ``percent`` %.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links. Words are runs free of ASCII
    white space, A to Z in lower case. A document with fewer than ``size`` words has its whole sequence as its only
    n-gram; NULL texts and texts without words have none and stay alone. Documents with equal sets are one document for
    the comparison. Rows without a doc_id link like others, and get their group's smallest doc_id or NULL. N-grams and
    sets go by 64-bit hashes.
    """
    grouped = grouped_documents(documents, (), size, percent, fragments)
    least = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def row_key() -> Column:
    """A name of a document's row from its doc_id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def grouped_documents(
    documents: DataFrame, keep: Sequence[str], size: int = 5, percent: int = 80, fragments: int | None = None
) -> DataFrame:
    """The rows of ``documents`` without their texts: doc_id, row_key, the columns ``keep``, n_shingles and component.

    ``row_key`` is never NULL; only rows with equal doc_id and text share it.
    ``component`` names the group of near copies as in ``near_duplicates``, also for rows without a doc_id; it is NULL for
    texts without words.
    """
    spark = documents.sparkSession
    fragments = fragments or max(MIN_FRAGMENTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = documents.withColumn("row_key", row_key())
    members = materialised(_sets(rows, size, ["row_key", *keep]), "gram-sets")
    distinct = members.where("set_key IS NOT NULL").groupBy("set_key", "n_shingles").agg(F.min("row_key").alias("row_key"))
    partly = shared_counts(documents, size, fragments).where("shared > 0")
    left = distinct.join(partly, "set_key").where(F.col("shared") * 100 >= F.col("n_shingles") * percent)
    left = materialised(left.select("row_key", "set_key"), "sets-left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, grams in zip(batch["set_key"].to_pylist(), gram_sets(batch["text"], size), strict=True):
                yield pa.RecordBatch.from_pydict({"node": [key], "grams": [grams.tobytes()]})

    # Most texts have no near copy. They stay where they are.
    texts = likely_members(rows.select("row_key", "text"), left, "row_key")
    found = texts.join(left, "row_key").select("set_key", "text")
    sets = materialised(found.mapInArrow(read, "node long, grams binary").dropDuplicates(["node"]), "near-sets")

    groups = connected_components(similar_sets(sets, percent)).withColumnRenamed("node", "set_key")
    grouped = members.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    return grouped.select("doc_id", "row_key", *keep, "n_shingles", "component")
