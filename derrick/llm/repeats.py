"""Removing passages that repeat anywhere in a corpus, with a run-length compressed Burrows-Wheeler transform.

Every window of the given length is assigned to the smallest hashed gram inside it, its anchor. Equal windows have equal
anchors, so each anchor's surroundings can be searched on their own, and surroundings that occur several times as a
whole are reduced to one before they are sent. What is left is indexed: a Burrows-Wheeler transform of the surroundings
is cut into runs of equal characters, and only the two suffixes at each run's end are kept. Their common length is the
matching statistic there; inside a run it follows from the position to the left, less one, so the run ends alone tell
every repeated byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derrick.llm.common import RollingHash, materialised, slice_hashes, text_buffers, text_pieces, word_bounds

GRAM = 128
PIECE = 1 << 19
INDEX_BYTES = 1 << 19
#: Anchors with more occurrences than this are used only where a window has no other, up to so many of them.
FREQUENT = 1000
MAX_FREQUENT = 100_000
#: The different surroundings of an anchor are split into smaller groups above so many bytes.
GROUP_BYTES = 1 << 20
#: Bytes that stand for a word where passages are measured in words: a mark and 42 bits of the word's hash.
WORD_CODE = 8


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _twice(grams: np.ndarray, least: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last window of each stretch of windows that hold their smallest gram twice."""
    none = np.zeros(width - 1, least.dtype)
    smallest = np.flatnonzero(~_sliding_minimum(~np.concatenate([none, least, none]), width) == grams)
    a, b = smallest[:-1], smallest[1:]
    again = (grams[a] == grams[b]) & (b - a < width)
    return np.maximum(b[again] - width + 1, 0), np.minimum(a[again], len(least) - 1)


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts in pieces of about ``PIECE`` bytes: bytes, first byte of each row in them, row numbers, row positions.

    A longer text comes in several pieces that overlap by one byte less than a window.
    """
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        last = max(int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1, row + 1)
        if last > row + 1 or offsets[last] - offsets[row] <= PIECE:
            rows = np.arange(row, last)
            yield data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], rows, np.zeros(len(rows), int)
        else:
            for start in range(int(offsets[row]), int(offsets[last]) - length + 1, PIECE):
                piece = data[start : min(start + PIECE + length - 1, offsets[last])]
                yield piece, np.array([0, len(piece)]), np.array([row]), np.array([start - offsets[row]])
        row = last


def anchored_windows(column: pa.Array, length: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with the same anchor: anchor, hash of the bytes they cover, row, first window, number of windows
    and whether windows among them may equal each other.

    ``frequent`` holds sorted anchors that count as larger than all others. Its entries are compared without their top
    bit, which marks them in the result.
    """
    width = length - GRAM + 1
    top = np.uint64(1 << 63)
    maybe = np.zeros(1 << 16, bool)
    maybe[(frequent >> np.uint64(47)).astype(np.int64)] = True
    for data, offsets, rows, positions in _pieces(column, length):
        if len(data) < length:
            continue
        rolling = RollingHash(data)
        grams = rolling.grams(GRAM) & ~top
        if len(frequent):
            hit = np.flatnonzero(maybe[(grams >> np.uint64(47)).astype(np.int64)])
            at = np.minimum(np.searchsorted(frequent, grams[hit]), len(frequent) - 1)
            grams[hit[frequent[at] == grams[hit]]] |= top
        least = _sliding_minimum(grams, width)
        periodic = np.zeros(len(least) + 1, np.int64)
        for edge, sign in zip(_twice(grams, least, width), (1, -1), strict=True):
            np.add.at(periodic, edge + (sign < 0), sign)
        periodic = np.concatenate([[0], np.cumsum(np.cumsum(periodic) > 0)])
        starts = np.arange(len(least))
        owner = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + length <= offsets[owner + 1]
        starts, least, owner = starts[inside], least[inside], owner[inside]
        if not len(starts):
            continue
        new = np.flatnonzero(np.concatenate([[True], (starts[1:] != starts[:-1] + 1) | (least[1:] != least[:-1])]))
        sizes = np.diff(np.append(new, len(starts)))
        parts = -(-sizes // width)  # a periodic text has one anchor for long
        new, sizes = np.repeat(new, parts), np.repeat(sizes, parts)
        nth = np.arange(len(new)) - np.repeat(np.cumsum(parts) - parts, parts)
        new, sizes = new + nth * width, np.minimum(sizes - nth * width, width)
        first = starts[new]
        covered = rolling.slices(first, first + sizes + length - 1)
        inner = periodic[first + sizes] > periodic[first]
        yield least[new], covered, rows[owner[new]], first - offsets[owner[new]] + positions[owner[new]], sizes, inner


def _suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order; each suffix ends where its text ends, equal ones go by their position.

    Suffixes are ordered by their first seven bytes, then by twice as many in each round, until no two share a rank or
    the longest text is covered.
    """
    n = len(data)
    left = ends - np.arange(n)
    held = np.zeros(n + 8, np.int64)
    held[:n] = data
    held[:n] += 1
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = (key << 9) | np.where(left > i, held[i : i + n], 0)
    order = np.argsort(key)
    ordered = key[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    known, longest = 7, int(left.max(initial=0))
    while known < longest:
        # Only suffixes that still share their rank are sorted again, within the places they hold.
        places = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(places):
            break
        suffixes = order[places]
        pair = rank[suffixes] * (n + 1) + np.where(left[suffixes] > known, rank[np.minimum(suffixes + known, n - 1)], 0)
        again = np.argsort(pair)
        order[places], pair = suffixes[again], pair[again]
        apart = np.concatenate([[True], pair[1:] != pair[:-1]])
        new[places] = apart
        rank[order[places]] = np.maximum.accumulate(np.where(apart, places, 0)) + 1
        known *= 2
    return np.argsort(rank * n + np.arange(n))


def repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text, the spans that are covered by strings of ``length`` bytes starting at two places of ``texts``."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    limits = np.cumsum(sizes)
    ends = np.repeat(limits, sizes)
    order = _suffix_order(data, ends)
    before = np.where(order == (ends - np.repeat(sizes, sizes))[order], -1, data[order - 1].astype(np.int64))
    run = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    a, b = order[run], order[run + 1]
    room = np.minimum(ends[a] - a, ends[b] - b)
    a, b, room = a[room >= length], b[room >= length], room[room >= length]
    rolling = RollingHash(data)
    same = rolling.slices(a, a + length) == rolling.slices(b, b + length)
    a, b, low, high = a[same], b[same], np.full(same.sum(), length), room[same]
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = rolling.slices(a, a + middle) == rolling.slices(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    begin, end = merged(np.concatenate([a, b]), np.concatenate([a, b]) + np.concatenate([low, low]), ends)
    for x, y, text in zip(begin, end, np.searchsorted(limits, begin, "right"), strict=True):
        shift = limits[text] - sizes[text]
        out[text].append((int(x - shift), int(y - shift)))
    return out


def merged(begin: np.ndarray, end: np.ndarray, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as sorted disjoint ones; touching spans become one, except across the ``ends`` of texts."""
    if not len(begin):
        return begin, end
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = begin[1:] > end[:-1]
    if ends is not None:
        new |= ends[begin[1:]] != ends[begin[:-1]]
    return begin[np.append(True, new)], end[np.append(new, True)]


def _word_codes(column: pa.Array) -> pa.Array:
    """The texts with every word replaced by a code of ``WORD_CODE`` bytes, without white space.

    Only the first byte of a code is the mark, so equal strings of codes have their words at the same places.
    """
    out = []
    for _, data, offsets in text_pieces(column):
        starts, ends, rows = word_bounds(data, offsets)
        hashes = slice_hashes(data, starts, ends)
        codes = np.full((len(hashes), WORD_CODE), ord("~"), np.uint8)
        for i in range(1, WORD_CODE):
            codes[:, i] = ord("0") + ((hashes >> np.uint64(6 * i)) & np.uint64(63)).astype(np.uint8)
        buffers = [None, pa.py_buffer((rows * WORD_CODE).astype(np.int64)), pa.py_buffer(codes)]
        out.append(pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, buffers))
    return pa.concat_arrays(out) if out else pa.array([], pa.large_binary())


def _bytes(column: pa.Array) -> pa.Array:
    return column.cast(pa.large_binary())


def _frequent_anchors(texts: DataFrame, length: int, coded: Callable[[pa.Array], pa.Array]) -> Broadcast:
    """The most frequent anchors, at most ``MAX_FREQUENT``, sorted."""
    none = np.empty(0, np.uint64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, *_ in anchored_windows(coded(batch["text"]), length, none):
                values, counts = np.unique(anchors, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(counts)], names=["h", "n"])

    counted = texts.select("text").mapInArrow(read, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "h").limit(MAX_FREQUENT).collect()
    return texts.sparkSession.sparkContext.broadcast(np.sort(np.array([r["h"] for r in rows], np.uint64)))


def _split_part(part: bytes, begin: int, end: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """The windows of ``part``, all around its bytes ``begin`` to ``end``, in two halves that each have more in common.

    Every window reaches half of its other bytes or more to the left or to the right of the common ones; those are common
    to its half. Yields the half's first and last window and its common bytes.
    """
    step = (length - (end - begin) + 1) // 2
    last, cut = len(part) - length, begin - step
    if cut >= 0:
        yield 0, min(cut, last), cut, end
    if cut < last:
        yield max(cut + 1, 0), last, begin, end + step


def _anchor_places(part: bytes, anchor: int, length: int) -> Iterator[tuple[int, int, int]]:
    """The windows of ``part`` by the first place of their anchor: first and last window, and the place."""
    low = np.uint64((1 << 63) - 1)
    grams = RollingHash(np.frombuffer(part, np.uint8)).grams(GRAM) & low
    first, last = 0, len(part) - length
    for place in np.flatnonzero(grams == (np.int64(anchor).astype(np.uint64) & low)).tolist():
        if first <= min(place, last):
            yield first, min(place, last), place
            first = place + 1


def split_groups(parts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Split the groups of ``parts`` (h, n, text_key, at, part) until each has at most ``GROUP_BYTES``.

    Equal windows have their anchor at the same place, and so the same bytes beside it. Each round names a group by more
    of these bytes, half of those that are left, so a group ends as one window at the latest. Returns the parts of groups
    that still have to be searched, and the spans (text_key, begin, end) of parts found to repeat as a whole.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for h, n, key, at, part, begin, end in zip(*(batch[c].to_pylist() for c in held), strict=True):
                if begin is None:
                    places = [(a, b, place - a, place - a + GRAM) for a, b, place in _anchor_places(part, h, length)]
                else:
                    places = [(0, len(part) - length, begin, end)]
                for first, last, begin, end in places:
                    around = part[first : last + length]
                    for a, b, x, y in _split_part(around, begin, end, length):
                        names = (_name(around[x:y]), n, key, at + first + a, around[a : b + length], x - a, y - a)
                        rows.append((*names, _name(names[4])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=[*held, "c"])

    held = ["h", "n", "text_key", "at", "part", "begin", "end"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    large = parts.withColumns({"begin": F.lit(None).cast("long"), "end": F.lit(None).cast("long")})
    small, spans = [], []
    while True:
        halves = materialised(
            large.select(held).mapInArrow(
                split, "h long, n long, text_key long, at long, part binary, begin long, end long, c long"
            ),
            "anchor-halves",
        )
        one = F.min(F.struct("text_key", "at")).alias("one")
        kinds = halves.groupBy("h", "c").agg(F.sum("n").alias("copies"), one, F.first(F.length("part")).alias("size"))
        whole = halves.join(kinds.where("copies > 1").select("h", "c"), ["h", "c"], "left_semi")
        spans.append(whole.select("text_key", F.col("at").alias("begin"), (F.col("at") + F.length("part")).alias("end")))
        sizes = kinds.groupBy("h").agg(F.count("*").alias("kinds"), F.sum("size").alias("bytes")).where("kinds > 1")
        asked = kinds.join(sizes.select("h", "bytes"), "h").select("h", "c", "copies", "one.*", "bytes")
        left = halves.drop("n").join(asked, ["h", "c", "text_key", "at"]).withColumnRenamed("copies", "n")
        left = materialised(left, "anchor-groups")
        small.append(left.where(F.col("bytes") <= GROUP_BYTES).select(parts.columns))
        large = left.where(F.col("bytes") > GROUP_BYTES)
        if large.isEmpty():
            return reduce(DataFrame.unionAll, small), reduce(DataFrame.unionAll, spans)


def _name(data: bytes) -> int:
    """A 64-bit hash of a byte string."""
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def repeated_passages(
    texts: DataFrame, length: int, coded: Callable[[pa.Array], pa.Array] = _bytes
) -> DataFrame:
    """All spans of ``texts`` (text_key, text) that a repeated string of ``length`` bytes covers: text_key, begin, end.

    ``coded`` turns texts into the byte strings that are searched, inside the tasks that read them.
    Rows with the same text_key have the same text, and count as many times as they occur.
    """
    frequent = _frequent_anchors(texts, length, coded)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            windows = anchored_windows(coded(batch["text"]), length, frequent.value)
            for anchors, covered, rows, first, sizes, inner in windows:
                columns = (anchors.astype(np.int64), covered.astype(np.int64), keys[rows], first, sizes, inner)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=names)

    names = ["h", "c", "text_key", "at", "windows", "inner"]
    found = texts.select("text_key", "text").mapInArrow(
        read, "h long, c long, text_key long, at long, windows long, inner boolean"
    )
    # Copies of a text are one row from here on, and anchors that occur once go before anything else is done.
    held = F.sum("n").over(Window.partitionBy("h"))
    runs = found.groupBy(*names).agg(F.count("*").alias("n")).withColumn("held", held)
    runs = materialised(runs.where("held > 1 OR inner").drop("held"), "anchors")
    kinds = runs.groupBy("h", "c").agg(
        F.sum("n").alias("n"), F.min(F.struct("text_key", "at", "windows")).alias("one"), F.max("inner").alias("inner")
    )
    end = F.col("at") + F.col("windows") + (length - 1)
    whole = runs.join(kinds.where("n > 1").select("h", "c"), ["h", "c"], "left_semi")
    whole = whole.select("text_key", F.col("at").alias("begin"), end.alias("end"))

    size = F.sum(F.col("one.windows") + (length - 1))
    several = kinds.groupBy("h").agg(F.count("*").alias("kinds"), F.max("inner").alias("inner"), size.alias("bytes"))
    several = several.where("kinds > 1 OR inner").select("h", (F.col("bytes") > GROUP_BYTES).alias("large"))
    several = materialised(several, "anchor-sizes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["text_key"], coded(batch["text"]), batch["asked"]
            for key, text, wanted in zip(*(c.to_pylist() for c in columns), strict=True):
                rows = [(w["h"], w["n"], key, w["at"], text[w["at"] : w["at"] + w["windows"] + length - 1]) for w in wanted]
                yield pa.RecordBatch.from_pydict(dict(zip(cuts.names, zip(*rows, strict=True), strict=True)), schema=cuts)

    cuts = pa.schema([*((c, pa.int64()) for c in ("h", "n", "text_key", "at")), ("part", pa.binary())])

    def surroundings(anchors: DataFrame) -> DataFrame:
        asked = kinds.join(anchors, "h", "left_semi").select("h", "n", "one.*")
        asked = asked.groupBy("text_key").agg(F.collect_list(F.struct("h", "n", "at", "windows")).alias("asked"))
        return texts.join(asked, "text_key").select("text_key", "text", "asked").mapInArrow(
            cut, "h long, n long, text_key long, at long, part binary"
        )

    parts, large = surroundings(several.where("NOT large")), several.where("large")
    if not large.isEmpty():
        split, repeated = split_groups(surroundings(large).dropDuplicates(["h", "text_key", "at"]), length)
        parts, whole = parts.unionAll(split), whole.unionAll(repeated)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = {}, 0, None
        for batch in batches:
            for h, n, key, at, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if h != last and size >= INDEX_BYTES:
                    yield search(held)
                    held, size = {}, 0
                last = h
                if (key, at) not in held:  # copies of a text send the same part
                    held[key, at] = (n, part)
                    size += len(part)
        if held:
            yield search(held)

    def search(held: dict) -> pa.RecordBatch:
        spans = repeated_spans([part for _, part in held.values()], length)
        rows = [(key, at + a, at + b) for (key, at), own in zip(held, spans, strict=True) for a, b in own]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["text_key", "begin", "end"])

    ordered = parts.repartition("h").sortWithinPartitions("h")
    return whole.unionAll(ordered.mapInArrow(index, "text_key long, begin long, end long"))


def _character_spans(text: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of UTF-8 bytes without the characters that they cover in part."""

    def inside(at: int) -> bool:
        return at < len(text) and text[at] & 0xC0 == 0x80

    rows = []
    for a, b in zip(begin, end, strict=True):
        while inside(a):
            a += 1
        while inside(b):
            b -= 1
        if a < b:
            rows.append((a, b))
    return tuple(np.array(rows, np.int64).reshape(-1, 2).T)


def _spans_of_words(text: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes from the first to the last word that each span of word codes covers whole."""
    starts, ends, _ = word_bounds(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    return starts[-(-begin // WORD_CODE)], ends[end // WORD_CODE - 1]


def without_repeats(
    documents: DataFrame, length: int = 400, whole_characters: bool = False, words: int | None = None
) -> DataFrame:
    """``documents`` with every repeated passage cut out of their texts.

    A byte goes if a string of ``length`` bytes (UTF-8) that covers it also starts anywhere else, in the same document or
    another; overlapping ones count, and all are judged on the input. New columns, which replace existing ones of the same
    name: kept (binary, the remaining bytes), n_bytes, n_removed, n_spans (maximal runs removed). NULL texts count as
    empty. With ``whole_characters``, a character that is repeated only in part stays, so that what is kept is valid
    UTF-8. Texts are compared by 64-bit hashes.

    With ``words``, passages are measured in words (runs free of ASCII white space) instead of bytes: a word goes if a run
    of so many words that covers it also starts anywhere else, whatever white space stands between them.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    spans = repeated_passages(texts, words * WORD_CODE, _word_codes) if words else repeated_passages(texts, length)
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    spans = materialised(spans, "repeats")
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    joined = keyed.join(spans, "text_key", "left")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(text, spans):
        import pandas as pd

        rows = []
        for t, own in zip(text, spans, strict=True):
            t = t.encode()
            begin, end = (np.array([s[c] for s in own], np.int64) for c in ("begin", "end")) if own is not None else ([], [])
            begin, end = merged(begin, end)
            if words and len(begin):
                begin, end = _spans_of_words(t, begin, end)
            if whole_characters:
                begin, end = _character_spans(t, begin, end)
            kept = b"".join(t[a:b] for a, b in zip([0, *end], [*begin, len(t)], strict=True))
            rows.append((kept, len(t), len(t) - len(kept), len(begin)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    out = joined.select("row", cut("text", "spans").alias("cut"))
    return out.select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in new], *[F.col("cut")[c].alias(c) for c in new])
