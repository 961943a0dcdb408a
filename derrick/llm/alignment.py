"""How the tokens of one tokenizer correspond to those of another, over a whole corpus.

Both cut the same bytes, so their tokens fall into the smallest groups that end at a common offset. The two lists of token
ends are compared at a fixed shift between their indexes: while tokens match one to one the shift stays the same, and
doubling steps jump over the stretch. Where they differ, the group is resolved token by token and the shift changes.

The tokens that end a group form a link. How often each pair of ids is linked is counted over all documents; the frequent
pairs, whose number is bounded, are then looked up inside the tasks and only the links of rare pairs are joined.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from derrick.llm.common import materialised
from derrick.llm.tokens import _byte_letters

#: How the byte-level vocabulary cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are cut in front of a space that follows a word; neither tokenizer has tokens across such a place.
TEXT_CHARS = 1 << 12
BREAK = re.compile(r"(?<=\S) ")
#: The fast splitter runs out of stack on longer runs of white space.
LONG_SPACE = re.compile(r"\s{4096}")
#: A pair with at least this share of all links is frequent, so there are at most so many.
FREQUENT_PAIRS = 1 << 19
#: Tokens compared one by one before the steps double.
SINGLE_STEPS = 8
#: Links of one row of the intermediate table, links held before they are written, and pairs held before theirs are.
ROW_LINKS = 256
HELD_LINKS = 1 << 19
HELD_PAIRS = 1 << 20

_DOCUMENT = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]


def read_byte_vocabulary(path: str) -> str:
    """A byte-level vocabulary file, whose ids must follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    model = json.loads(vocabulary)["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if [model["vocab"][a + b] for a, b in merges] != list(range(256, 256 + len(merges))):
        raise ValueError(f"the ids of {path} don't follow the order of its merges")
    return vocabulary


def _byte_tokens(vocabulary: str) -> dict[bytes, int]:
    letters, model = _byte_letters(), json.loads(vocabulary)["model"]
    merged = 256 + len(model["merges"])
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if i < merged}


def read_piece_model(path: str) -> bytes:
    """A SentencePiece model file, none of whose pieces may hold a space after another letter."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.get_piece_size())):
        raise ValueError(f"{path} has pieces that reach over the end of a word")
    return model


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    out = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        out.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    return out


def one_to_one(ends_a: list[int], ends_b: list[int], i: int, j: int) -> int:
    """How many tokens from ``i`` and ``j`` on end together, one by one."""
    last = min(len(ends_a) - i, len(ends_b) - j)
    run = 1
    while run < last and ends_a[i + run] == ends_b[j + run]:
        run += 1
        if run == SINGLE_STEPS:
            break
    else:
        return run
    step = SINGLE_STEPS
    while ends_a[i + run : i + run + step] == ends_b[j + run : j + run + step] and run < last:
        run += step
        step *= 2
    while step > 1:
        step //= 2
        if ends_a[i + run : i + run + step] == ends_b[j + run : j + run + step]:
            run += step
    return min(run, last)


def groups(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """The smallest groups of tokens that end together, as index ranges (from, to) of both sides.

    Ends ascend and close with the same one. A stretch of one-to-one groups comes as one range, equally long on both
    sides; every other range is one group.
    """
    i = j = 0
    while i < len(ends_a):
        if ends_a[i] == ends_b[j]:
            run = one_to_one(ends_a, ends_b, i, j)
            yield i, i + run, j, j + run
            i, j = i + run, j + run
            continue
        to_i, to_j = i, j
        while (a := ends_a[to_i]) != (b := ends_b[to_j]):
            if a < b:
                to_i += 1
            else:
                to_j += 1
        yield i, to_i + 1, j, to_j + 1
        i, j = to_i + 1, to_j + 1


class _Aligner:
    """Both tokenizers, and what they make of one text."""

    def __init__(self, vocabulary: str, model: bytes):
        tokens = _byte_tokens(vocabulary)
        self.vocabulary = vocabulary
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * len(tokens)
        for token, i in tokens.items():
            self.bytes_a[i] = token
        self.bytes_b = _piece_bytes(self.pieces)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in s], np.int64) for s in (self.bytes_a, self.bytes_b))
        # Ids as they are written at the end of a group.
        self.names_a = [f"{i}|" for i in range(len(self.bytes_a))]
        self.names_b = [f"{i};" for i in range(len(self.bytes_b))]

    def _byte_level_ids(self, text: str) -> list[int]:
        if not LONG_SPACE.search(text):
            return self.byte_level.encode_ordinary(text)
        slower = Tokenizer.from_str(self.vocabulary)
        slower.encode_special_tokens = True
        return slower.encode(text, add_special_tokens=False).ids

    def align(self, text: str) -> tuple[int, int, np.ndarray, np.ndarray, str] | None:
        """Tokens of each side, the linked ids, and the digest of the groups; None if the tokens don't make up the text."""
        n_a, n_b, linked_a, linked_b, digest, at = 0, 0, [], [], hashlib.sha256(), 0
        while at <= len(text):
            cut = BREAK.search(text, at + TEXT_CHARS)
            end = cut.start() if cut else len(text)
            part = text[at:end]
            # The space in front of each part is that before the text, or the one at which it was cut.
            whole = (" " + part).encode()
            a, b = self._byte_level_ids(" " + part), self.pieces.encode(part, num_threads=1)
            ids_a, ids_b = np.array(a, np.int32), np.array(b, np.int32)
            ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]).tolist(), np.cumsum(self.sizes_b[ids_b]).tolist()
            if ends_a[-1] != len(whole) or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                return None
            names_a, names_b = list(map(self.names_a.__getitem__, a)), list(map(self.names_b.__getitem__, b))
            closes_a, closes_b = np.ones(len(a), bool), np.ones(len(b), bool)
            written = []
            for i, to_i, j, to_j in groups(ends_a, ends_b):
                if ends_a[i] == ends_b[j]:
                    both = [""] * (2 * (to_i - i))
                    both[::2], both[1::2] = names_a[i:to_i], names_b[j:to_j]
                    written += both
                else:
                    closes_a[i : to_i - 1] = closes_b[j : to_j - 1] = False
                    written.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])) + ";")
            digest.update("".join(written).encode()[: None if cut else -1])
            n_a, n_b = n_a + len(a), n_b + len(b)
            linked_a.append(ids_a[closes_a])
            linked_b.append(ids_b[closes_b])
            at = end + 1
        return n_a, n_b, np.concatenate(linked_a), np.concatenate(linked_b), digest.hexdigest()


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The links of a batch, each as one number."""
    a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in "ab")
    return a << 32 | b


class _PairCounts:
    """How often each pair was linked in the documents seen so far."""

    def __init__(self):
        self.pairs, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, pairs: np.ndarray) -> None:
        pairs, counts = np.unique(pairs, return_counts=True)
        self.pairs, place = np.unique(np.concatenate([self.pairs, pairs]), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, counts])).astype(np.int64)


def _aligned(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Three kinds of rows, written in one pass over the texts: documents, their links in short lists, and pair counts.

    Columns of other kinds are NULL. Pairs are counted per task here, so they may come several times.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))
    types = {"groups_sha256": pa.string(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}
    schema = pa.schema([(c, types.get(c, pa.int64())) for c in [*_DOCUMENT, "a", "b", "pair", "n"]])

    def batch_of(**columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    def link_rows(rows: list[int], links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        sizes = np.array([len(a) for a, _ in links])
        lists = -(-sizes // ROW_LINKS)
        within = np.arange(lists.sum()) - np.repeat(np.cumsum(lists) - lists, lists)
        starts = np.repeat(np.cumsum(sizes) - sizes, lists) + within * ROW_LINKS
        offsets = pa.array(np.append(starts, sizes.sum()), pa.int32())
        a, b = (pa.ListArray.from_arrays(offsets, np.concatenate(side)) for side in zip(*links))
        return batch_of(row=pa.array(np.repeat(rows, lists), pa.int64()), a=a, b=b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tokens come in long lists without cycles; looking for cycles in them takes a third of the time.
        gc.disable()
        try:
            yield from aligned_batches(batches)
        finally:
            gc.enable()

    def aligned_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = _Aligner(*shared.value), _PairCounts()
        for batch in batches:
            found, rows, links, held = [], [], [], 0
            for number, (row, doc_id, text) in enumerate(zip(*batch.columns), 1):
                text = text.as_py()
                aligned = aligner.align(text) if text else None
                n_a, n_b, a, b, digest = aligned or (0, 0, (), (), "")
                found.append((row.as_py(), doc_id.as_py(), n_a, n_b, len(a), digest))
                if aligned:
                    rows.append(row.as_py())
                    links.append((a, b))
                    held += len(a)
                if links and (held >= HELD_LINKS or number == len(batch)):
                    written = link_rows(rows, links)
                    seen.add(_links(written))
                    yield written
                    rows, links, held = [], [], 0
            if found:
                yield batch_of(**{c: pa.array(x, schema.field(c).type) for c, x in zip(_DOCUMENT, zip(*found))})
            if len(seen.pairs) >= HELD_PAIRS:
                yield batch_of(pair=pa.array(seen.pairs), n=pa.array(seen.counts))
                seen = _PairCounts()
        if len(seen.pairs):
            yield batch_of(pair=pa.array(seen.pairs), n=pa.array(seen.counts))

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    sql = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, pair long, n long"
    return materialised(numbered.mapInArrow(run, sql), "token-links")


def align_tokens(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Align the tokens of ``documents`` (doc_id, text) under a byte-level vocabulary (a) and a SentencePiece model (b).

    ``vocabulary`` and ``model`` come from :func:`read_byte_vocabulary` and :func:`read_piece_model`. Each text is read with
    a space in front, as the model adds it; names of special tokens in a text are ordinary text. A text that is NULL, empty
    or not made up by the tokens of both sides (one that holds the model's own sign for a space) has no tokens. Repeated rows
    are documents of their own; other columns are ignored.

    Columns: doc_id; ``n_a`` and ``n_b``, the tokens; ``n_groups``, the smallest groups that start and end together;
    ``n_links``, the pairs of tokens that end together; ``n_best``, those whose pair of ids is linked most often in all
    documents among the pairs of its second id; ``count_sum``, how often the pairs are linked, summed over the links;
    ``groups_sha256``, the digest of the groups written as ``a1,a2|b1;a3|b2,b3``, empty without tokens.
    """
    aligned = _aligned(documents, vocabulary, model)
    counts = aligned.where("n IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    counts = materialised(counts.withColumn("best", F.col("n") == F.max("n").over(of_b)), "token-pairs")
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * FREQUENT_PAIRS >= total
    frequent = counts.where(is_frequent).toPandas().sort_values("pair")
    shared = documents.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        # Looking up a pair that isn't known leads to the last entry, which counts nothing.
        known = np.append(known, np.int64(-1))
        n, best = np.append(n, 0), np.append(best, False).astype(np.int64)
        for batch in batches:
            if not len(batch):
                continue
            pairs = _links(batch)
            starts = np.append(0, np.cumsum(pc.list_value_length(batch.column("a")).to_numpy()))
            at = np.searchsorted(known[:-1], pairs)
            rare = known[at] != pairs
            at[rare] = len(known) - 1
            totals = [pa.array(np.add.reduceat(x[at], starts[:-1])) for x in (n, best)]
            others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[starts], pa.int32()), pairs[rare])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *totals, others], names=["row", "count_sum", "n_best", "pairs"])

    links = aligned.where("a IS NOT NULL").select("row", "a", "b")
    found = materialised(links.mapInArrow(run, "row long, count_sum long, n_best long, pairs array<long>"), "link-counts")
    rare = found.select("row", F.explode("pairs").alias("pair")).join(counts.where(~is_frequent), "pair")
    rare = rare.select("row", F.col("n").alias("count_sum"), F.col("best").cast("long").alias("n_best"))
    parts = aligned.where("n_a IS NOT NULL").select(_DOCUMENT).unionByName(found.drop("pairs"), True).unionByName(rare, True)
    sums = parts.groupBy("row").agg(
        *[F.max(c).alias(c) for c in _DOCUMENT[1:]],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
    )
    return sums.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
