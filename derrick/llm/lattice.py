"""Encoding and decoding text with the pieces of a SentencePiece model, as relational steps.

Texts are cut into words, and each distinct word is encoded once: its substrings are joined to the table of pieces, the
matches form a lattice of edges, and folding over its positions finds the path with the highest sum of scores. Texts are
then written word by word: frequent words from a broadcast table, the others by a join. Characters without a piece are
written as bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.llm.common import materialised

SPACE = "▁"
#: A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: What every piece of a byte-pair model costs on top of its rank, so that fewer pieces win.
PIECE_COST = 1e6
TOKENS = re.compile(r"\n[^ \n]*| +[^ \n]*")
#: Letters, digits and other signs never share a piece. A longer run is cut, so that a lattice stays small.
WORDS = re.compile(rf"{SPACE}{{0,16}}(?:[^\W\d_]{{1,240}}|\d{{1,240}}|(?:[^\w{SPACE}]|_){{1,240}})|{SPACE}{{1,240}}")
#: Words whose lattices one task builds.
LATTICE_WORDS = 25_000
#: Different tokens that a task keeps in memory, and documents it writes at once.
HELD_TOKENS = 500_000
WRITTEN_ROWS = 1000


def read_pieces(spark: SparkSession, model_file: str) -> DataFrame:
    """The table of pieces of a model: piece_id, piece, score, byte (the byte's value for byte pieces, else NULL).

    The scores of a byte-pair model are merge ranks, whole numbers from 0 down, and no log probabilities: their sum would
    favour many frequent short pieces. With such scores the path with the fewest pieces wins, then the one with the
    highest sum. That is close to merging in order of rank, but not always the same.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((i, None, 0.0, int(piece[3:5], 16)))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rows.append((i, piece, model.get_score(i), None))
    if all(score == int(score) for _, _, score, _ in rows):
        rows = [(i, piece, score - PIECE_COST, byte) for i, piece, score, byte in rows]
    return spark.createDataFrame(rows, "piece_id int, piece string, score double, byte int")


def tokens_of(text: str) -> list[str]:
    """``text`` cut before every run of spaces and every line end.

    A token stands for a space and its own letters, unless it starts with a line end.
    """
    spaced = text.replace("\n", " \n")
    if "  " not in spaced:
        return spaced.split(" ") if text else []
    return [t.removeprefix(" ") for t in TOKENS.findall(" " + text)]


def words_of(token: str) -> list[str]:
    """The words of a token with spaces made visible: runs of letters, of digits and of other signs."""
    return WORDS.findall((token if token.startswith("\n") else " " + token).replace(" ", SPACE))


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in the texts of ``documents``: word, n. Tasks add up their own words first."""

    def added(tokens: Counter) -> pa.RecordBatch:
        words: Counter = Counter()
        for token, n in tokens.items():
            for word in words_of(token):
                words[word] += n
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(tokens_of(text.as_py() or ""))
                if len(held) >= HELD_TOKENS:
                    yield added(held)
                    held.clear()
        yield added(held)

    return documents.select("text").mapInArrow(read, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """The best sequence of pieces for each ``word`` (at most 65,535 characters) of ``words``, which has every word once: word, ids.

    The table of pieces is broadcast; its size is that of the vocabulary. Equal paths are settled by the longer last piece.
    """
    limits = pieces.agg(F.max(F.length("piece")), F.min(F.when(F.col("score") > -1e8, F.col("score")))).first()
    longest, worst = limits[0] or 1, (limits[1] or 0.0) - UNKNOWN_PENALTY
    known = F.broadcast(pieces.where("piece IS NOT NULL").select("piece", "piece_id", "score"))

    # A word has some fifty edges: the number of tasks follows from the number of words, not from their size.
    tasks = words.count() // LATTICE_WORDS + 1
    starts = words.select("word").repartition(tasks, "word").select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("a"))
    reach = F.least(F.lit(longest), F.length("word") - F.col("a") + 1)
    spans = starts.select("word", "a", F.explode(F.sequence(F.lit(1), reach)).alias("n"))
    spans = spans.withColumn("piece", F.substr("word", F.col("a"), F.col("n")))
    found = spans.join(known, "piece", "left").where("piece_id IS NOT NULL OR n = 1")
    # An edge is one number, which sorts by end, then by begin; its last 31 bits are its piece plus one, or 0 for none.
    edge = (
        F.shiftleft((F.col("a") + F.col("n") - 1).cast("long"), 47)
        + F.shiftleft((F.col("a") - 1).cast("long"), 31)
        + F.coalesce(F.col("piece_id") + 1, F.lit(0))
    )
    edges = found.select("word", F.struct(edge.alias("edge"), F.coalesce("score", F.lit(worst)).alias("score")).alias("edge"))
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    # nodes[i]: the best way to the i-th character, as its score and its pieces. Edges come by their end, so a node is
    # final before an edge leaves it. A character without a piece stands as minus its place in the word.
    first = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))

    def step(nodes: Column, edge: Column) -> Column:
        end = F.shiftright(edge["edge"], 47).cast("int")
        piece = edge["edge"].bitwiseAND(0x7FFFFFFF).cast("int") - 1
        before = F.get(nodes, F.shiftright(edge["edge"], 31).bitwiseAND(0xFFFF).cast("int"))
        score = before["score"] + edge["score"]
        way = F.struct(score.alias("score"), F.array_append(before["ids"], F.when(piece < 0, -end).otherwise(piece)).alias("ids"))
        return (
            F.when(F.size(nodes) == end, F.array_append(nodes, way))
            .when(score > F.get(nodes, end)["score"], F.array_append(F.slice(nodes, F.lit(1), end), way))
            .otherwise(nodes)
        )

    path = F.element_at(F.aggregate("edges", first, step), -1)["ids"]
    # The 256 byte pieces stand in order of their values.
    byte_ids = [r[0] for r in pieces.where("byte IS NOT NULL").orderBy("byte").select("piece_id").collect()]

    def spelled(piece: Column) -> Column:
        if len(byte_ids) < 256:
            return F.array(F.greatest(piece, F.lit(-1)))
        letter = F.hex(F.encode(F.substr("word", -piece, F.lit(1)), "utf-8"))
        each = F.transform(
            F.sequence(F.lit(1), F.length(letter), F.lit(2)),
            lambda i: F.conv(F.substr(letter, i, F.lit(2)), 16, 10).cast("int") + byte_ids[0],
        )
        return F.when(piece >= 0, F.array(piece)).otherwise(each)

    whole = F.when(F.array_min("path") >= 0, F.col("path")).otherwise(F.flatten(F.transform("path", spelled)))
    return lattice.select("word", path.alias("path")).select("word", whole.alias("ids"))


class _TokenIds(dict):
    """The ids of tokens as bytes, or their words where one of them is not among the known ones; starts anew when full."""

    def __init__(self, words: dict[str, bytes]):
        super().__init__()
        self.words = words

    def __missing__(self, token: str) -> bytes | list[str]:
        if len(self) >= HELD_TOKENS:
            self.clear()
        words = words_of(token)
        found = [self.words.get(word) for word in words]
        held = self[token] = words if None in found else b"".join(found)
        return held


def encode(documents: DataFrame, pieces: DataFrame, frequent_words: int = 200_000) -> DataFrame:
    """The piece ids of every document (doc_id, text): doc_id, ids. Empty and NULL texts have none.

    The encodings of the ``frequent_words`` most frequent words are broadcast, so no frequent word is ever shuffled. Only
    the other words of a document are looked up by a join, each once.
    """
    counts = materialised(word_counts(documents), "word-counts")
    known = materialised(encode_words(counts, pieces), "encoded-words")
    frequent = counts.orderBy(F.desc("n"), "word").limit(frequent_words).select("word")
    rows = known.join(F.broadcast(frequent), "word").toArrow()
    table = {w: np.array(ids, np.int32).tobytes() for w, ids in zip(rows["word"].to_pylist(), rows["ids"].to_pylist(), strict=True)}
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _TokenIds(shared.value)
        for batch in batches:
            keys, words = [], []
            for key, text in zip(batch["row_key"].to_pylist(), batch["text"], strict=True):
                cut = [ids for t in tokens_of(text.as_py()) if type(ids := tokens[t]) is list]
                own = {w for ids in cut for w in ids if w not in shared.value}
                keys += [key] * len(own)
                words += own
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(words, pa.string())], names=["row_key", "word"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        tokens = _TokenIds(words)
        for batch in batches:
            for start in range(0, len(batch), WRITTEN_ROWS):
                part = batch.slice(start, WRITTEN_ROWS)
                texts = []
                for text, found in zip(part["text"], part["found"].to_pylist(), strict=True):
                    own = {f["word"]: np.array(f["ids"], np.int32).tobytes() for f in found or ()}
                    held = [tokens[t] for t in tokens_of(text.as_py())]
                    texts.append(b"".join(i if type(i) is bytes else b"".join(words.get(w) or own[w] for w in i) for i in held))
                ends = np.cumsum([0, *(len(t) // 4 for t in texts)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(texts), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))  # rows with equal keys have equal words
    asked = keyed.select("row_key", "text").mapInArrow(ask, "row_key long, word string")
    found = asked.join(known, "word").groupBy("row_key").agg(F.collect_set(F.struct("word", "ids")).alias("found"))
    return keyed.join(found, "row_key", "left").select("doc_id", "text", "found").mapInArrow(write, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """The text of each row's ``ids`` in a new column ``text``, without the space that encoding puts in front.

    The table of pieces is broadcast. Byte sequences that are not UTF-8 come back with replacement characters.
    """
    spelled = {
        r["piece_id"]: bytes([r["byte"]]) if r["piece"] is None else r["piece"].replace(SPACE, " ").encode()
        for r in pieces.select("piece_id", "piece", "byte").collect()
    }
    shared = encoded.sparkSession.sparkContext.broadcast(spelled)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        table = shared.value
        return pd.Series([b"".join(map(table.__getitem__, i.tolist())).decode(errors="replace")[1:] for i in ids], dtype=object)

    return encoded.withColumn("text", text("ids"))
