"""Counting word pieces without building them.

A word is cut greedily into the longest pieces of a vocabulary. The automaton is a trie of the pieces whose states carry
a failure link and the number of pieces that are complete once it is taken, so a word's count takes time linear in its
length.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ends every word, so that pieces for the end of a word match there only.
WORD_END = 256
WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
CACHED_WORDS = 1 << 19


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary file as bytes; a piece for the end of a word ends with ``WORD_END``."""
    letters = _byte_letters()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    out = []
    for piece in vocabulary:
        body = piece.removesuffix(word_end)
        ended = (WORD_END,) if body and body != piece else ()
        out.append((*(letters[c] for c in (body or piece)), *ended))
    return out


class PieceCounter:
    """The automaton over a list of pieces (sequences of small numbers)."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.steps: dict[int, int] = {}  # state * 512 + symbol -> state; 0 is the start
        whole, children = {0: False}, {0: []}
        for piece in pieces:
            state = 0
            for symbol in piece:
                key = state * 512 + symbol
                if key not in self.steps:
                    new = self.steps[key] = len(whole)
                    whole[new], children[new] = False, []
                    children[state].append((symbol, new))
                state = self.steps[key]
            whole[state] = state != 0
        self.fail: list[int] = [-1] * len(whole)
        self.done: list[int] = [0] * len(whole)
        waiting = deque([0])
        while waiting:
            state = waiting.popleft()
            for symbol, new in children[state]:
                waiting.append(new)
                if whole[new]:
                    self.fail[new], self.done[new] = 0, 1
                    continue
                at, count = self.fail[state], self.done[state]
                while at >= 0 and at * 512 + symbol not in self.steps:
                    count += self.done[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[new], self.done[new] = self.steps[at * 512 + symbol], count
        self.whole = whole

    def _count_ended(self, word: bytes) -> int:
        """As ``count``, where no piece may leave the word end alone: the last letters are cut again together with it."""
        symbols, at, total = (*word, WORD_END), 0, 0
        while at < len(symbols):
            state, longest = 0, at
            for i in range(at, len(symbols)):
                state = self.steps.get(state * 512 + symbols[i])
                if state is None:
                    break
                if self.whole[state] and i != len(word) - 1:
                    longest = i + 1
            if longest == at:
                return 1
            at, total = longest, total + 1
        return total

    def count(self, word: bytes) -> int:
        """The number of pieces of ``word``; a word that the pieces can't make up counts as one."""
        steps, fail, done = self.steps, self.fail, self.done
        state = total = 0
        for symbol in (*word, WORD_END):
            while (new := steps.get(state * 512 + symbol)) is None:
                total += done[state]
                state = fail[state]
                if state < 0:
                    return self._count_ended(word) if symbol == WORD_END else 1
            state = new
        while state:
            total += done[state]
            state = fail[state]
            if state < 0:
                return 1
        return total


class _WordCounts(dict):
    """Counts of words seen before; starts anew when it is full."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self.counter.count(word.encode())
        return count


def token_counts(documents: DataFrame, pieces: list[tuple[int, ...]]) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, n_words and n_tokens.

    Texts are lower-cased and cut into contractions, runs of letters, single digits and runs of other signs; white space
    is dropped. NULL texts and texts of white space have no tokens. The vocabulary is broadcast; its size does not depend
    on the documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordCounts(PieceCounter(shared.value))
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                found = WORDS.findall((text.as_py() or "").lower())
                words.append(len(found))
                tokens.append(sum(map(known.__getitem__, found)))
            columns = [batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(read, "doc_id long, n_words long, n_tokens long")
