"""Finding credentials in texts by the format of those already known.

Patterns find credentials that give themselves away: assignments to a telling name, access keys with their prefix, long
hexadecimal strings. What they find is the labelled sample from which one probabilistic automaton per kind is inferred: the
strings make up a prefix tree, and states whose futures don't differ statistically are merged (the ALERGIA method). One
more automaton is inferred from strings that no pattern marks. Every other string of the texts is then scored: it is
reported when it is about as likely as known credentials of a kind, and much likelier than as an ordinary string.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of credentials, in the order of spans that start together.
KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: Every assignment holds one of these.
TELLING = ("passw", "secret", "token", "api")
ASSIGNED_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What may be a credential by its format alone.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
SYMBOLS = 68  # those of candidates, and the end

#: Strings of each kind, chosen by a hash, from which its automaton is inferred. Longer strings are only scored.
SAMPLE = 2_000
SAMPLE_CHARS = 256
#: The chance that two states that behave alike are kept apart.
ALPHA = 0.05
#: A string is reported when it is 2 to this power likelier as a credential.
MARGIN_BITS = 16.0
#: It may be less likely than nearly all known credentials of its kind by so many bits a symbol.
TYPICAL_BITS = 0.5
#: What an unseen symbol counts.
UNSEEN = 0.05


def known_spans(text: str) -> list[tuple[int, int, int, int]]:
    """The matches of all patterns, by start and kind: (start, number of the kind, end, start of the credential)."""
    spans = []
    low = text.lower()
    if any(word in low for word in TELLING):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    for kind, pattern in (1, ACCESS), (2, HEX):
        spans += [(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(spans)


def other_candidates(text: str, spans: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, str]]:
    """Start and text of the strings that look like credentials and touch none of ``spans``."""
    at, reached = 0, 0
    for found in CANDIDATE.finditer(text):
        value = found[0].lstrip(".-")
        start = found.end() - len(value)
        value = value.rstrip(".-")
        while at < len(spans) and spans[at][0] < start + len(value):
            reached = max(reached, spans[at][2])
            at += 1
        if reached <= start and len(value) >= ASSIGNED_CHARS:
            yield start, value


class Automaton:
    """A probabilistic automaton: per state the strings that pass and end there, and per symbol how many go where."""

    def __init__(self):
        self.passed, self.ended = [0], [0]
        self.typical = 0.0  # bits a symbol that 95 % of the sample reach
        self.steps: list[dict[str, list[int]]] = [{}]  # symbol -> [strings, next state]

    def add(self, text: str) -> None:
        """Put a string into the prefix tree."""
        state = 0
        for symbol in text:
            self.passed[state] += 1
            step = self.steps[state].setdefault(symbol, [0, len(self.steps)])
            if not step[0]:
                self.passed.append(0)
                self.ended.append(0)
                self.steps.append({})
            step[0] += 1
            state = step[1]
        self.passed[state] += 1
        self.ended[state] += 1

    def _alike(self, a: int, b: int, alpha: float) -> bool:
        """Whether the futures of two states could come from the same state, by the Hoeffding bound."""
        spread = math.sqrt(math.log(2 / alpha) / 2)
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n_a, n_b = self.passed[a], self.passed[b]
            bound = spread * (n_a**-0.5 + n_b**-0.5)
            if bound >= 1:  # too few strings to tell, and no more further down
                continue
            if abs(self.ended[a] / n_a - self.ended[b] / n_b) > bound:
                return False
            for symbol in self.steps[a].keys() | self.steps[b].keys():
                to_a, to_b = self.steps[a].get(symbol), self.steps[b].get(symbol)
                if abs((to_a[0] if to_a else 0) / n_a - (to_b[0] if to_b else 0) / n_b) > bound:
                    return False
                if to_a and to_b:
                    waiting.append((to_a[1], to_b[1]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton at ``into``."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.passed[into] += self.passed[state]
            self.ended[into] += self.ended[state]
            for symbol, (count, to) in self.steps[state].items():
                if step := self.steps[into].get(symbol):
                    step[0] += count
                    waiting.append((step[1], to))
                else:
                    self.steps[into][symbol] = [count, to]

    def merge(self, alpha: float = ALPHA) -> Automaton:
        """Merge states, from the root outwards: each next state with the first settled one that is like it, if any."""
        settled = [0]
        seen = {0}
        waiting = [(0, symbol) for symbol in sorted(self.steps[0])]
        while waiting:
            source, symbol = waiting.pop(0)
            state = self.steps[source][symbol][1]
            if state in seen:
                continue
            like = next((s for s in settled if self._alike(s, state, alpha)), None)
            if like is None:
                settled.append(state)
                seen.add(state)
                waiting += [(state, s) for s in sorted(self.steps[state])]
            else:
                self.steps[source][symbol][1] = like
                self._fold(like, state)
                # Folding may have given settled states steps that they didn't have.
                waiting = [(s, x) for s in settled for x in sorted(self.steps[s]) if self.steps[s][x][1] not in seen]
        return self._only(settled)

    def _only(self, states: list[int]) -> Automaton:
        number = {state: i for i, state in enumerate(states)}
        out = Automaton()
        out.passed, out.ended = ([x[s] for s in states] for x in (self.passed, self.ended))
        out.steps = [{x: [n, number[to]] for x, (n, to) in self.steps[s].items()} for s in states]
        return out

    def bits(self, text: str) -> float:
        """The binary logarithm of the probability of ``text``. A symbol that is new in a state leaves the state as it is."""
        state, total = 0, 0.0
        for symbol in text:
            count, to = self.steps[state].get(symbol, (0, state))
            total += math.log2((count + UNSEEN) / (self.passed[state] + UNSEEN * SYMBOLS))
            state = to
        return total + math.log2((self.ended[state] + UNSEEN) / (self.passed[state] + UNSEEN * SYMBOLS))


def infer(strings: Iterable[str], alpha: float = ALPHA) -> Automaton:
    """The automaton of a sample of strings; it doesn't depend on their order."""
    tree, strings = Automaton(), sorted(strings)
    for text in strings:
        tree.add(text)
    out = tree.merge(alpha)
    reached = sorted(out.bits(text) / (len(text) + 1) for text in strings)
    out.typical = reached[len(reached) // 20]
    return out


def _sampled(documents: DataFrame) -> DataFrame:
    """At least the ``SAMPLE`` strings of each kind with the smallest hashes: kind, place, value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, set] = {kind: set() for kind in (*KINDS, ORDINARY)}

        def keep(kind: str, value: str) -> None:
            if len(value) <= SAMPLE_CHARS:
                held[kind].add((zlib.crc32(value.encode()), value))
                if len(held[kind]) > 4 * SAMPLE:
                    held[kind] = set(sorted(held[kind])[:SAMPLE])

        for batch in batches:
            for text in batch["text"].to_pylist():
                spans = known_spans(text or "")
                for _, kind, end, start in spans:
                    keep(KINDS[kind], text[start:end])
                for _, value in other_candidates(text or "", spans):
                    keep(ORDINARY, value)
        rows = [(kind, *row) for kind, found in held.items() for row in sorted(found)[:SAMPLE]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["kind", "place", "value"])

    found = documents.select("text").mapInArrow(run, "kind string, place long, value string").distinct()
    # A part of each kind's strings per task first, so that no task gets what all others found.
    part = Window.partitionBy("kind", F.col("place") % 64).orderBy("place", "value")
    return found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= SAMPLE).drop("rank")


def fit_formats(documents: DataFrame) -> dict[str, Automaton]:
    """The automata of ``documents`` (text): one for each kind of credential that occurs, and that of ordinary strings."""

    def fit(found: pd.DataFrame) -> pd.DataFrame:
        values = found.sort_values(["place", "value"])["value"][:SAMPLE]
        automaton = infer(values)
        states = enumerate(zip(automaton.passed, automaton.ended, automaton.steps))
        rows = [(s, n, end, x, *step) for s, (n, end, steps) in states for x, step in [("", (0, 0)), *steps.items()]]
        out = pd.DataFrame(rows, columns=["state", "passed", "ended", "symbol", "n", "next"])
        return out.assign(kind=found["kind"].iloc[0], typical=automaton.typical)

    columns = "kind string, typical double, state long, passed long, ended long, symbol string, n long, next long"
    rows = _sampled(documents).groupBy("kind").applyInPandas(fit, columns).collect()
    out = {ORDINARY: Automaton()}
    for kind in sorted({row["kind"] for row in rows}):
        own = [row for row in rows if row["kind"] == kind]
        out[kind] = automaton = Automaton()
        automaton.typical = own[0]["typical"]
        size = 1 + max(row["state"] for row in own)
        automaton.passed, automaton.ended, automaton.steps = [0] * size, [0] * size, [{} for _ in range(size)]
        for row in own:
            automaton.passed[row["state"]], automaton.ended[row["state"]] = row["passed"], row["ended"]
            if row["symbol"]:
                automaton.steps[row["state"]][row["symbol"]] = [row["n"], row["next"]]
    return out


def spans_by_format(text: str, spans: list[tuple[int, int, int, int]], formats: dict[str, Automaton]) -> list[tuple[int, int, int]]:
    """The strings of ``text`` outside ``spans`` that have the format of a credential: (start, number of the kind, end)."""
    out = []
    for start, value in other_candidates(text, spans):
        likely = [(formats[kind].bits(value), -i) for i, kind in enumerate(KINDS) if kind in formats]
        likely = [x for x in likely if x[0] / (len(value) + 1) >= formats[KINDS[-x[1]]].typical - TYPICAL_BITS]
        if likely and max(likely)[0] - formats[ORDINARY].bits(value) >= MARGIN_BITS:
            out.append((start, -max(likely)[1], start + len(value)))
    return out


def find_secrets(documents: DataFrame, formats: dict[str, Automaton] | None = None) -> DataFrame:
    """The credentials in ``documents`` (doc_id, text); ``formats`` are learned from the same documents unless given.

    Columns: doc_id; ``n_assign``, ``n_access`` and ``n_hex``, the matches of each pattern; ``base_sha256``, the digest of
    these matches written as ``kind:start:end`` with commas between, in order of their starts; ``spans``, the matches and the
    strings found by their format, written likewise, with the kind whose format they have. Offsets count code points. NULL
    and empty texts have no spans. Repeated rows each give a row; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(formats or fit_formats(documents))
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    def written(spans: list[tuple]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, *_ in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                known = known_spans(text or "")
                every = sorted([span[:3] for span in known] + spans_by_format(text or "", known, shared.value))
                counts = [sum(span[1] == kind for span in known) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(written(known).encode()).hexdigest(), written(every)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], names=names)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
