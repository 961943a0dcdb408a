"""Conversation tries, token alignment and credential search against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from derrick.llm import alignment, secrets, trie
from derrick.llm.tokens import _byte_letters

NOTHING = hashlib.sha256(b"").hexdigest()
TURNS = "conv_id long, turn long, role string, text string, depth long, id_a long, left string"


def _turns() -> list[tuple]:
    """Made-up turns: shared beginnings, ties, NULLs, repeated rows, a long conversation."""
    draw = random.Random(5)
    rows = []
    for c in range(-4, 90):
        start = draw.randrange(3)
        for t in range(draw.randrange(1, 7)):
            shared = t < draw.randrange(5)
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", f"é{start}{t}" if shared else f"own {draw.randrange(4)}"))
    rows += [(7, None, None, None), (7, None, "user", "x"), (8, 0, "user", ""), (8, 0, "user", ""), (None, 0, "user", "lost")]
    rows += [(500 + i, t, "user", f"again {t}") for i in range(2) for t in range(300)]
    return [(*row, 1, 2, "other") for row in rows]


def _brute_trie(turns: list[tuple], ids: list[int]) -> list[tuple]:
    found = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv_id, own in found.items():
        path = tuple(t[2:] for t in sorted(own))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, depth == len(path)))
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    out = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c, last in sorted(convs) if last)
        parent = min(members[path[:-1]])[0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs)[0], len(path), parent, len(convs), children[path], leaves[path], saved[path], digest))
    return sorted(out, key=lambda row: row[:2])


@pytest.mark.parametrize("shard_turns", [3, 1_000_000])
def test_trie_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "ID_RANGE_BITS", 2)
    turns = spark.createDataFrame(_turns(), TURNS).repartition(3)
    ids = spark.createDataFrame([(i,) for i in (3, 901, 902, None)], "conv_id long")
    got = trie.prefix_trie(turns, ids, shard_turns)
    assert sorted(map(tuple, got.collect()), key=lambda row: row[:2]) == _brute_trie(_turns(), [3, 901, 902])


def test_trie_of_nothing(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(nothing).collect() == []
    alone = trie.prefix_trie(nothing, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(row) for row in alone] == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]


def test_spilling_queue_keeps_order():
    draw = random.Random(1)
    queue, held = trie.SpillingQueue(limit=10), []
    for step in range(40):
        for _ in range(draw.randrange(30)):
            message = (draw.randrange(step, step + 60), draw.randrange(5))
            queue.push(message)
            held.append(message)
        due = sorted(m for m in held if m[0] <= step)
        assert list(queue.pop_until((step,))) == due
        held = [m for m in held if m[0] > step]
    assert list(queue.pop_until((1000,))) == sorted(held)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _documents() -> list[tuple]:
    """Made-up texts in several scripts, with control strings, long runs, repeated rows and NULLs."""
    draw = random.Random(2)
    words = ["the", "naïve", "schön", "1234567", "don't", "<|endoftext|>", "<s>", "<0x0A>", "übergröße", "日本語", "🙂", "__init__", "\t", "\n\n"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 80))) for _ in range(40)]
    texts += [None, "", " ", "  two", "end ", "a▁b", "\x00", "a" * 5_000, " " * 9_000 + "x", "word  \n" * 9_000, texts[0]]
    return [(i, t, 1, "b") for i, t in enumerate(texts)] + [(0, texts[3], 1, "b"), (None, "no id", 1, "b")]


def _brute_alignment(rows: list[tuple], tokenizers: tuple[str, str]) -> list[tuple]:
    byte_level = Tokenizer.from_file(tokenizers[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizers[1])
    letters = _byte_letters()
    counts, found = Counter(), []
    for doc_id, text, *_ in rows:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        named = [pieces.id_to_piece(i) for i in b]
        cut_a = [bytes(letters[c] for c in token) for token in a.tokens]
        cut_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, named)]
        if not text or not b"".join(cut_a) == b"".join(cut_b) == f" {text}".encode():
            found.append((doc_id, 0, 0, [], ""))
            continue
        ends_a, ends_b = ({sum(map(len, c[: i + 1])): i for i in range(len(c))} if len(c) < 3_000 else _ends(c) for c in (cut_a, cut_b))
        at_a = at_b = 0
        groups, links = [], []
        for end in sorted(ends_a.keys() & ends_b.keys()):
            i, j = ends_a[end], ends_b[end]
            groups.append(",".join(map(str, a.ids[at_a : i + 1])) + "|" + ",".join(map(str, b[at_b : j + 1])))
            links.append((a.ids[i], b[j]))
            at_a, at_b = i + 1, j + 1
        counts.update(links)
        found.append((doc_id, len(a.ids), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (d, a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for d, a, b, links, digest in found
    ]


def _ends(tokens: list[bytes]) -> dict[int, int]:
    out, end = {}, 0
    for i, token in enumerate(tokens):
        end += len(token)
        out[end] = i
    return out


@pytest.mark.parametrize("frequent", [1 << 19, 50])
def test_alignment_equals_brute_force(spark, monkeypatch, tokenizers, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    documents = spark.createDataFrame(_documents(), "doc_id long, text string, row long, a string").repartition(3)
    found = alignment.align_tokens(
        documents, alignment.read_byte_vocabulary(tokenizers[0]), alignment.read_piece_model(tokenizers[1])
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_brute_alignment(_documents(), tokenizers), key=str)
    nothing = alignment.align_tokens(
        documents.limit(0), alignment.read_byte_vocabulary(tokenizers[0]), alignment.read_piece_model(tokenizers[1])
    )
    assert nothing.collect() == []


def test_groups_of_random_ends():
    draw = random.Random(4)
    for _ in range(300):
        size = draw.randrange(1, 60)
        a, b = (sorted({*(i for i in range(1, size) if draw.random() < 0.8), size}) for _ in "ab")
        ends = []
        for i, to_i, j, to_j in alignment.groups(a, b):
            if a[i] == b[j]:
                assert a[i:to_i] == b[j:to_j]
                ends += a[i:to_i]
            else:
                ends.append(a[to_i - 1])
        assert ends == sorted(set(a) & set(b))


#: Made up for the tests; none of these is a real credential.
LETTERS = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"


def _credential(draw: random.Random) -> str:
    return "qz_" + "".join(draw.choices(LETTERS, k=24))


def _prose(draw: random.Random) -> str:
    parts = ["inter", "nation", "al", "under", "stand", "ing", "trans", "form", "ation", "able", "counter", "product", "ive"]
    return " ".join("".join(draw.choices(parts, k=draw.randrange(1, 5))) for _ in range(40)) + " see www.example-pages.com or 10.20.130.240."


def test_formats_find_credentials_without_a_name(spark):
    draw = random.Random(6)
    known = [(i, f"{_prose(draw)} secret: '{_credential(draw)}' {_prose(draw)}") for i in range(300)]
    bare = [(1000 + i, f"{_prose(draw)} {_credential(draw)}, {_prose(draw)}") for i in range(60)]
    clean = [(2000 + i, _prose(draw)) for i in range(200)]
    documents = spark.createDataFrame(known + bare + clean, "doc_id long, text string")
    found = {row["doc_id"]: row for row in secrets.find_secrets(documents).collect()}
    caught = 0
    for doc_id, text in bare:
        value = re.search("qz_[A-Z0-9]+", text)
        caught += found[doc_id]["spans"] == f"assign:{value.start()}:{value.end()}"
        assert found[doc_id]["n_assign"] == 0
    assert caught >= 57
    assert sum(found[doc_id]["spans"] != "" for doc_id, _ in clean) <= 2
    assert all(found[doc_id]["n_assign"] == 1 for doc_id, _ in known)


def test_patterns_on_odd_texts(spark):
    texts = [
        None,
        "",
        "é🙂 PassWord = 'abcdefghijkl'",
        "token=secret:abcdefghijklmnop",
        "api_key='short' apikey:0123456789abcdef0123",
        "AKIA" + "B" * 14 + " AKIA" + "B" * 13,
        "f" * 16 + "g" + "0" * 15,
        "toKen=abcdefghijklmnop",
        "x" * 300_000 + " token:" + "Z" * 300_000,
    ]
    expected = [
        "",
        "",
        "assign:3:27",
        "",
        "assign:16:43,hex:23:43",
        "access:0:18",
        "hex:0:16",
        "",
        "assign:300001:600007",
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "x"), (None, "", "x")]
    plain = {secrets.ORDINARY: secrets.Automaton()}
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string"), plain).collect()
    assert len(found) == len(rows)
    for row in found:
        want = expected[row["doc_id"]] if row["doc_id"] is not None else ""
        assert (row["spans"], row["base_sha256"]) == (want, hashlib.sha256(want.encode()).hexdigest())
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_merged_states_repeat():
    draw = random.Random(8)
    automaton = secrets.infer("ab" * (1 + int(draw.expovariate(0.3))) for _ in range(2_000))
    assert len(automaton.steps) <= 4
    assert automaton.bits("abababab") > automaton.bits("abbaabab") + 20
