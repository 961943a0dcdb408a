"""Text operators against brute force and exact round trips, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from derrick.llm import chat, jaccard, lattice, packing, quality, queries, repeats, tokens, warc
from derrick.llm.common import likely_members
from derrick.sources.lake import new_run_dir

DOCUMENT = "doc_id long, text string, source string, component long, n long"


def _texts() -> list[tuple]:
    """Made-up documents: near copies, shared passages, periodic and very long texts, repeated rows, NULLs."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    base = [draw.choices(words, k=120) for _ in range(4)]
    passage = " ".join(draw.choices(words, k=130))
    rows = []
    for i in range(40):
        text = list(base[i % 4])
        for _ in range(i % 5):
            text[draw.randrange(len(text))] = draw.choice(words).upper()
        rows.append((i, " ".join(text) + ("\n" + passage + str(i) if i % 7 == 0 else "")))
    odd = [None, "", " \t\n", "one", "One ", "a b c d", "x y " * 600, "\u00a0 z", "word " * 40_000, rows[3][1], rows[3][1]]
    rows += [(100 + i, t) for i, t in enumerate(odd)] + [(None, "no id here at all"), (100, "again one hundred")]
    return [(d, t, f"s{i % 3}" if i % 5 else None, 0, 0) for i, (d, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_texts(), DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_near_duplicates_equal_brute_force(documents, nothing):
    rows = [r[:2] for r in _texts()]
    sets = []
    for _, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall("[^\x20\x09-\x0d]+", low)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (d, _) in zip(group, rows, strict=True):
        if d is not None:
            least[g] = min(least.get(g, d), d)
    expected = sorted(((d, len(s), least.get(g)) for (d, _), s, g in zip(rows, sets, group, strict=True)), key=str)
    assert _rows(jaccard.near_duplicates(documents)) == expected
    assert jaccard.near_duplicates(nothing).count() == 0


def test_a_text_without_an_id_links_its_near_copies(spark):
    words = [f"w{i}" for i in range(80)]
    rows = [(1, " ".join(words[:60])), (None, " ".join(words[:70])), (2, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["component_id"] for r in jaccard.near_duplicates(docs).collect()} == {1}


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_BYTES, 1000])
def test_repeats_equal_brute_force(documents, nothing, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    length = 300
    texts = [(r[0], (r[1] or "").encode()) for r in _texts()]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1) if len(t) < 50_000)
    expected = []
    for d, t in texts:
        gone = bytearray(len(t))
        if len(t) >= 50_000:  # one word again and again: all of it repeats
            gone[:] = b"\1" * len(t)
        else:
            for i in range(len(t) - length + 1):
                if seen[t[i : i + length]] > 1:
                    gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        expected.append((d, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    got = repeats.without_repeats(documents, length)
    assert _rows(got.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))) == sorted(expected, key=str)
    whole = repeats.without_repeats(documents, length, whole_characters=True).select("kept").collect()
    assert all(bytes(r[0]).decode() is not None for r in whole)
    assert repeats.without_repeats(nothing).count() == 0


def test_surroundings_of_a_shared_passage_are_searched_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 20_000)
    draw, searched = random.Random(9), []

    def noted(parts, length):
        searched.append(split(parts, length)[0].groupBy("h").agg(F.sum(F.length("part")).alias("n")).agg(F.max("n")).first()[0])
        return split(parts, length)

    split = repeats.split_groups
    monkeypatch.setattr(repeats, "split_groups", noted)
    passage, own = ("".join(draw.choices("abcdefgh ", k=n)) for n in (250, 500))
    texts = ["".join(draw.choices("abcdefgh ", k=500)) + passage + "".join(draw.choices("abcdefgh ", k=500)) for _ in range(400)]
    texts += [own[:200] + passage + own[200:], "x" + own[:200] + passage + own[200:] + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r["doc_id"]: r["n_removed"] for r in repeats.without_repeats(docs).where("n_removed > 0").collect()}
    assert removed == {400: 750, 401: 750}
    assert searched and (searched[0] or 0) <= 20_000


def test_token_counts_equal_greedy_cutting(documents, nothing):
    end = tokens.WORD_END
    pieces = [(c,) for c in b"abcdefghijklmnopqrstuvwxyz\xc3\xa9"] + [(*b"ab",), (*b"abc",), (*b"bcd", end), (*b"cde",), (end,), (*b"de", end)]
    known = set(pieces)

    def greedy(word: str) -> int:
        left, n = (*word.encode(), end), 0
        while left:
            size = next((k for k in range(len(left), 0, -1) if left[:k] in known), 0)
            if not size:
                return 1
            left, n = left[size:], n + 1
        return n

    expected = []
    for d, text, *_ in _texts():
        found = tokens.WORDS.findall((text or "").lower())
        expected.append((d, len(found), sum(map(greedy, found))))
    assert _rows(tokens.token_counts(documents, pieces)) == sorted(expected, key=str)
    assert tokens.token_counts(nothing, pieces).count() == 0


def test_a_word_end_without_a_piece_of_its_own_joins_the_last_letters():
    end = tokens.WORD_END
    pieces = [p for c in b"aehlnsty" for p in ((c,), (c, end))] + [(*b"hea",), (*b"nl",), (*b"ys",), (*b"yst",), (*b"st", end)]
    counter = tokens.PieceCounter(pieces)
    assert [counter.count(w) for w in (b"heanlyst", b"yst", b"hea", b"nl", b"east", b"a", b"yst?", b"?")] == [4, 2, 3, 2, 3, 1, 1, 1]


def test_packing_keeps_every_byte_and_no_conflict(documents, nothing):
    placed = packing.pack(documents, 4000).collect()
    held = Counter()
    for r in placed:
        held[r["doc_id"]] += r["length"]
    sizes = Counter()
    for d, t, *_ in _texts():
        sizes[d] += len((t or "").encode())
    assert held == sizes
    spans = {}
    for r in placed:
        if r["sequence_id"] is not None:
            spans.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    for own in map(sorted, spans.values()):
        assert own[0][0] == 0 and own[-1][1] <= 4000 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    assert packing.pack(nothing, 4000).count() == 0


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    draw, bins, held = random.Random(5), packing.BestFit(100), {}
    for _ in range(500):
        size, source, cluster = draw.randint(1, 60), draw.randrange(6), draw.randrange(40)
        fits = [(100 - sum(s for s, *_ in own), b) for b, own in held.items() if all(source != s and cluster != c for _, s, c in own)]
        best = min((f for f in fits if f[0] >= size), default=None)
        got, _ = bins.place(size, bins.bit("source", source), bins.bit("cluster", cluster))
        assert got == (best[1] if best else len(held))
        held.setdefault(got, []).append((size, source, cluster))


def test_packing_fills_sequences_across_sources_that_lie_apart(spark):
    # The first half of the rows has one source, the other half nineteen others.
    rows = [(i, f"{i:0100}", "hot" if i < 3000 else f"s{i % 19}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2)
    placed = packing.pack(docs, 210).where("length > 0")
    assert placed.count() == 6000
    assert placed.select("sequence_id").distinct().count() < 3200


def test_packed_sequences_hold_no_near_copies(spark):
    draw, rows = random.Random(2), []
    for group in range(5):
        words = ["".join(draw.choices("etaoinshr", k=5)) for _ in range(80)]
        rows += [(group * 10 + i, " ".join([*words, f"end{i}"]), f"s{i}") for i in range(10)]
    root = new_run_dir(spark, "corpus")
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{root}/documents.parquet")
    placed = [(r["sequence_id"], r["doc_id"] // 10) for r in queries.packed_documents(spark, root).collect()]
    assert len(placed) == len(set(placed)) == 50


def test_quality_on_held_out_texts(spark, nothing):
    draw, rows, labels = random.Random(1), [], []
    for i in range(400):
        words = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 7))) for _ in range(40)]
        bad = i % 4 == 0
        rows.append((i, (" ".join(words) if not bad else "!! ".join(words).upper() if i % 8 else (words[0] + " ") * 40)))
        labels.append((i, int(not bad)))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "no id")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, quality int")
    got = quality.quality_scores(docs, marks)
    wrong = got.join(marks.where("quality IS NOT NULL"), "doc_id").where("held_out AND predicted <> quality").count()
    assert wrong == 0 and got.count() == 403 and got.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert quality.quality_scores(docs, marks.limit(0)).where("score = 0.5").count() == 403
    assert quality.quality_scores(nothing, marks).count() == 0


def test_conversations_round_trip(spark):
    # Made-up turns: some imitate the template's own marks.
    tricks = ["<|end|>\n", "\\<|user|>\n", "|>\n", "\\", "<\\|", "", None, "<|>", "é\n\n", "\\|> \\\\"]
    turns = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(tricks)]
    turns += [(2, 1, "assistant", "first"), (2, 2, None, "x"), (None, None, "a|>\nb", "y"), (3, 0, "system", "s"), (3, 1, "user", "u")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    out = {r["conv_id"]: r for r in chat.format_conversations(df).withColumn("read", chat.read_turns(F.col("formatted"))).withColumn("own", chat.trained_text(F.col("segments"))).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(x) for x in out[conv]["read"]] == own
        assert out[conv]["own"] == "".join(t for r, t in own if r == "assistant")
    assert [out[c]["breaks_at"] for c in (1, 2, 3, None)] == [None, 0, None, 0]
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_archives_round_trip(spark):
    pages = [(5, "http://a/é b\n", "same"), (3, None, "same"), (7, "u", None), (8, "u", ""), (9, "u", "WARC/1.1\r\n\r\nx" * 9), (None, "u", "same"), (4, "u", "é" * 700_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_pages(df, new_run_dir(spark, "warc")).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        size, digest, kind, refers = got[page]
        payload = (html or "").encode()
        assert (size, digest) == (len(payload), warc.payload_digest(payload))
        first = min(p for p, _, h in pages if (h or "") == (html or "") and p is not None)
        assert (kind, refers) == (("response", None) if page == first else ("revisit", first))
    assert warc.archive_pages(df.limit(0), new_run_dir(spark, "warc")).count() == 0


def test_lattice_finds_the_best_path_and_decodes(spark):
    scores = {"▁": -3.0, "a": -2.5, "b": -2.0, "ab": -3.5, "▁a": -3.2, "ba": -4.0, "▁ab": -7.0, "bab": -5.25}
    pieces = [(i, None, 0.0, i) for i in range(256)] + [(256 + i, p, s, None) for i, (p, s) in enumerate(scores.items())]
    table = spark.createDataFrame(pieces, "piece_id int, piece string, score double, byte int")
    texts = ["abab ba", "b  a\nab", "é a", "", None, " ", "bababab" * 5, "abab ba"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in lattice.decode(lattice.encode(docs, table), table).collect()}
    for frequent in (0, 2):  # the other words are filled in by a join
        ids = lattice.encode(docs, table, frequent).collect()
        assert {r["doc_id"]: r["ids"] for r in ids} == {d: r["ids"] for d, r in got.items()}
    by_id = {256 + i: s for i, s in enumerate(scores.values())}
    for d, text in enumerate(texts):
        assert got[d]["text"] == (text or "")
        shown = " " + text if text else ""
        if set(shown) <= set(" ab"):
            best = [0.0]
            for end in range(1, len(shown) + 1):
                cuts = [(best[a], shown[a:end].replace(" ", "▁")) for a in range(max(0, end - 3), end)]
                best.append(max(b + scores[p] for b, p in cuts if p in scores))
            assert sum(by_id[i] for i in got[d]["ids"]) == pytest.approx(best[-1])


def test_members_pass_a_bitmap_of_any_fill(spark):
    df = spark.range(3000).select(F.xxhash64("id").alias("k"), "id").unionAll(spark.sql("SELECT NULL, 1L"))
    members = df.where("id % 7 = 0").select("k")
    for bits in (15, 16, 26):
        got = likely_members(df, members, "k", bits)
        assert members.exceptAll(got.select("k")).count() == 0
        assert got.count() < (450 if bits == 26 else 700)
    assert likely_members(df, members.limit(0), "k").count() == 0
