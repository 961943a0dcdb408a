"""The pipeline's stages on a small table with odd rows and a column of its own."""

from __future__ import annotations

import random

import corpus_pipeline
from derrick.llm.common import materialised
from derrick.sources.lake import new_run_dir


def test_stages_keep_clean_documents(spark):
    draw = random.Random(6)
    # Made-up texts: even ids are good, odd ones shout; 200 is a copy of 0, and the last rows are near copies, one without an id.
    texts = [" ".join("".join(draw.choices("etaoinshr", k=draw.randint(2, 7))) for _ in range(60)) for _ in range(120)]
    rows = [(i, t if i % 2 == 0 else t.upper().replace(" ", "!! "), "s", i) for i, t in enumerate(texts)]
    rows += [(200, texts[0], "s", 1), (None, texts[2] + " more", None, 2), (201, texts[4][:200], None, None)]
    root, schema = new_run_dir(spark, "corpus"), "doc_id long, text string, source string, _score long"
    spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    docs = spark.createDataFrame([r[:3] + (len(r[1]),) for r in rows], schema.replace("_score", "n_chars"))
    docs.write.parquet(f"{root}/documents.parquet")
    kept, names = docs, [name for name, _ in corpus_pipeline.STAGES]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialised(stage(spark, kept, root), "stage")
        assert kept.columns == docs.columns, name
    assert {r["doc_id"] for r in kept.collect()} == {*range(0, 120, 2), 201}
    assert names[-1] == "best-fit packing"
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()} == {*range(0, 120, 2), 201}
    assert all(stage(spark, docs.limit(0), root).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_repeated_passages_of_51_words_are_cut(spark):
    draw = random.Random(8)

    def made_up(n: int, longest: int = 7) -> str:
        return " ".join("".join(draw.choices("etaoinshré", k=draw.randint(1, longest))) for _ in range(n))

    usual, short, less = made_up(51), made_up(51, 2), made_up(50, 9)
    texts = [f"{i}x {made_up(70)} .{i} {p} {i}. {made_up(70)}" for i, p in enumerate((usual, short, less) * 2)]
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert kept == {i: t.replace(usual, "").replace(short, "") for i, t in enumerate(texts)}


def test_one_row_of_each_group_of_near_copies_is_kept(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, text), (1, text), (2, text + " more"), (2, other), (3, ""), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect()), key=str)
    assert kept == sorted([rows[0], *rows[3:]], key=str)


def test_stages_keep_columns_with_any_name(spark):
    names = ["_score", "_row", "_key", "_spans", "_cut", "kept", "n_bytes", "n_removed", "n_spans", "row", "key", "score", "n", "cut"]
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("etaoinshr", k=draw.randint(2, 7))) for _ in range(60)) for _ in range(8)]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(i, t, f"s{i}", len(t), *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)], schema)
    root = new_run_dir(spark, "corpus")
    spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(stage(spark, docs, root).collect()) == sorted(docs.collect()), name


def test_near_copies_without_an_id_go(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text + " more"), (4, text + " end"), (None, "alone here"), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect()), key=str)
    assert kept == sorted([rows[2], rows[3]], key=str)
