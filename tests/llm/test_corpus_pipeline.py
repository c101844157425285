"""What each stage of the corpus pipeline takes away and leaves, on made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from citesnap.llm import line_dedup, ngram_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], SCHEMA)


def test_each_stage(spark, scratch_dir):
    passage, footer, copy = words(1, 30), words(2, 12), words(3, 90)
    rows = [
        (1, words(4, 80) + "\n" + footer), (2, words(5, 80) + "\n" + footer), (3, copy), (4, copy.rsplit(" ", 1)[0] + " changed"),
        (5, words(6, 60) + " " + passage + " " + words(7, 60)), (6, "too short"), (7, None), (8, "again and again " * 40),
    ]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, seen = table(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir)
        if name != "packing":
            assert docs.columns == columns
            docs = spark.createDataFrame(docs.collect(), SCHEMA)
            seen[name] = {r.doc_id: r.text for r in docs.collect()}
            assert all(r.n_chars == len(r.text) for r in docs.collect())
    text = dict(rows)
    assert seen["quality rules"] == {i: text[i] for i in (1, 2, 3, 4, 5)}
    lines = {**seen["quality rules"], 2: text[2].split("\n")[0]}
    del lines[4]  # its only line is a near copy of another document's
    assert seen["line dedup"] == seen["near duplicates"] == lines
    assert seen["benchmark decontamination"] == {**lines, 5: text[5].replace(passage, " ")}
    assert {r.doc_id for r in docs.collect()} == {1, 2, 3, 5}


def test_rows_without_an_id_are_told_apart(spark):
    texts = [words(i, 40) for i in range(4)]
    docs = table(spark, [(None, texts[0] + "\n" + texts[3]), (None, texts[1]), (None, texts[2] + "\n" + texts[3]), (5, texts[3] + "\n" + texts[0][:9]), (None, texts[1])])
    assert sorted(r.text for r in ngram_join.one_of_each(docs).collect()) == sorted({r.text for r in docs.collect()})
    left = sorted("\n".join(r.text for r in line_dedup.without_repeated_lines(docs).collect()).split("\n"))
    assert left.count(texts[3]) == 1 and texts[0] in left and texts[1] in left and texts[2] in left
