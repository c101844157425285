"""Corpus operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import html
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from citesnap.llm import chat, contamination, language_model, licenses, line_dedup, ngram_join, packing, quality_rules, warc
from citesnap.llm.components import connected
from citesnap.llm.storage import shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string"  # a column whose name clashes with results


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, near copies, repeated lines and rows, nulls, empty, short and very long ones."""
    rng = random.Random(7)
    words = ["Été", "river", "stone", "a", "Blue", "x1", "tree.", "grün", "wind", "seven", "#", "cloud", "moss", "old", "night", "ash"]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long_line = sentence(60)
    rows = [(i, "\n".join([sentence(40), sentence(30)] + [long_line] * (i % 3 == 0)), None) for i in range(20)]
    base = rows[4][1].split(" ")
    rows += [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :]), "n") for i in (0, 2, 65)]
    rows += [(7, rows[7][1], None), (None, rows[8][1], None), (None, None, None), (200, None, None), (201, "", None), (202, " \n\t", "n")]
    return rows + [(203, "one two", None), (204, "ONE two", None), (205, sentence(6000), None), (206, "w" * 5000, None)]


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def test_quality_measures(docs, texts):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        threes = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + j for i in range(len(words) - 2) if threes[tuple(words[i : i + 3])] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    ledger = quality_rules.quality_ledger(docs, keep=["doc_id"])
    got = Counter(tuple(r[:6]) for r in ledger.collect())
    assert got == Counter((i, *expected(t)) for i, t, _ in texts)
    costs = {r.rule: r for r in quality_rules.rule_ablations(ledger, "base").collect()}
    assert costs["too_few_words"].fails == sum(len(WORD.findall(t or "")) < 50 for _, t, _ in texts)
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_similar_documents(docs, texts):
    sets = []
    for _, text, _ in texts:
        w = WORD.findall(lower(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (i, _, _) in zip(group, texts, strict=True):
        least[g].append(i)
    expected = Counter((i, len(s), min((x for x in least[g] if x is not None), default=None) if s else i)
                       for (i, _, _), s, g in zip(texts, sets, group, strict=True))
    assert Counter(map(tuple, ngram_join.similar_documents(docs).collect())) == expected
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)


def test_benchmark_passages(spark, docs, texts):
    base = texts[4][1].split()
    items = [(1, " ".join(base[3:20])), (2, "one TWO!"), (3, "nowhere at all"), (4, None), (None, " ".join(base[30:41]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = {(i, tuple(w[k : k + 10])) for i, t in items if (w := token.findall(lower(t))) for k in range(max(1, len(w) - 9))}
    expected = Counter()
    for i, text, _ in texts:
        words, hit, found = token.findall(lower(text)), set(), set()
        for item, phrase in phrases:
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k : k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    found |= {str(item)} if item is not None else set()
        expected[i, len(words), len(hit), tuple(sorted(found))] += 1
    for block in (3, 1000):  # in blocks of phrases, and all at once
        marked = contamination.mark_contamination(docs, benchmark, keep=["doc_id"], block_phrases=block)
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in marked.collect()) == expected
    clean = contamination.without_contamination(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    assert contamination.mark_contamination(clean, benchmark).where("n_hit > 0").count() == 0


def test_packing_is_whole_and_tight(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    rows = packing.pack_documents(docs, path, size=256).collect()
    pieces = Counter()
    for i, text, _ in texts:
        n = len(encode(text or "", add_special_tokens=False).ids) + 1
        pieces.update((i, k, at, min(256, n - at)) for k, at in enumerate(range(0, n, 256)))
    assert Counter((r.doc_id, r.piece, r.start, r.length) for r in rows) == pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 256) + 2


def test_language_model_is_normalised_and_counts_right(docs, texts):
    rows = language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    counts = Counter(w for i, t, _ in texts if i is not None and i % 2 == 0 for w in [*WORD.findall(lower(t)), None])
    total = sum(counts.values())
    expected = Counter()
    for i, text, _ in texts:
        tokens = [*WORD.findall(lower(text)), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        expected[i, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    # Seen successors and the backed-off rest of one context sum to one.
    model = language_model.Unigrams.fit(np.array([100.0, 6, 2, 1, 1, 0, 0, 1]))
    unigram = model.probability(np.array([1, 1, 2, 3, 20, 73, 0]))
    assert unigram.sum() == pytest.approx(1)
    seen = np.array([1, 0, 2, 0, 0, 9, 0])
    discount = language_model.discounts(np.array([10.0, 4, 2, 1, 1, 1]))
    logs = language_model.bigram_logs(seen, np.full(7, 12), np.tile([1, 1, 0, 0, 0], (7, 1)), np.full(7, unigram[seen > 0].sum()), unigram, discount)
    assert (10**logs).sum() == pytest.approx(1)


def test_line_dedup_keeps_one_of_each_group(docs, texts):
    groups = line_dedup.line_groups(docs)
    shared = [r for r in groups.where("line_no = 2").collect() if r.doc_id is not None and r.doc_id < 20]
    assert len({r.group_key for r in shared}) == 1 and [r.doc_id for r in shared if r.kept] == [0]
    assert groups.where("kept").count() == groups.select("group_key").distinct().count()
    left = line_dedup.without_repeated_lines(docs)
    assert left.columns == docs.columns and left.where("text is null").count() == 2


def test_similar_lines_meet_across_batches(spark):
    rng = random.Random(3)
    line = lambda: [f"w{rng.randrange(3000)}" for _ in range(40)]
    pairs = [line() for _ in range(40)]
    changed = [[*x[:20], "other", *x[21:]] for x in pairs]
    # The second copies stand among many more lines, so their batch has another size.
    texts = [(i, " ".join(x)) for i, x in enumerate(pairs)] + [(100 + i, " ".join(x)) for i, x in enumerate(changed)]
    texts += [(1000 + i, " ".join(line())) for i in range(900)]
    few, many = (spark.createDataFrame(t, "doc_id long, text string").coalesce(1) for t in (texts[:40], [*texts[40:], (-1, texts[0][1])]))
    docs = few.union(many)
    simhash = {r.doc_id: r.simhash for part in (few, many) for r in line_dedup.fingerprints(part, "doc_id", "text", 5).collect()}
    group = {r.doc_id: r.group_key for r in line_dedup.line_groups(docs).collect()}
    assert simhash[0] == simhash[-1]
    near = [i for i in range(40) if ((simhash[i] ^ simhash[100 + i]) & (2**64 - 1)).bit_count() <= 3]
    assert len(near) > 5 and all(group[i] == group[100 + i] for i in near)
    assert len({group[i] for i in range(40)} | {group[1000 + i] for i in range(900)}) == 940


@pytest.mark.parametrize(("length", "replaced"), [(20, 1), (20, 4), (60, 12)])
def test_most_lines_of_80_percent_similarity_are_found(spark, length, replaced):
    rng = random.Random(length + replaced)
    pairs = []
    for _ in range(400):
        line = [f"w{rng.randrange(50_000)}" for _ in range(length)]
        other = line.copy()
        for i in rng.sample(range(length), replaced):
            other[i] = f"v{rng.randrange(50_000)}"
        pairs.append((" ".join(line), " ".join(other)))
    rows = [(2 * i + j, text) for i, pair in enumerate(pairs) for j, text in enumerate(pair)]
    group = {r.doc_id: r.group_key for r in line_dedup.line_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(group[2 * i] == group[2 * i + 1] for i in range(400)) >= 0.9 * 400
    assert len(set(group.values())) >= 400


def test_words_that_all_lines_have_bring_no_lines_together(spark):
    rng = random.Random(5)
    common = ["the", "of", "and", "to", "in", "is", "that", "was", "for", "it"]
    lines = [[w for _ in range(40) for w in (rng.choice(common), f"word{rng.randrange(100_000)}")] for _ in range(1500)]
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    files = line_dedup.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 5).select(F.posexplode("files"))
    sizes = [r["count"] for r in files.groupBy("pos", "col").count().collect()]
    assert sum(n * (n - 1) // 2 for n in sizes) < 1500


def test_short_and_unspaced_lines_are_grouped(spark):
    chinese = "河水在夜里慢慢流过石头和旧桥"
    rows = [(1, "All rights reserved.\n" + chinese), (2, "all rights reserved\n" + chinese.replace("旧", "新")), (3, "some rights reserved\n山上的风很大，没有人说话"), (4, "--")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert left == {1: rows[0][1], 3: rows[2][1], 4: "--"}


def test_license_notices(spark):
    rows = [(1, "word " * 300 + "released under the MIT license!"), (2, "Released under license"), (3, None), (None, "x Licensed under CC BY-NC 4.0. y"), (4, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (None, "CC-BY-NC-4.0")}


def test_usual_wordings_and_whole_license_texts(spark):
    sentences = {
        "Licensed under the MIT License": "MIT", "This project is under the MIT licence.": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "This program is licensed under the GNU General Public License, version 3": "GPL-3.0", "Distributed under version 2 of the GNU General Public License": "GPL-2.0",
        "Available under the terms of the GNU Lesser General Public License v2.1": "LGPL-2.1", "released under the GNU AGPLv3": "AGPL-3.0",
        "Released under CC0 1.0": "CC0-1.0", "published under the Unlicense": "Unlicense", "Licensed under the 3-clause BSD license": "BSD",
        "shared under a Creative Commons Attribution-ShareAlike 3.0 license": "CC-BY-SA-3.0", "licensed under the GPL": "GPL",
        "He worked under MIT professors, and the limits were provided by Apache": None,
    }
    texts = {p.stem: p.read_text() for p in licenses.TEXTS.glob("*.txt")}
    rows = [(i, f"Some words before. {x} and some after.") for i, x in enumerate(sentences)] + [(100 + i, "before " * 70 + x) for i, x in enumerate(texts.values())]
    found = defaultdict(set)
    for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    assert [found[i] for i in range(len(sentences))] == [{x} - {None} for x in sentences.values()]
    assert [x for i, x in enumerate(texts) if x not in found[100 + i]] == []


def test_conversations_read_back(spark):
    # Made-up turns, some holding the template's own markers.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\<|end|>\\\\ <s>"), (2, 0, "assistant", None), (2, 0, "tool|", " x\n"),
            (2, None, None, "[[INST]"), (None, 3, "system", "<<SYS>>\n<</SYS>>"), (1, 1, "assistant", "\\<|end|>\\\\ <s>")]
    texts = chat.conversation_texts(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    read = {r.conv_id: (r.in_order, [tuple(t) for t in r.turns]) for r in texts.select("conv_id", "in_order", chat.parse_turns(F.col("formatted")).alias("turns")).collect()}
    for conv, (_, turns) in read.items():
        own = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert turns == [(r, x) for _, _, r, x in own]
    assert [read[c][0] for c in (1, 2, None)] == [False, False, True]


def test_archive_round_trip(spark):
    large = "<p>é" * 400
    rows = [(1, "http://a/1", large), (2, "http://a/\r\n2", large), (3, None, "small"), (4, "u", "small"), (5, "u", None), (None, "u", "\r\n\r\n")]
    folder = shared_folder(spark, "warc")
    manifest = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, file_bytes=200)
    assert manifest.count() > 1
    expected = {(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), *(("revisit", 2) if i == 1 else ("response", None))) for i, _, h in rows}
    assert set(map(tuple, warc.read_archive(manifest, folder).collect())) == expected


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (ngram_join.one_of_each(none), line_dedup.without_repeated_lines(none), packing.pack_documents(none, path), quality_rules.keep_good(none),
                   contamination.without_contamination(none, benchmark), language_model.score_texts(none, F.lit(True)), licenses.scan_licenses(none)):
        assert result.count() == 0


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(30)] + [(50, 49), (50, 50), (49, 48), (50, 49)]
    found = dict(map(tuple, connected(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 31)} | {49: 48, 50: 48}


def test_short_lines_of_short_words_are_found(spark):
    rng = random.Random(8)
    syllable = lambda: "".join(rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in range(2))
    pairs = []
    for _ in range(300):  # seven words, two of them long, one of which is replaced
        line = [*(syllable() for _ in range(5)), syllable() * 2, syllable() * 2]
        pairs.append((" ".join(line), " ".join([*line[:6], syllable() * 2])))
    rows = [(2 * i + j, text) for i, pair in enumerate(pairs) for j, text in enumerate(pair)]
    group = {r.doc_id: r.group_key for r in line_dedup.line_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(group[2 * i] == group[2 * i + 1] for i in range(300)) >= 0.9 * 300
