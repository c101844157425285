"""Benchmark passages in a corpus, found through an FM-index of each shard of documents.

A shard is a few megabytes of documents inside one task. Its words become a
sequence of symbols with a separator after each document; the index holds the
Burrows-Wheeler transform in a wavelet tree and every eighth suffix position.
All test phrases are searched backwards at once, their occurrences are located,
and the covered word spans of a document are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citesnap.llm.storage import stored
from citesnap.llm.words import ALPHANUMERIC, Words, find_words, map_batches, text_slices, window_hashes

SAMPLING = 8


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; after each doubling only the suffixes still tied are sorted again."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1  # beyond the end
    keys, tied, step = symbols[order], np.arange(n), 1
    slots = tied
    while True:
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        group = np.maximum.accumulate(np.where(fresh, slots, 0))
        rank[order[slots]] = group
        alone = fresh & np.append(fresh[1:], True)
        slots, group = slots[~alone], group[~alone]
        if not len(slots):
            return order
        suffix = order[slots]
        keys = group * np.int64(n + 1) + rank[np.minimum(suffix + step, n)] + 1
        again = np.argsort(keys, kind="stable")
        order[slots], keys = suffix[again], keys[again]
        step *= 2


class WaveletTree:
    """Occurrences of a symbol before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.bits = max(1, int(n_symbols - 1).bit_length())
        self.ones, self.zeros = [], []
        for b in range(self.bits - 1, -1, -1):
            bit = (symbols >> b) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for level, b in enumerate(range(self.bits - 1, -1, -1)):
            ones, one = self.ones[level], (symbol >> b) & 1 == 1
            start = np.where(one, self.zeros[level] + ones[start], start - ones[start])
            position = np.where(one, self.zeros[level] + ones[position], position - ones[position])
        return position - start


class FmIndex:
    """Backward search over a sequence of symbols numbered from 0; the last symbol must be unique."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = sort_suffixes(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        self.tree = WaveletTree(self.last, n_symbols)
        sampled = order % SAMPLING == 0
        self.sampled = sampled
        self.sample_at = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix-array ranges of right-aligned phrases; a symbol of -1 occurs nowhere."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for j in range(1, phrases.shape[1] + 1):
            at = np.flatnonzero((lengths >= j) & (high > low))
            symbol = phrases[at, -j]
            known = np.maximum(symbol, 0)
            low[at] = self.before[known] + self.tree.rank(known, low[at])
            high[at] = np.where(symbol < 0, low[at], self.before[known] + self.tree.rank(known, high[at]))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix-array rows: step back until a sampled suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        moving = np.flatnonzero(~self.sampled[rows])
        while len(moving):
            symbol = self.last[rows[moving]]
            rows[moving] = self.before[symbol] + self.tree.rank(symbol, rows[moving])
            steps[moving] += 1
            moving = moving[~self.sampled[rows[moving]]]
        return self.samples[self.sample_at[rows]] + steps


def test_phrases(benchmark: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct windows of ``size`` words per item as word hashes; a shorter item is one phrase."""
    items = benchmark.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{text}`"))
    schema = f"item {items.schema['item'].dataType.simpleString()}, phrase array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, ALPHANUMERIC)
                count = np.diff(words.first)
                _, at = window_hashes(words, size)
                short = np.flatnonzero((count > 0) & (count < size))
                begin = np.concatenate([at, words.first[short]])
                end = np.concatenate([at + size, words.first[short + 1]])
                row = np.concatenate([words.text_of[at], short]) + lo
                hashes = words.hashes.view(np.int64)
                phrases = pa.array([hashes[b:e] for b, e in zip(begin, end, strict=True)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), phrases], names=["item", "phrase"])

    return map_batches(items, run, schema).distinct()


def _blocks(phrases: DataFrame, limit: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(items, right-aligned phrases, lengths) for at most ``limit`` phrases at a time."""
    items, rows = [], []

    def packed() -> tuple[list, np.ndarray, np.ndarray]:
        lengths = np.array([len(r) for r in rows])
        table = np.zeros((len(rows), lengths.max()), np.int64)
        for i, r in enumerate(rows):
            table[i, -len(r):] = r
        return items, table.view(np.uint64), lengths

    for row in phrases.toLocalIterator():
        items.append(row["item"]), rows.append(row["phrase"])
        if len(rows) == limit:
            yield packed()
            items, rows = [], []
    if rows:
        yield packed()


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", size: int = 10, keep: list[str] | None = None,
                       block_phrases: int = 200_000) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` covered words, merged ``spans`` and the ``items`` that occur.

    ``spans`` is a flat list of word positions, start and end of each span in
    turn. ``items`` holds the item ids as sorted strings; a null id is left out
    of it, though its words count as hits. A benchmark of more than
    ``block_phrases`` phrases is searched in blocks of that size, one after another with
    a stored result between them, so memory and what is broadcast stay bounded. Null and
    empty texts have no words. Repeated rows are marked each; input columns named like
    results are replaced.
    """
    phrases = test_phrases(benchmark, item_id, item_text, size)
    marked = _searched(docs, phrases, text, docs.columns if keep is None else keep, block_phrases)
    marked = marked.withColumn("items", F.array_sort("items"))
    hit = F.aggregate(F.sequence(F.lit(0), F.size("spans") - 1), F.lit(0).cast("bigint"),
                      lambda s, i: s + F.when(i % 2 == 1, F.get("spans", i)).otherwise(-F.get("spans", i)))
    marked = marked.withColumn("n_hit", F.when(F.size("spans") == 0, F.lit(0).cast("bigint")).otherwise(hit))
    return marked if keep is None or text in keep else marked.drop(text)


def _searched(docs: DataFrame, phrases: DataFrame, text: str, keep: list[str], block_phrases: int, cut: bool = False) -> DataFrame:
    """``keep``, the text, ``n_words``, ``spans`` and ``items``; with ``cut``, the text is what the spans leave."""
    added = {"n_words": F.lit(0).cast("bigint"), "spans": F.array().cast("array<bigint>"), "items": F.array().cast("array<string>")}
    kept = [c for c in dict.fromkeys([*keep, text]) if c not in added]
    marked = docs.select(*[docs[f"`{c}`"] for c in kept], *[value.alias(name) for name, value in added.items()])
    blocks = _blocks(phrases, block_phrases)
    block = next(blocks, ([], np.zeros((0, 1), np.uint64), np.zeros(0, np.int64)))
    while block:
        following = next(blocks, None)
        sent = docs.sparkSession.sparkContext.broadcast(block)
        marked = _search_block(marked, text, sent, cut and not following)
        if following:
            marked = stored(marked, "searched-texts")
            sent.unpersist()
        block = following
    return marked


def _search_block(marked: DataFrame, text: str, block: Broadcast, cut: bool) -> DataFrame:
    """Add one block's occurrences to ``spans`` and ``items``, and count the words."""
    at_text, at_words, at_spans, at_items = (marked.columns.index(c) for c in (text, "n_words", "spans", "items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, phrases, lengths = block.value
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(at_text)):
                part = batch.slice(lo, hi - lo)
                words = find_words(data, offsets, ALPHANUMERIC)
                new = {at_words: np.diff(words.first)}
                spans = part.column(at_spans).to_pylist()
                doc, begin, end, item = occurrences(words, phrases, lengths)
                if len(doc):
                    found = part.column(at_items).to_pylist()
                    for d, rows in pd.DataFrame({"d": doc, "b": begin, "e": end, "i": item}).groupby("d"):
                        old = list(zip(spans[d][::2], spans[d][1::2], strict=True))
                        spans[d] = merge_spans(old + list(zip(rows["b"].tolist(), rows["e"].tolist(), strict=True)))
                        ids = {str(items[i]) for i in rows["i"].unique() if items[i] is not None}
                        found[d] = list(ids.union(found[d]))
                    new |= {at_spans: spans, at_items: found}
                if cut and any(spans):
                    new[at_text] = _cut_out(part.column(at_text).to_pylist(), spans)
                for at, values in new.items():
                    field = part.schema.field(at)
                    part = part.set_column(at, field, pa.array(values, field.type))
                yield part

    return map_batches(marked, run, marked.schema)


def _cut_out(texts: list[str | None], spans: list[list[int]]) -> list[str | None]:
    """The texts without the words in their spans; each cut leaves one space."""
    for d in (d for d, s in enumerate(spans) if s):
        raw = texts[d].encode()
        words = find_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), ALPHANUMERIC)
        kept, at = [], 0
        for begin, end in zip(spans[d][::2], spans[d][1::2], strict=True):
            kept.append(raw[at : words.start[begin]])
            at = words.end[end - 1]
        texts[d] = b" ".join([*kept, raw[at:]]).decode()
    return texts


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted spans without overlap, as one flat list."""
    merged: list[int] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [begin, end]
    return merged


def occurrences(words: Words, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, first word, end word, phrase) of every occurrence in one shard."""
    n_docs = len(words.first) - 1
    known, codes = np.unique(words.hashes, return_inverse=True)
    # Symbol 0 ends the shard, 1 ends a document, words follow.
    position = np.arange(len(codes)) + words.text_of
    symbols = np.ones(len(codes) + n_docs + 1, np.int64)
    symbols[position] = codes + 2
    symbols[-1] = 0
    if not len(known):
        return (np.zeros(0, np.int64),) * 4
    at = np.minimum(np.searchsorted(known, phrases), len(known) - 1)
    coded = np.where(known[at] == phrases, at + 2, -1)
    present = np.all((coded >= 0) | (np.arange(phrases.shape[1]) < phrases.shape[1] - lengths[:, None]), axis=1)
    which = np.flatnonzero(present)
    if not len(which):
        return (np.zeros(0, np.int64),) * 4
    index = FmIndex(symbols, len(known) + 2)
    low, high = index.search(coded[which], lengths[which])
    n = high - low
    phrase = np.repeat(which, n)
    rows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    found = index.locate(rows)
    doc_start = words.first[:-1] + np.arange(n_docs)
    doc = np.searchsorted(doc_start, found, "right") - 1
    begin = found - doc_start[doc]
    return doc, begin, begin + lengths[phrase], phrase


def without_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                          item_text: str = "text", size: int = 10, block_phrases: int = 200_000) -> DataFrame:
    """``docs`` with the spans of benchmark passages cut out of the texts; all other rows stay as they are.

    Each cut leaves one space. Words left on both sides stay apart.
    """
    names = [f"column {i}" for i in range(len(docs.columns))]  # no result has such a name
    phrases = test_phrases(benchmark, item_id, item_text, size)
    cut = _searched(docs.toDF(*names), phrases, names[docs.columns.index(text)], names, block_phrases, cut=True)
    return cut.select(*[F.col(f"`{n}`").alias(c) for n, c in zip(names, docs.columns, strict=True)])
