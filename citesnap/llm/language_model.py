"""A Katz back-off bigram model, counted and applied in blocks of text.

Texts are stored once as blocks: about a million word tokens each, coded by the
block's own sorted vocabulary. Counts are gathered in tables cut by the hash of a
word (unigrams) or of the word before (bigrams). A block sends each of its
distinct n-grams once and gets the counts back in the same order, so what moves
grows with the distinct n-grams of a block, not with its tokens. Blocks are stored
in buckets, so the counts come to them and the blocks themselves are never shuffled.

A bigram seen r times gets the probability d(r) * r / c(h), with Good-Turing
discounts d for small r. The mass that frees goes to the unseen successors in
proportion to their unigram probability, with a weight that makes each
context's probabilities sum to one; unigrams back off to a uniform share for all unseen
words in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citesnap.llm.storage import stored, stored_in_buckets
from citesnap.llm.words import find_words, mix, text_slices

BLOCK_TOKENS = 1_500_000
DISCOUNTED = 5  # counts up to this one are discounted
END = np.uint64(0x9E3779B97F4A7C15)  # the end of a text, which also stands before its first word

def discounts(n: np.ndarray) -> np.ndarray:
    """Good-Turing factors d(0..DISCOUNTED + 1) from ``n``, how many n-grams occur 1, 2, ... times.

    Where the counts of counts give no proper discount, d(r) is (r - 1/2) / r.
    """
    k = DISCOUNTED
    d = np.ones(k + 2)
    tail = (k + 1) * n[k] / n[0] if n[0] else 1.0
    for r in range(1, k + 1):
        turing = (r + 1) * n[r] / (n[r - 1] * r) if n[r - 1] else 0.0
        value = (turing - tail) / (1 - tail) if tail < 1 else 0.0
        d[r] = value if 0 < value < 1 else (r - 0.5) / r
    return d


@dataclass(frozen=True)
class Unigrams:
    """The model's lowest order; all words that training never had share one probability."""

    tokens: int
    words: int
    discount: np.ndarray
    unseen: float

    @classmethod
    def fit(cls, stats: np.ndarray) -> Unigrams:
        """From tokens, distinct words, and how many words occur 1, 2, ... times."""
        tokens, words, n = stats[0], stats[1], stats[2:]
        d, r = discounts(n), np.arange(1, DISCOUNTED + 1)
        freed = float((n[:DISCOUNTED] * r * (1 - d[1:-1])).sum())
        if not freed:  # nothing is rare: keep one more token's share for unseen words
            d, freed = d * tokens / (tokens + 1), tokens / (tokens + 1)
        return cls(int(tokens), int(words), d, freed / tokens if tokens else 1.0)

    def probability(self, count: np.ndarray) -> np.ndarray:
        d = self.discount[np.minimum(count, DISCOUNTED + 1)]
        return np.where(count > 0, d * count / max(self.tokens, 1), self.unseen)


def _part_width(parts: int) -> np.uint64:
    return np.uint64(2**64 // parts + 1)


def _slices(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(part, begin, end) of each run of a sorted array."""
    ends = np.concatenate([np.flatnonzero(np.diff(part, prepend=part[:1] - np.uint64(1))), [len(part)]])
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield int(part[a]), a, b


def pressed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first bytes together, then second ones, and so on; small numbers take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpressed(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _read(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows in one array, and where each row but the first begins."""
    rows = [unpressed(x, kind) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *rows]), np.cumsum([len(r) for r in rows])[:-1]


def _cut(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.array([pressed(v) for v in np.split(values, begins)], pa.binary())


def text_blocks(docs: DataFrame, doc_id: str, text: str, training: Column) -> DataFrame:
    """Blocks of texts: ids, tokens per text, which texts are for training, vocabulary and codes."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(f"`{text}`"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            tokens = np.concatenate([h[3] for h in held])
            vocabulary, codes = np.unique(np.append(tokens, END), return_inverse=True)
            ids = pa.chunked_array([h[0] for h in held]).combine_chunks()
            return pa.RecordBatch.from_arrays([
                pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                *[pa.array([pressed(np.concatenate([h[i] for h in held]))], pa.binary()) for i in (1, 2)],
                pa.array([pressed(vocabulary)], pa.binary()), pa.array([pressed(codes[:-1].astype(np.uint32))], pa.binary()),
            ], names=["block", "ids", "training", "n_tokens", "vocabulary", "codes"])

        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(2)):
                words = find_words(data, offsets)
                tokens = np.insert(words.hashes, words.first[1:], END)
                flags = batch.column(1).slice(lo, hi - lo).to_numpy(zero_copy_only=False).astype(np.uint8)
                held.append((batch.column(0).slice(lo, hi - lo), flags, np.diff(words.first) + 1, tokens))
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield packed()
                    block, held, size = block + 1, [], 0
        if held:
            yield packed()

    return rows.mapInArrow(run, f"block bigint, ids array<{id_type}>, training binary, n_tokens binary, vocabulary binary, codes binary")


class Block:
    """One row of ``text_blocks``."""

    def __init__(self, row: dict):
        self.training = unpressed(row["training"], np.uint8)
        self.n_tokens = unpressed(row["n_tokens"], np.int64)
        self.vocabulary = unpressed(row["vocabulary"], np.uint64)
        self.codes = unpressed(row["codes"], np.uint32).astype(np.int64)
        self.trained = np.repeat(self.training, self.n_tokens)

    def bigrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(context, next, place of each token's bigram) over the block's distinct bigrams, by context."""
        size = len(self.vocabulary)
        end = np.searchsorted(self.vocabulary, END)
        pairs, place = np.unique(np.concatenate([[end], self.codes[:-1]]) * size + self.codes, return_inverse=True)
        return pairs // size, pairs % size, place


UNIGRAM_PACK = "part bigint, block bigint, words binary, counts binary"
UNIGRAM_COUNTS = "part bigint, block bigint, counts binary, stats array<double>"
BIGRAM_PACK = "part bigint, block bigint, contexts binary, sizes binary, next binary, next_count binary, counts binary"
BIGRAM_COUNTS = "part bigint, block bigint, seen binary, rare binary, mass binary, stats array<double>"


def _statistics(counts: np.ndarray) -> list[float]:
    seen = counts[counts > 0]
    return [float(seen.sum()), float(len(seen)), *np.bincount(np.minimum(seen, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1].astype(float)]


def _total(table: DataFrame) -> np.ndarray:
    """Sum of the parts' statistics: a few numbers."""
    sums = table.agg(*[F.coalesce(F.sum(F.get("stats", F.lit(i))), F.lit(0.0)) for i in range(DISCOUNTED + 3)]).first()
    return np.array(sums, np.float64)


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """Training counts of each block's vocabulary, cut into parts by word hash."""
    width = _part_width(parts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = Block(row)
                counts = np.bincount(b.codes, b.trained, len(b.vocabulary)).astype(np.uint32)
                rows = [(p, row["block"], pressed(b.vocabulary[i:j]), pressed(counts[i:j])) for p, i, j in _slices(b.vocabulary // width)]
                yield pa.RecordBatch.from_pylist([dict(zip(("part", "block", "words", "counts"), r, strict=True)) for r in rows])

    def add(table: pa.Table) -> pa.Table:
        words, begins = _read(table.column("words"), np.uint64)
        words, place = np.unique(words, return_inverse=True)
        total = np.bincount(place, _read(table.column("counts"), np.uint32)[0], len(words)).astype(np.int64)
        stats = [_statistics(total)] + [None] * (table.num_rows - 1)
        return pa.table({"part": table.column("part"), "block": table.column("block"), "counts": _cut(total[place], begins),
                         "stats": pa.array(stats, pa.list_(pa.float64()))})

    return blocks.mapInArrow(pack, UNIGRAM_PACK).groupBy("part").applyInArrow(add, UNIGRAM_COUNTS)


def _word_counts(table: pa.Table) -> np.ndarray:
    return _read(table.sort_by("part").column("counts"), np.int64)[0]


def count_bigrams(blocks: DataFrame, words: DataFrame, unigrams: Unigrams, parts: int) -> DataFrame:
    """Training counts of each block's bigrams, and what back-off weights need of their contexts."""
    width = _part_width(parts)

    def pack(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        b = Block(row)
        known = _word_counts(counts)
        context, following, place = b.bigrams()
        trained = np.bincount(place, b.trained, len(context)).astype(np.uint32)
        rows = []
        for p, i, j in _slices(b.vocabulary[context] // width):
            own, sizes = np.unique(context[i:j], return_counts=True)
            rows.append({"part": p, "block": row["block"], "contexts": pressed(b.vocabulary[own]), "sizes": pressed(sizes.astype(np.uint32)),
                         "next": pressed((b.vocabulary[following[i:j]] >> np.uint64(32)).astype(np.uint32)),
                         "next_count": pressed(known[following[i:j]]), "counts": pressed(trained[i:j])})
        return pa.Table.from_pylist(rows)

    def add(table: pa.Table) -> pa.Table:
        contexts, of_context = _read(table.column("contexts"), np.uint64)
        contexts, at = np.unique(contexts, return_inverse=True)
        context = np.repeat(at, _read(table.column("sizes"), np.uint32)[0])
        # Half a hash and the word's count tell the successors of one context apart.
        following, of_pair = _read(table.column("next"), np.uint32)
        next_count = _read(table.column("next_count"), np.int64)[0]
        pair = mix(contexts[context]) + mix((next_count.astype(np.uint64) << np.uint64(32)) + following)
        _, first, place = np.unique(pair, return_index=True, return_inverse=True)
        total = np.bincount(place, _read(table.column("counts"), np.uint32)[0], len(first)).astype(np.int64)
        owner, seen = context[first], total > 0
        discounted = seen & (total <= DISCOUNTED)
        rare = np.bincount(owner[discounted] * DISCOUNTED + total[discounted] - 1, minlength=len(contexts) * DISCOUNTED)
        rare = rare.astype(np.uint32).reshape(-1, DISCOUNTED)
        mass = np.bincount(owner[seen], unigrams.probability(next_count[first][seen]), len(contexts))
        return pa.table({
            "part": table.column("part"), "block": table.column("block"),
            "seen": _cut(total[place].astype(np.uint32), of_pair),
            "rare": _cut(rare[at], of_context), "mass": _cut(mass[at], of_context),
            "stats": pa.array([_statistics(total)] + [None] * (table.num_rows - 1), pa.list_(pa.float64())),
        })

    packed = blocks.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(pack, BIGRAM_PACK)
    return packed.groupBy("part").applyInArrow(add, BIGRAM_COUNTS)


def bigram_logs(count: np.ndarray, context_count: np.ndarray, rare: np.ndarray, mass: np.ndarray, base: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """log10 P(next | context) by Katz's rule.

    ``rare`` has how many successors of the context occur 1, 2, ... times and
    ``mass`` the unigram probability of all its successors. A context whose
    successors are all frequent keeps the share of one more occurrence for new ones.
    """
    c = np.maximum(context_count, 1)
    freed = (rare * (np.arange(1, DISCOUNTED + 1) * (1 - discount[1:-1]))).sum(axis=1) / c
    scale = np.where(freed > 0, 1.0, c / (c + 1))
    freed = np.where(freed > 0, freed, 1 / (c + 1))
    weight = np.where(context_count > 0, freed / np.maximum(1 - mass, 1e-12), 1.0)
    d = discount[np.minimum(count, DISCOUNTED + 1)]
    return np.log10(np.where(count > 0, scale * d * count / c, weight * base))


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all texts under a model learned from the rows where ``training`` holds.

    ``n_tokens`` counts words and the end of the text, ``n_known`` those that
    training has. ``base_score`` is the log10 probability under add-one unigrams,
    ``score`` that of the back-off model. Null and empty texts are an end
    alone; rows where ``training`` is null are only scored; repeated rows count as
    often as they occur. Without training rows every token is unseen.
    """
    parts = 2 * max(1, docs.rdd.getNumPartitions())
    blocks = stored_in_buckets(text_blocks(docs, doc_id, text, training), "block", parts, "text-blocks")
    words = stored(count_words(blocks, parts), "word-counts")
    unigrams = Unigrams.fit(_total(words))
    pairs = stored(count_bigrams(blocks, words, unigrams, parts), "bigram-counts")
    discount = discounts(_total(pairs)[2:])
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        b = Block(block.to_pylist()[0])
        from_words = counts.filter(pa.compute.is_valid(counts.column("counts")))
        of_pairs = counts.filter(pa.compute.is_valid(counts.column("seen"))).sort_by("part")
        count = _word_counts(from_words)
        context, following, place = b.bigrams()
        own, at = np.unique(context, return_inverse=True)
        rare = _read(of_pairs.column("rare"), np.uint32)[0].reshape(-1, DISCOUNTED)
        logs = bigram_logs(_read(of_pairs.column("seen"), np.uint32)[0], count[own][at], rare[at], _read(of_pairs.column("mass"), np.float64)[0][at],
                           unigrams.probability(count)[following], discount)
        base = np.log10((count + 1) / (unigrams.tokens + unigrams.words + 1))
        first = np.cumsum(b.n_tokens) - b.n_tokens
        return pa.table({
            "doc_id": block.column("ids").combine_chunks().flatten(), "n_tokens": b.n_tokens,
            "n_known": np.add.reduceat((count > 0)[b.codes].astype(np.int64), first),
            "train_tokens": np.full(len(first), unigrams.tokens),
            "base_score": np.add.reduceat(base[b.codes], first), "score": np.add.reduceat(logs[place], first),
            "trained": b.training.astype(bool),
        })

    both = words.select("part", "block", "counts", F.lit(None).cast("binary").alias("seen"), F.lit(None).cast("binary").alias("rare"),
                        F.lit(None).cast("binary").alias("mass")).unionByName(
        pairs.select("part", "block", F.lit(None).cast("binary").alias("counts"), "seen", "rare", "mass"))
    return blocks.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, trained boolean")
