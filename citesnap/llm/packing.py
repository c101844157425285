"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are encoded and cut into pieces of at most the sequence length. How
the lengths combine is planned on the histogram of lengths alone, which has at
most ``size`` entries however large the corpus: combinations of one, two, three
and four lengths that fill a sequence exactly are looked up by their complement and
consumed as often as pieces are available, and what remains is packed best fit. The
plan then gives the k-th piece of a length its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citesnap.llm.storage import stored
from citesnap.llm.words import find_words, map_batches, text_slices


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once per task.

    Right for tokenizers that drop white space and encode its neighbours apart.
    """

    BAR = "|"
    TOGETHER = 2000

    def __init__(self, path: str, remember: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode words in long runs with a bar between them; words that hold a bar are encoded alone."""
        bar = self._ids(self.BAR)[0]
        alone = [i for i, w in enumerate(words) if self.BAR in w]
        apart = set(alone)
        rest = [i for i in range(len(words)) if i not in apart]
        ids, sizes = [self._ids(words[i]) for i in alone], []
        sizes.append(np.array([len(x) for x in ids], np.int64))
        for at in range(0, len(rest), self.TOGETHER):
            run = self._ids(f" {self.BAR} ".join(words[i] for i in rest[at : at + self.TOGETHER]))
            bars = run == bar
            ids.append(run[~bars])
            sizes.append(np.diff(np.concatenate([[-1], np.flatnonzero(bars), [len(run)]])) - 1)
        size = np.concatenate(sizes)
        keys = np.concatenate([self.keys, keys[np.array(alone + rest, np.int64)]])
        order = np.argsort(keys)
        begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(size) - size])
        self.keys, self.begin, self.size = keys[order], begin[order], np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets of each text in ids)."""
        words = find_words(data, offsets, lower=False)
        keys, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if not len(keys):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.keys) > self.remember:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            body, first = data.tobytes(), first[new]
            spans = zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)
            self._learn(keys[new], [body[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.keys, keys)
        n = self.size[at][inverse]
        ends = np.cumsum(n)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[at][inverse] - (ends - n), n)]
        return ids, np.concatenate([[0], ends])[words.first]


PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint, block bigint, nth bigint"


def cut_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """One row per piece: its place in the document, a checksum of its ids, and its number among equal lengths of its block."""
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId()
        encoder, seen = WordEncoder(tokenizer), np.zeros(size + 1, np.int64)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                ids, first = encoder.encode(data, offsets)
                row, piece, start, length, crc = [], [], [], [], []
                for d in range(hi - lo):
                    own = np.append(ids[first[d] : first[d + 1]], np.uint32(end_id)).astype("<u4")
                    for k, at in enumerate(range(0, len(own), size)):
                        part = own[at : at + size]
                        row.append(lo + d), piece.append(k), start.append(at), length.append(len(part))
                        crc.append(zlib.crc32(part.tobytes()))
                length = np.array(length, np.int64)
                nth = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
                seen += np.bincount(length, minlength=size + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(row), block)), pa.array(nth)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"])

    return map_batches(docs, run, f"doc_id {id_type}, {PIECES}")


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(times, lengths) so that every available length is used and no sum exceeds ``size``.

    Works on counts: its time and the plan's length depend on the number of
    distinct lengths, not on the number of pieces.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] += n
    plan: list[tuple[int, tuple[int, ...]]] = []

    def take(*lengths: int) -> None:
        need = {x: lengths.count(x) for x in lengths}
        times = min(int(left[x]) // n for x, n in need.items())
        if times > 0:
            for x, n in need.items():
                left[x] -= times * n
            plan.append((times, lengths))

    take(size)
    for a in range(size - 1, 0, -1):  # long pieces first: they have the fewest partners
        if left[a]:
            take(a, size - a) if size - a != a or left[a] > 1 else None
        gap = size - a
        for pair in range(2):  # pairs, then triples of shorter pieces that fill the gap
            if not left[a] or gap < 2:
                break
            if pair == 0:
                b = np.arange(1, gap // 2 + 1)
                for x in b[(left[b] > 0) & (left[gap - b] > 0)][::-1].tolist():
                    take(a, gap - x, x)
                    if not left[a]:
                        break
            else:
                for c in np.flatnonzero(left[: gap // 3 + 1]).tolist():
                    rest = gap - c
                    b = np.arange(c, rest // 2 + 1)
                    for x in b[(left[b] > 0) & (left[rest - b] > 0)][::-1][:1].tolist():
                        take(a, rest - x, x, c)
                    if not left[a]:
                        break

    # Best fit: each open kind of sequence is (room, times, lengths); equal ones stay together.
    rooms: list[tuple[int, int, tuple[int, ...]]] = []
    for a in range(size, 0, -1):
        n = int(left[a])
        while n:
            at = bisect_right(rooms, (a,))
            if at < len(rooms):
                room, times, lengths = rooms.pop(at)
                per = min(room // a, max(1, n // times))
                used = min(times, n // per)
                if used < times:
                    insort(rooms, (room, times - used, lengths))
                insort(rooms, (room - per * a, used, (*lengths, *[a] * per)))
                n -= used * per
            else:
                per = min(size // a, n)
                used = n // per
                insort(rooms, (size - per * a, used, (a,) * per))
                n -= used * per
    return plan + [(times, lengths) for _, times, lengths in rooms]


def _slots(plan: list[tuple[int, tuple[int, ...]]], size: int) -> tuple[np.ndarray, ...]:
    """Arrays sorted by (length, first rank): which ranks of a length go to which sequences, at which offset."""
    rank, base, rows = np.zeros(size + 1, np.int64), 0, []
    for times, lengths in plan:
        offset = 0
        for x in lengths:
            rows.append((x, int(rank[x]), base, offset))
            rank[x] += times
            offset += x
        base += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its sequence and offset.

    ``tokenizer`` is a file that all executors can read. Null and empty texts
    are the end id alone. Repeated rows are packed as often as they occur, null
    ids stay null, and other columns are left out.
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, doc_id, text, tokenizer, size, end_id), "pieces")
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    # Ranks of a length run through the blocks in order: at most one row per length and block.
    first = stored(
        per_block.withColumn("first", F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")),
        "piece-counts",
    )
    counts = {r["length"]: r["n"] for r in first.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(plan_sequences(counts, size), size))
    starts = first.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("length", "first"))).alias("firsts"))
    ranked = pieces.join(starts, "block").withColumn("rank", F.col("nth") + F.col("firsts")[F.col("length")]).drop("firsts", "block", "nth")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, begin, base, offset = slots.value
        wide = np.int64(1) << 48
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(lengths * wide + begin, length * wide + rank, "right") - 1
            columns = [*batch.columns[:-1], pa.array(base[at] + rank - begin[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    id_type = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
