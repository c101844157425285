"""Draw documents that resemble a target collection: importance resampling over hashed words and word pairs.

The corpus is counted by segments. New lines cut texts into lines; equal lines, wherever
they stand, are counted once and multiplied by their occurrences. Word pairs that cross
from one line into the next are added from the texts. What reaches the driver is one
number per bucket, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citesnap.llm.storage import stored
from citesnap.llm.words import ALPHANUMERIC, Words, find_words, map_batches, per_text, text_slices
from citesnap.operators.ordering import global_positions

BUCKETS = 10_000
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _one_byte_later(crc: np.ndarray) -> np.ndarray:
    """The CRC-32 register after one zero byte."""
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ ((crc & np.uint32(1)) * np.uint32(0xEDB88320))
    return crc


# What each byte of the register becomes after 1, 2, 4, ... zero bytes: appending is linear.
_BYTES = np.arange(256, dtype=np.uint32)
_LATER = [np.stack([_one_byte_later(_BYTES << np.uint32(8 * j)) for j in range(4)])]


def _after(crc: np.ndarray, power: int) -> np.ndarray:
    while len(_LATER) <= power:
        _LATER.append(_after(_LATER[-1], len(_LATER) - 1))
    table = _LATER[power]
    out = table[0][crc & np.uint32(255)]
    for j in range(1, 4):
        out = out ^ table[j][(crc >> np.uint32(8 * j)) & np.uint32(255)]
    return out


def word_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of the bytes of each range start:end."""
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    long = np.flatnonzero(end - start > LONG_WORD)
    live, at = np.flatnonzero(end - start <= LONG_WORD), 0
    while len(live):
        now = crc[live]
        crc[live] = _LATER[0][0][(now ^ data[start[live] + at]) & np.uint32(255)] ^ (now >> np.uint32(8))
        at += 1
        live = live[start[live] + at < end[live]]
    crc = ~crc
    crc[long] = [zlib.crc32(data[start[i] : end[i]]) for i in long]
    return crc


def pair_crcs(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of "a b", from those of a and b and the length of b."""
    now = ~first
    crc = ~(_LATER[0][0][(now ^ np.uint32(32)) & np.uint32(255)] ^ (now >> np.uint32(8)))
    for power in range(int(length.max(initial=0)).bit_length()):
        some = np.flatnonzero((length >> power) & 1)
        crc[some] = _after(crc[some], power)
    return crc ^ second


def _features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the bucket of each, the words that another one of the text follows, and the buckets of those pairs."""
    data = _LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    crc = word_crcs(data, words.start, words.end)
    text = words.text_of
    pair = np.flatnonzero(text[:-1] == text[1:])
    pairs = pair_crcs(crc[pair], crc[pair + 1], (words.end - words.start)[pair + 1])
    return words, crc % np.uint32(buckets), pair, pairs % np.uint32(buckets)


def _summed(column_count: int, buckets: int, features: Callable) -> Callable:
    """Arrow function: the bucket counts of a whole task as one row per bucket that occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            times = batch.column(1).to_numpy() if column_count > 1 else np.ones(batch.num_rows, np.int64)
            for lo, hi, data, offsets in text_slices(batch.column(0)):
                for found, text in features(data, offsets):
                    np.add.at(total, found, times[lo:hi][text])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return run


def bucket_counts(rows: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``: how many words and word pairs of all texts fall into each bucket."""
    def in_lines(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, single, pair, pairs = _features(data, offsets, buckets)
        yield single, words.text_of
        yield pairs, words.text_of[pair]

    def across_lines(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data = _LOWER[data]
        words = find_words(data, offsets, ALPHANUMERIC)
        line, text_of = np.append(0, np.cumsum(data == 10))[words.start], words.text_of
        pair = np.flatnonzero((text_of[:-1] == text_of[1:]) & (line[:-1] != line[1:]))
        a, b = (word_crcs(data, words.start[at], words.end[at]) for at in (pair, pair + 1))
        yield pair_crcs(a, b, (words.end - words.start)[pair + 1]) % np.uint32(buckets), text_of[pair]

    texts = rows.select(F.col(f"`{text}`").alias("text")).where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''").groupBy("line").agg(F.count("*").alias("times"))
    schema = "bucket bigint, n bigint"
    within = map_batches(lines, _summed(2, buckets, in_lines), schema)
    across = map_batches(texts, _summed(1, buckets, across_lines), schema)
    return within.unionByName(across).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, a thousand times the log of how much more often the target has it, rounded down."""
    counts = []
    for rows in (docs, target):
        found = bucket_counts(rows, text, buckets).toArrow()  # at most one row a bucket
        n = np.zeros(buckets, np.int64)
        n[found["bucket"].to_numpy()] = found["n"].to_numpy()
        counts.append(n.tolist())
    source, wanted = map(sum, counts)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (source + buckets) / ((s + 1) * (wanted + buckets))))
        for s, t in zip(*counts, strict=True)
    ], np.int64)


def _luck(doc_id: Column, seed: int) -> Column:
    """A thousandfold Gumbel draw that depends on seed and id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(2.0**32))))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 25,
             min_words: int = 20, seed: int = 7, buckets: int = BUCKETS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_features``, ``weight``, ``score`` and ``rank``, which is null for rows that weren't drawn.

    ``weight`` is the mean gain of a text's features, ``score`` adds the luck of the draw.
    Of the rows with ``min_words`` words or more, ``percent`` percent with the highest scores are
    drawn without replacement; ties go to the smaller id, a null id first. Null and empty texts
    have weight 0. Repeated rows are rows of their own. Input columns named like results are
    replaced; ``keep`` names those to carry along (default: all).
    """
    gains = bucket_gains(docs, target, text, buckets)

    def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        words, single, pair, pairs = _features(data, offsets, buckets)
        gain = gains[single]
        gain[pair] += gains[pairs]
        n_words = np.diff(words.first)
        total = np.diff(np.append(0, np.cumsum(gain))[words.first])
        n_features = np.maximum(2 * n_words - 1, 0)
        return [n_features, total // np.maximum(n_features, 1), n_words >= min_words]

    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("score", "rank")]
    weighed = per_text(docs, text, "n_features bigint, weight bigint, eligible boolean", measure, kept)
    scored = stored(weighed.withColumn("score", F.col("weight") + _luck(weighed[f"`{doc_id}`"], seed)), "sampling-scores")
    drawn = scored.where("eligible").select(F.floor(F.count("*") * percent / 100)).scalar()
    placed = global_positions(scored, [F.desc("eligible"), F.desc("score"), F.asc(f"`{doc_id}`")], "rank")
    rank = F.when(F.col("eligible") & (F.col("rank") <= drawn), F.col("rank"))
    return placed.withColumn("rank", rank).drop("eligible")
