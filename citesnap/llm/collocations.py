"""Phrases whose words occur together more often than chance, mined shard by shard (the SON scheme).

A phrase that occurs ``min_count`` times in a language must occur at least
``min_count / SHARDS`` times in one of ``SHARDS`` parts of the corpus. Every part is
mined completely at that lowered support, over 64-bit phrase hashes only. The union of
what is frequent in some part goes into a bitmap of fixed size, and a second pass counts
the phrases that the bitmap lets through, by their full text. A hash that two phrases
share can only let more through, so counts and results are exact.

Texts are lower-cased (A-Z), split at ``[.,;:!?]`` and line ends into pieces, and those
at spaces and tabs into words; phrases never cross a piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citesnap.llm.storage import stored
from citesnap.llm.words import Words, find_words, map_batches, mix, text_slices
from citesnap.operators.ordering import top_n_per_group

SHARDS = 4
FILTER_BITS = 26  # the bitmap takes 8 MB whatever the corpus; when it fills up, more phrases are counted by text
HELD = 3_000_000  # phrase hashes that a task holds before it combines equal ones
ROWS = 50_000  # rows of an output batch

_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~(_ENDS_PIECE | np.isin(np.arange(256), list(b" \t")))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _language_keys(languages: pa.Array) -> np.ndarray:
    """A 64-bit number per row that stands for its language."""
    coded = languages.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[coded.indices.to_numpy()]


def _phrases(words: Words, data: np.ndarray, keys: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, hashes, first words) of all phrases of 1 to ``max_words`` words; the language is part of the hash."""
    text = words.text_of
    piece = np.append(0, np.cumsum(_ENDS_PIECE[data]))[words.start] + text
    total = keys[text]
    for length in range(1, max_words + 1):
        n = max(len(words.hashes) - length + 1, 0)
        total = total[:n] * _STEP + words.hashes[length - 1 :]
        at = np.flatnonzero(piece[:n] == piece[length - 1 :])
        yield length, mix(total[at]), at


def _local_counts(max_words: int, shards: int):
    """Arrow function: per task, ``shard``, ``phrase_hash`` and ``n`` of every phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        held: list[np.ndarray] = []

        def combined() -> Iterator[pa.RecordBatch]:
            found, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            for lo in range(0, len(found), ROWS):
                part = found[lo : lo + ROWS].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), shard, np.int32)), pa.array(part), pa.array(n[lo : lo + ROWS])],
                    names=["shard", "phrase_hash", "n"])

        for batch in batches:
            languages = _language_keys(batch.column(0))
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, _IN_WORD)
                held += [hashes for _, hashes, _ in _phrases(words, data, languages[lo:hi], max_words)]
                if sum(map(len, held)) > HELD:
                    yield from combined()
        yield from combined()

    return run


def _bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """Which values the last ``bits`` bits of the hashes take: at most 2**bits / 64 numbers reach the driver."""
    slot = F.col("phrase_hash").bitwiseAND((1 << bits) - 1)
    one = F.expr(f"shiftleft(1L, cast(phrase_hash & 63 as int))")
    rows = hashes.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(one).alias("ones")).toArrow()
    bitmap = np.zeros((1 << bits) // 64, np.int64)
    bitmap[rows["place"].to_numpy()] = rows["ones"].to_numpy()
    return bitmap.view(np.uint64)


def _spelled(data: np.ndarray, words: Words, first: np.ndarray, length: int) -> pa.Array:
    """The phrases of ``length`` words that begin at the words ``first``, in lower case with single spaces."""
    word = (first[:, None] + np.arange(length)).ravel()
    size = words.end[word] - words.start[word] + 1  # with a space after each word
    size[length - 1 :: length] -= 1
    ends = np.append(0, np.cumsum(size))
    at = np.arange(ends[-1]) + np.repeat(words.start[word] - ends[:-1], size)
    letters = _LOWER[data[np.minimum(at, len(data) - 1)]]
    letters[np.delete(ends[1:], np.s_[length - 1 :: length]) - 1] = 32
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends[::length].astype(np.int64)), pa.py_buffer(letters))


def _text_counts(max_words: int, bitmap: Broadcast, bits: int):
    """Arrow function: ``lang``, ``words``, ``phrase`` and ``n`` of phrases in the bitmap; a language's words have 0 words and no text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, low = bitmap.value, np.uint64((1 << bits) - 1)
        for batch in batches:
            names = batch.column(0)
            languages = _language_keys(names)
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, _IN_WORD)
                if not len(words.start):
                    continue
                text = words.text_of
                for length, hashes, at in _phrases(words, data, languages[lo:hi], max_words):
                    slot = hashes & low
                    passed = (frequent[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    _, index, n = np.unique(hashes[passed], return_index=True, return_counts=True)
                    first = at[passed][index]
                    yield _rows(names.take(pa.array(lo + text[first])), length, _spelled(data, words, first, length), n)
                per_text = np.diff(words.first)
                yield _rows(names.slice(lo, hi - lo), 0, pa.array([""] * (hi - lo), pa.large_string()), per_text)

    def _rows(lang: pa.Array, length: int, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [lang.cast(pa.string()), pa.array(np.full(len(n), length, np.int32)), phrase.cast(pa.string()), pa.array(n.astype(np.int64))],
            names=["lang", "words", "phrase", "n"])

    return run


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text", max_words: int = 3, min_count: int = 10,
                  shards: int = SHARDS) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of every phrase that a language holds ``min_count`` times or more.

    A row with 0 words and an empty phrase gives each language's number of words.
    Null languages count as ``und``, null texts as empty; repeated rows count each time.
    """
    rows = docs.select(F.coalesce(docs[f"`{lang}`"].cast("string"), F.lit("und")).alias("lang"), docs[f"`{text}`"].alias("text"))
    local = map_batches(rows, _local_counts(max_words, shards), "shard int, phrase_hash bigint, n bigint")
    local_support = -(-min_count // shards)
    frequent = local.groupBy("phrase_hash", "shard").agg(F.sum("n").alias("n")).where(F.col("n") >= local_support)
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(frequent, FILTER_BITS))
    counted = map_batches(rows, _text_counts(max_words, bitmap, FILTER_BITS), "lang string, words int, phrase string, n bigint")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("words") == 0) | (F.col("n") >= min_count))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", max_words: int = 3, min_count: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts where it is cut, ``n`` all
    words of the language. The score is a million times a*a / (l*r), rounded down, at the
    cut where that is lowest (of equal ones the first). A phrase is left out if a longer
    frequent phrase that holds it occurs at least half as often. Ties go to the more
    frequent phrase, then to the first in byte order. Empty tables give no rows.
    """
    counts = stored(phrase_counts(docs, lang, text, max_words, min_count), "phrase-counts")
    frequent = counts.where("words > 0").select("lang", "phrase", F.col("n").alias("part_n"))
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    cuts = (
        cuts.join(frequent.toDF("lang", "left", "l"), ["lang", "left"])
        .join(frequent.toDF("lang", "right", "r"), ["lang", "right"])
        # Counts of up to 14 digits keep every product within 38 digits.
        .withColumn("score", F.expr("(cast(a as decimal(14)) * cast(a as decimal(14)) * 1000000BD) div (cast(l as decimal(14)) * cast(r as decimal(14)))"))
    )
    scored = cuts.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    held = (
        phrases.where("words > 2").withColumn("w", F.split("phrase", " "))
        .select("lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
        .select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
        .groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    )
    own = scored.join(held, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    listed = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_n_per_group(listed, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank", salt_buckets=64)
    words = counts.where("words = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
