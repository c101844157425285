"""Near-duplicate lines across a corpus: MinHash files, SimHash distance, edit similarity, connected groups.

Lines are compared as word sequences, without case, punctuation and spacing; in scripts
without spaces each character is a word. Equal lines are one node from the start. Lines
that are 80 percent similar share at least two thirds of all their words, counted with
repeats. Each line is filed under ``BANDS`` keys of ``ROWS`` smallest word hashes, so
two such lines meet in a file with a chance of 1 - (1 - (2/3)**4)**14 = 95 percent or more.
In lines of ``LONG_LINE`` words or more, words of up to ``SHORT`` bytes, such as "the" and "of",
are drawn less often than others: nearly all such lines have them, and files named by them alone would hold much of the corpus.
In a file, lines are first compared with its first line, and only those not yet in its
group with one another. Before any text is compared, pairs go that differ in more words
than similar lines can. Fingerprints are made in Arrow batches; the rest is SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citesnap.llm.components import connected
from citesnap.llm.storage import discard, stored
from citesnap.llm.words import ALPHANUMERIC, find_words, map_batches, mix, text_slices, unspaced_breaks

DISTANCE = 20  # lines that are 80 percent similar differ in 13 of 64 bits on average; one pair in a hundred differs in more than 20
BANDS, ROWS = 14, 4
TOGETHER = 5
SHORT = 4
LONG_LINE = 16
LINE = ["line_key", "simhash", "odd", "n"]  # what comparing two lines of a file takes
HAS_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_ORDERS = np.random.Generator(np.random.PCG64(20250117)).integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _fingerprints(line: np.ndarray, words: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit SimHash of each line's words, and the keys of its files (a row of ``BANDS``).

    The second, third and further occurrences of a word count as words of their own.
    Line number, half a word hash and whether the word is short share 64 bits, so one sort
    finds them. In each order only one in 16 of the short words keeps its place; the rest come
    after all others. A line's fingerprints depend on its words alone, not on the lines around it. Each of 32
    sums counts two bits, in lanes of 32 bits.
    """
    half, one = np.uint64(32), np.uint64(1)
    both = np.sort((line.astype(np.uint64) << half) | (words >> half | one) - (~short).astype(np.uint64))
    at = np.arange(len(both))
    new = np.append(True, both[1:] != both[:-1])[: len(both)]
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    first = np.flatnonzero(np.diff(both >> half, prepend=np.uint64(2**64 - 1)))
    n = np.diff(np.append(first, len(both))).astype(np.uint64)
    hashes = mix((both << half) + occurrence.astype(np.uint64))
    lanes, low = np.uint64(0x0000_0001_0000_0001), np.uint64(0xFFFF_FFFF)
    simhash, files = np.zeros(len(first), np.uint64), np.zeros((len(first), BANDS), np.int32)
    if not len(first):
        return simhash, files
    for k in map(np.uint64, range(32)):
        ones = np.add.reduceat((hashes >> k) & lanes, first)
        for count, bit in ((ones & low, k), (ones >> half, k + half)):
            simhash |= (2 * count > n).astype(np.uint64) << bit
    is_short, lot, last = np.flatnonzero(both & one), np.uint64(15), np.uint64(15 << 60)
    for band, orders in enumerate(_ORDERS):
        key = np.zeros(len(first), np.uint64)
        for order in orders:  # an odd factor puts the hashes in another order
            ranks = hashes * order
            drawn = ranks[is_short]
            ranks[is_short] = np.where((drawn >> np.uint64(20)) & lot, drawn | last, drawn)
            key = mix(key + np.minimum.reduceat(ranks, first))
        files[:, band] = (key >> half).astype(np.uint32).view(np.int32)
    return simhash, files


def _word_characters(words: np.ndarray, n: np.ndarray) -> pa.Array:
    """Each line as a string with one character a word, from U+4E00 on: three bytes each in UTF-8."""
    code = 0x4E00 + (words % np.uint64(20_000)).astype(np.int64)
    data = np.stack([0xE0 | code >> 12, 0x80 | code >> 6 & 63, 0x80 | code & 63], axis=1).astype(np.uint8)
    ends = np.append(0, 3 * np.cumsum(n)).astype(np.int32)
    return pa.StringArray.from_buffers(len(n), pa.py_buffer(ends), pa.py_buffer(data))


def _odd_words(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """64 bits a line: each tells whether an odd number of its words have the bit's number.

    An inserted or deleted word turns one bit over, a replaced one at most two. The
    numbers follow from the characters of ``_word_characters``, so equal characters agree.
    """
    return np.bitwise_xor.reduceat(np.uint64(1) << (words % np.uint64(20_000) % np.uint64(64)), at)


def fingerprints(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line_key``, ``n`` (words), ``odd``, ``simhash``, ``files`` and ``coded`` of every line with words.

    ``coded`` has one character a word; different words share one with a chance
    of 1 in 20,000. Where a line repeats one of the same batch or has fewer than
    ``min_words``, it is null, ``files`` is empty and ``simhash`` is 0.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    names = ["doc_id", "line_no", "line_key", "n", "odd", "simhash", "files", "coded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                found = find_words(data, offsets, ALPHANUMERIC, breaks=unspaced_breaks(data))
                words = found.hashes
                if not len(words):
                    continue
                newlines = np.append(0, np.cumsum(data == 10))
                line = newlines[found.start] + found.text_of
                at = np.flatnonzero(np.diff(line, prepend=-1))
                n = np.diff(np.append(at, len(line)))
                place = (np.arange(len(words)) - np.repeat(at, n)).astype(np.uint64)
                keys = mix(np.add.reduceat(mix(words + mix(place)), at))
                new = np.zeros(len(n), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= n >= min_words
                simhash = np.zeros(len(n), np.uint64)
                simhash[new], files = _fingerprints(np.repeat(np.arange(new.sum()), n[new]), words[np.repeat(new, n)],
                                                       ((found.end - found.start <= SHORT) & np.repeat(n >= LONG_LINE, n))[np.repeat(new, n)])
                file_ends = np.append(0, BANDS * np.cumsum(new)).astype(np.int32)
                owner = found.text_of[at]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo).take(pa.array(owner)),
                    pa.array((newlines[found.start[at]] - newlines[offsets[owner]]).astype(np.int32)),
                    pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32)), pa.array(_odd_words(words, at).view(np.int64)),
                    pa.array(simhash.view(np.int64)), pa.ListArray.from_arrays(pa.array(file_ends), pa.array(files.ravel())),
                    pa.compute.if_else(pa.array(new), _word_characters(words, n), pa.scalar(None, pa.string())),
                ], names=names)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {id_type}, line_no int, line_key bigint, n int, odd bigint, simhash bigint, files array<int>, coded string")


def _most_edits(longest: Column, percent: int) -> Column:
    return F.floor((100 - percent) * longest / 100).cast("int")


def _close(a: str, b: str, percent: int) -> Column:
    """Fingerprints and lengths that similar lines can have."""
    distance, turned = (F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in ("simhash", "odd"))
    most = _most_edits(F.greatest(f"{a}.n", f"{b}.n"), percent)
    return (distance <= DISTANCE) & (turned <= 2 * most) & (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= most)


def _verified(pairs: DataFrame, coded: DataFrame, percent: int) -> DataFrame:
    """Pairs of line keys whose edit similarity, counted in words, is ``percent`` or more."""
    a, b = coded.toDF("a", "a_words"), coded.toDF("b", "b_words")
    longest = F.greatest(F.length("a_words"), F.length("b_words"))
    return (
        pairs.join(a, "a").join(b, "b")
        .withColumn("most", _most_edits(longest, percent))
        .where(F.expr("levenshtein(a_words, b_words, most) >= 0"))  # -1: more than that
        .select("a", "b")
    )


def _shared_files(distinct: DataFrame, first: int) -> DataFrame:
    """Lines under ``TOGETHER`` of their keys, in files with two lines or more, and the first line of each file."""
    number = F.shiftleft((F.col("band") + first).cast("bigint"), 32) + F.col("key")
    filed = (
        distinct.select(F.posexplode(F.slice("files", first + 1, TOGETHER)).alias("band", "key"), *LINE)
        .select(number.alias("file"), *LINE)
    )
    in_file = Window.partitionBy("file")
    leader = F.min(F.struct(*LINE)).over(in_file)
    return stored(filed.withColumn("leader", leader).withColumn("members", F.count("*").over(in_file)).where("members > 1").drop("members"), "filed-lines")


def line_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``line_no``, ``group_key`` and ``kept`` of every line with words.

    Two lines are similar if inserting, deleting and replacing at most
    ``100 - percent`` percent of the longer one's words turns one into the other.
    Of each group of similar lines the one with the smallest (doc_id, line_no)
    is kept; a null id comes first. Lines of fewer than ``min_words`` words are
    only grouped with equal ones. Lines without words, and null and empty texts,
    have no rows. Repeated rows count as one document.
    """
    lines = stored(fingerprints(docs, doc_id, text, min_words), "lines")
    distinct = stored(lines.where("coded is not null").drop("doc_id", "line_no").dropDuplicates(["line_key"]), "distinct-lines")
    places = stored(lines.select("doc_id", "line_no", "line_key"), "line-places")
    discard(lines)

    # A few files at a time, so that the shuffled rows of all files never lie on disk together.
    parts = [_shared_files(distinct, first) for first in range(0, BANDS, TOGETHER)]
    shared = reduce(DataFrame.unionAll, parts)
    to_leader = (
        shared.select(F.struct(*LINE).alias("x"), F.col("leader").alias("y"))
        .where("x.line_key != y.line_key").where(_close("x", "y", percent))
        .select(F.col("x.line_key").alias("a"), F.col("y.line_key").alias("b")).distinct()
    )
    candidates = stored(to_leader, "line-pairs")
    coded = stored(distinct.select("line_key", "coded"), "line-words")
    discard(distinct)
    first = stored(_verified(candidates, coded, percent), "line-links")
    discard(candidates)

    # Files whose lines are in one group by now have nothing left to compare.
    linked = connected(first)
    discard(first)
    roots = linked.toDF("line_key", "root")
    in_file = Window.partitionBy("file")
    mixed = []
    for part in parts:
        mixed.append(stored(
            part.drop("leader").join(roots, "line_key", "left").withColumn("root", F.coalesce("root", "line_key"))
            .withColumn("least", F.min("root").over(in_file)).withColumn("most", F.max("root").over(in_file))
            .where("least != most").drop("least", "most"), "mixed-files"))
        discard(part)
    rooted = reduce(DataFrame.unionAll, mixed)
    x, y = rooted.alias("x"), rooted.alias("y")
    across = x.join(y, (F.col("x.file") == F.col("y.file")) & (F.col("x.line_key") < F.col("y.line_key"))
                    & (F.col("x.root") != F.col("y.root")) & _close("x", "y", percent))
    candidates = stored(across.select(F.col("x.line_key").alias("a"), F.col("y.line_key").alias("b")).distinct(), "line-pairs")
    second = stored(_verified(candidates, coded, percent), "line-links")
    groups = connected(roots.union(second)).toDF("line_key", "group_key")
    discard(candidates, second, coded, linked, *mixed)

    members = places.distinct().join(groups, "line_key", "left").select("doc_id", "line_no", F.coalesce("group_key", "line_key").alias("group_key"))
    place = F.struct("doc_id", "line_no")
    kept = members.groupBy("group_key").agg(F.min(place).alias("kept_place"))
    return members.join(kept, "group_key").select("doc_id", "line_no", "group_key", place.eqNullSafe(F.col("kept_place")).alias("kept"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with each group of similar lines left in one place only.

    Documents that lose all their words this way are left out; all others stay,
    also those that had none. Rows with a null id are told apart by their texts.
    """
    own_id = F.struct(docs[f"`{doc_id}`"].alias("id"), F.when(docs[f"`{doc_id}`"].isNull(), F.xxhash64(docs[f"`{text}`"])).alias("text"))
    groups = line_groups(docs.select(own_id.alias("doc_id"), docs[f"`{text}`"].alias("text")), **options)
    dropped = groups.where(~F.col("kept")).groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped")).toDF("dropped_from", "dropped")
    cut = docs.join(dropped, own_id.eqNullSafe(dropped["dropped_from"]), "left")
    rest = F.array_join(F.filter(F.split(F.col(f"`{text}`"), "\n"), lambda line, i: ~F.array_contains("dropped", i)), "\n")
    left = F.when(F.col("dropped").isNull(), F.col(f"`{text}`")).otherwise(rest)
    return (
        cut.withColumn(text, left).where(F.col("dropped").isNull() | F.col(f"`{text}`").rlike(HAS_WORDS))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
