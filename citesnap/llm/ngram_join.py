"""Documents whose sets of word n-grams are similar, joined by vertical partitioning.

The order of all n-gram hashes is cut into fragments. A fragment sees its part of
every document's set and finds which of its n-grams several different sets
share; the parts are then summed per set. A set can only be similar to another one
if it shares enough of its n-grams, so most sets end there. The rest meet in small
groups, where overlaps are again counted fragment by fragment and summed per pair.

Equal sets are one node from the start, and a group reports only the links that
hold it together, so copies never multiply into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citesnap.llm.components import connected
from citesnap.llm.storage import stored
from citesnap.llm.words import find_words, map_batches, mix, per_text, text_slices, window_hashes

BLOCK = 1000  # sets compared with each other in one piece of work
COLUMNS = 2048  # n-grams whose overlaps are counted at once


def ngram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first of each text, key of each text's set); sorted, distinct hashes per text.

    A text of fewer words is one n-gram; texts without words have none and key 0.
    """
    words = find_words(data, offsets)
    hashes, at = window_hashes(words, size)
    text = words.text_of[at]
    count = np.diff(words.first)
    for d in np.flatnonzero((count > 0) & (count < size)):
        total = np.array([count[d]], np.uint64)
        for h in words.hashes[words.first[d] : words.first[d + 1]]:
            total = mix(total + h)
        hashes, text = np.append(hashes, total), np.append(text, d)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    first = np.searchsorted(text, np.arange(len(offsets)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    n = np.diff(first).astype(np.uint64)
    return hashes, first, np.where(n > 0, mix(sums[first[1:]] - sums[first[:-1]] + n), np.uint64(0))


def with_set_keys(docs: DataFrame, text: str, size: int, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` and ``set_key``, a hash of the whole set (0: no words)."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        _, first, keys = ngram_sets(data, offsets, size)
        return [np.diff(first), keys.view(np.int64)]

    return per_text(docs, text, "n_shingles bigint, set_key bigint", measure, keep)


def _runs(groups: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.concatenate([np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)), [len(groups)]])


def _cut(part: np.ndarray, hashes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Hashes and their sets' keys as one row per part."""
    order = np.argsort(part, kind="stable")
    part, hashes, keys = part[order], hashes[order], keys[order]
    ends = _runs(part)
    pairs = list(zip(ends[:-1], ends[1:], strict=True))
    new = np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0
    new[ends[:-1]] = True  # each row begins with a key of its own
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(keys))).astype(np.uint32)
    at = np.searchsorted(starts, ends)
    owners = keys[starts]
    return pa.RecordBatch.from_arrays([
        pa.array(part[ends[:-1]].astype(np.int64)),
        pa.array([hashes[a:b].tobytes() for a, b in pairs], pa.binary()),
        pa.array([owners[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
        pa.array([lengths[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
    ], names=["part", "hashes", "owners", "lengths"])


PARTS = "part bigint, hashes binary, owners binary, lengths binary"


def _joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All (hash, key) pairs of the rows made by ``_cut``."""
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    return read("hashes", np.uint64), np.repeat(read("owners", np.uint64), read("lengths", np.uint32))


def shared_ngrams(docs: DataFrame, text: str, size: int, parts: int) -> DataFrame:
    """``(set_key, shared)``: the n-grams of each set that another, different set has as well, rare ones first."""
    width = np.uint64(2**64 // parts + 1)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                hashes, first, keys = ngram_sets(data, offsets, size)
                _, once = np.unique(keys, return_index=True)
                once = once[~np.isin(keys[once], seen) & (keys[once] != 0)]
                seen = np.concatenate([seen, keys[once]])
                wanted = np.zeros(len(keys), bool)
                wanted[once] = True
                n = np.diff(first)
                pick = np.repeat(wanted, n)
                if pick.any():
                    hashes, owner = hashes[pick], np.repeat(keys, n)[pick]
                    yield _cut(hashes // width, hashes, owner)

    def count(table: pa.Table) -> pa.Table:
        hashes, owner = _joined(table)
        once = np.unique(mix(hashes) + owner, return_index=True)[1]  # a set may come from several tasks
        hashes, owner = hashes[once], owner[once]
        _, group, n = np.unique(hashes, return_inverse=True, return_counts=True)
        common = n[group] > 1
        # Rare n-grams come first in the global order: the top bits tell how many sets have one.
        level = np.log2(n[group[common]]).astype(np.uint64)
        hashes, owner = (level << np.uint64(58)) | (hashes[common] >> np.uint64(6)), owner[common]
        order = np.argsort(owner, kind="stable")
        if not len(order):
            return pa.table({n: pa.array([], t) for n, t in zip(("part", "hashes", "owners", "lengths"), (pa.int64(), *[pa.binary()] * 3), strict=True)})
        return pa.Table.from_batches([_cut(owner[order] // width, hashes[order], owner[order])])

    def gather(table: pa.Table) -> pa.Table:
        hashes, owner = _joined(table)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        ends = _runs(owner)
        return pa.table({
            "set_key": pa.array(owner[ends[:-1]].view(np.int64)),
            "shared": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64))),
        })

    return (
        map_batches(docs.select(F.col(f"`{text}`")), fragments, PARTS)
        .groupBy("part").applyInArrow(count, PARTS)
        .groupBy("part").applyInArrow(gather, "set_key bigint, shared array<bigint>")
    )


def _links(keys: np.ndarray, sizes: np.ndarray, first: np.ndarray, hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, smallest set reached) for the sets of one piece of work that link with a smaller one."""
    n = len(keys)
    known, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), np.diff(first))
    common = count[column] > 1
    row, column = row[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((n, n), np.float32)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + COLUMNS))
        own, place = np.unique(row[at:end], return_inverse=True)
        part = np.zeros((len(own), COLUMNS), np.float32)
        part[place, column[at:end] - column[at]] = 1
        overlap[np.ix_(own, own)] += part @ part.T
        at = end
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = 100 * overlap >= percent * union
    np.fill_diagonal(linked, True)
    label = np.argsort(np.argsort(keys))  # ranks, so that the smallest key wins
    by_rank = np.sort(keys)
    while True:
        reached = np.where(linked, label[None, :], n).min(axis=1)
        reached = np.minimum(reached, label)
        if (reached == label).all():
            break
        label = reached
    root = by_rank[label]
    return keys[root != keys], root[root != keys]


def similar_sets(docs: DataFrame, text: str, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, root)``: set keys that belong together, as in ``connected``."""
    parts = 2 * max(1, docs.rdd.getNumPartitions())
    shared = shared_ngrams(docs, text, size, parts)
    enough = F.ceil(F.col("n_shingles") * percent / 100)
    near = stored(
        shared.where(F.size("shared") > 0).join(sets, "set_key").where(F.size("shared") >= enough), "near-sets")

    # Two similar sets have one of their first few shared n-grams in common.
    prefix = near.select("set_key", F.explode(F.slice("shared", F.lit(1), F.size("shared") - enough.cast("int") + 1)).alias("ngram"))
    leaders = prefix.groupBy("ngram").agg(F.min("set_key").alias("leader"))
    groups = connected(prefix.join(leaders, "ngram").select("set_key", "leader").where("set_key != leader").distinct())

    # Groups of up to BLOCK sets are one piece of work; larger ones meet block by block.
    grouped = near.join(groups.union(groups.select("root", "root").distinct()).toDF("set_key", "group"), "set_key")
    blocks = (
        groups.groupBy(F.col("root").alias("group")).agg(F.ceil((F.count("*") + 1) / (BLOCK // 2)).alias("n"))
        .withColumn("n", F.when(F.col("n") <= 2, 1).otherwise(F.col("n")))
    )
    own = F.pmod(F.xxhash64("set_key"), F.col("n"))
    pieces = (
        grouped.join(blocks, "group").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
        .withColumn("piece", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("task", F.when(F.col("n") == 1, F.pmod("group", F.lit(parts))).otherwise(F.col("piece")))
        .select("task", "piece", "set_key", "n_shingles", "shared")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("piece", "ascending"), ("set_key", "ascending")]).combine_chunks()
        ends = _runs(table.column("piece").to_numpy())
        found = []
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            part = table.slice(a, b - a)
            lists = part.column("shared").combine_chunks()
            lengths = np.diff(lists.offsets.to_numpy())
            found.append(_links(part.column("set_key").to_numpy(), part.column("n_shingles").to_numpy(),
                                np.concatenate([[0], np.cumsum(lengths)]), lists.flatten().to_numpy(), percent))
        return pa.table({"node": np.concatenate([x[0] for x in found]), "root": np.concatenate([x[1] for x in found])})

    return connected(pieces.groupBy("task").applyInArrow(compare, "node bigint, root bigint"))


def _components(rows: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id``, ``n_shingles`` and ``set_key``; and ``root`` and ``component_id`` of every set."""
    keyed = stored(with_set_keys(rows, "text", size, keep=["doc_id"]), "set-keys")
    sets = keyed.where("set_key != 0").groupBy("set_key").agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"))
    roots = similar_sets(rows, "text", sets.select("set_key", "n_shingles"), size, percent).toDF("set_key", "root")
    sets = sets.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = sets.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return keyed, sets.join(least, "root").select("set_key", "root", "component_id")


def _with_components(keyed: DataFrame, components: DataFrame) -> DataFrame:
    return keyed.join(components, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents link when their distinct n-grams overlap by ``percent`` of
    their union or more; ``component_id`` is the smallest id reachable by links.
    Texts without words, null ones too, link with nothing. Repeated rows link with
    each other. Null ids are never a component's id unless it has no other.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return _with_components(*_components(rows, size, percent))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of similar documents, that with the smallest id.

    Of repeated rows with that id one is kept. A row without an id stays if its
    group has no row with one and no other row stays. Rows without words all stay.
    """
    keyed, components = _components(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), size, percent)
    found = _with_components(keyed, components)
    rows = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    boxed = docs.select(rows, F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("body"))
    winners = found.where("n_shingles > 0 and component_id is not null").groupBy("component_id").agg(
        F.count(F.when(F.col("doc_id") == F.col("component_id"), 1)).alias("repeats"))
    keyed = with_set_keys(boxed, "body", size, keep=["row", "doc_id"])
    kept = keyed.join(winners, keyed["doc_id"] == winners["component_id"], "left")
    single = (F.col("set_key") == 0) | (F.col("repeats") == 1)
    repeated = kept.where(~single & F.col("repeats").isNotNull()).dropDuplicates(["component_id"])
    nameless = keyed.where("doc_id is null").join(components.where("component_id is null"), "set_key").dropDuplicates(["root"])
    return kept.where(single).select("row.*").unionByName(repeated.select("row.*")).unionByName(nameless.select("row.*"))
