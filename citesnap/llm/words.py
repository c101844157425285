"""Words of whole texts as numpy arrays of 64-bit hashes, for work inside Arrow batches.

A text column is handled as one UTF-8 byte buffer. Which bytes belong to words
is a 256-entry table, so word rules made of ASCII ranges need no regular
expression, and lower-casing A-Z costs nothing. Equal words get equal hashes
in every task; two different words share one with a chance near 2**-56.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64())}

# Bytes that separate words: space and \t \n \v \f \r.
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
NOT_SPACE = ~_SPACE
# ASCII digits and letters, and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])

_EXACT = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]

_BASE = 0x5851F42D4C957F2D  # 5 modulo 8
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
            for b in (_BASE, _BASE_INVERSE)
        )
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser, a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of at most ``limit`` bytes, or of one longer text.

    Null texts count as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


@dataclass
class Words:
    """Words of some texts in order; text ``d`` has words ``first[d]`` to ``first[d + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of the bytes of each range start:end, the same wherever they stand."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _EXACT)[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def unspaced_breaks(data: np.ndarray) -> np.ndarray:
    """Both ends of every character of a script written without spaces, so that each can be a word of its own.

    These are Chinese characters, kana, Thai, Lao, Burmese and Khmer.
    """
    at = np.flatnonzero((data >= 0xE0) & (data <= 0xF0))
    lead, second = data[at], data[at + 1]
    alone = (
        ((lead >= 0xE3) & (lead <= 0xE9)) | ((lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB))
        | ((lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x9E, 0x9F])) | ((lead == 0xF0) & (second >= 0xA0))
    )
    start = at[alone]
    return np.concatenate([start, start + 3 + (lead[alone] == 0xF0)])


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE, lower: bool = True,
               breaks: np.ndarray | None = None) -> Words:
    """Maximal runs of word bytes; no word crosses from one text into the next, or a place in ``breaks``."""
    inside = in_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets if breaks is None else np.concatenate([offsets, breaks])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, offsets), range_hashes(data, start, end, lower))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of every run of ``size`` words inside one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + words.hashes[j : j + n]
    text = words.text_of
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[at]), at


def map_batches(rows: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` in batches of a few MB, so that long texts don't fill the memory of executors and Python workers.

    The limit is a setting of the session and holds for its later jobs too.
    """
    rows.sparkSession.conf.set(BATCH_BYTES, str(SLICE_BYTES))
    return rows.mapInArrow(run, schema)


def per_text(docs: DataFrame, text: str, fields: str, measure: Callable, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with columns computed from whole texts by ``measure(bytes, offsets) -> list of arrays``.

    ``fields`` declares the new columns; input columns of the same names are
    replaced. ``keep`` names the input columns to carry along (default: all).
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    schema = StructType([docs.schema[c] for c in kept] + added.fields)
    at = kept.index(text) if text in kept else len(kept)
    types = [f.dataType.simpleString() for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(at)):
                columns = [batch.column(i).slice(lo, hi - lo) for i in range(len(kept))]
                new = [pa.array(x, _ARROW.get(t)) for x, t in zip(measure(data, offsets), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns + new, names=kept + added.names)

    # Read by position, so no input name can clash with the text, which is sent once.
    return map_batches(docs.select(*[docs[f"`{c}`"] for c in list(dict.fromkeys([*kept, text]))]), run, schema)
