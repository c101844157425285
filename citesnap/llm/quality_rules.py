"""Quality rules as a ledger: every rule is evaluated once, policies are applied later by bit masks.

``quality_ledger`` measures each whole text once and stores the measurements
and one failure bit per rule. A policy is a named set of rules; applying it, or
asking what each of its rules costs, reads only the ledger.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citesnap.llm.words import find_words, mix, per_text, range_hashes, window_hashes

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_exclamations bigint"
)

# Rules by bit position. Only add at the end: stored ledgers keep their meaning.
# Each is a SQL condition on the measures that is true when a text fails.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "mostly_symbols": "n_symbols > n_words",
    "mostly_repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "shouting": "n_exclamations > n_words",
    "overlong_words": "word_chars > 25 * n_words",
}

POLICIES = {
    "base": ["too_few_words", "repeated_words"],
    "standard-1": list(RULES),
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = find_words(data, offsets, lower=False)
    n_words = np.diff(words.first)

    inside = np.zeros(len(data) + 1, np.int64)  # +1 at a word's start, -1 at its end
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    code_point = (data & 0xC0) != 0x80
    word_chars = _per_row(code_point & (np.cumsum(inside)[:-1] > 0), offsets)

    # Lines end at \n and at the end of a text; those without a word don't count.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
    ends = np.minimum(next_break, offsets[np.searchsorted(offsets, starts, "right")])
    held = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[held], ends[held]
    text = np.searchsorted(offsets, starts, "right") - 1
    n_lines = np.bincount(text, minlength=len(n_words))
    keys = mix(range_hashes(data, starts, ends, lower=False) + text.astype(np.uint64))
    first = np.unique(keys, return_index=True)[1]
    n_dup_lines = n_lines - np.bincount(text[first], minlength=len(n_words))

    # Words covered by a three-word window that occurs twice or more in its text.
    hashes, at = window_hashes(words, 3)
    text_of = words.text_of
    _, group, count = np.unique(
        mix(hashes + text_of[at].astype(np.uint64)), return_inverse=True, return_counts=True
    )
    repeated = at[count[group] > 1]
    covered = np.zeros(len(words.start), bool)
    for j in range(3):
        covered[repeated + j] = True
    n_repeat_words = np.bincount(text_of[covered], minlength=len(n_words))
    return [n_words, word_chars, _per_row(_SYMBOL[data], offsets), n_dup_lines, n_repeat_words, n_lines,
            _per_row(data == 33, offsets)]


def quality_ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measures and ``failures``, a bit mask of the failed rules, for every row.

    Null and empty texts have no words and fail ``too_few_words``. Repeated rows
    and null ids stay as they are: rows are never matched by key. Input columns
    that have a measure's name are replaced.
    """
    measured = per_text(docs, text, MEASURES, _measure, keep)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only it rejects.

    The ledger shrinks to one row per bit pattern first, so at most 2**rules rows are shuffled.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("failures")).count()
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("bigint").alias("bit"))
        for rule in POLICIES[policy]
    ])
    hit = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("failures", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("fails"),
            F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_this"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "standard-1", text: str = "text") -> DataFrame:
    """Rows of ``docs`` that pass the policy, with the columns and values they had."""
    names = [f"column {i}" for i in range(len(docs.columns))]  # no measure has such a name
    ledger = quality_ledger(docs.toDF(*names), names[docs.columns.index(text)])
    return ledger.where(passes(policy)).select(*[F.col(f"`{n}`").alias(c) for n, c in zip(names, docs.columns, strict=True)])
