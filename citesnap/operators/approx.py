"""Approximate answers with bounded memory per task, for very large feeds.

* Distinct keys: HyperLogLog++ (``approx_count_distinct``).
* Quantiles: the Greenwald-Khanna style sketch behind ``percentile_approx``.
* Heavy hitters: a Misra-Gries summary per partition, merged by summing.
  With k counters, each estimate undercounts by at most rows / (k + 1), and
  summing per-partition summaries keeps that bound over the whole input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation for distinct counts: 2% stays a four-sigma bound.
DISTINCT_RSD = 0.005
# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_keys(rows: DataFrame) -> DataFrame:
    """Per report date, the estimated number of distinct non-null cleaned keys."""
    return rows.groupBy("report_date").agg(
        F.approx_count_distinct("summons_number", DISTINCT_RSD).cast("long").alias("approx_keys")
    )


def approx_amount_quantiles(snapshot: DataFrame) -> DataFrame:
    """Per (report_date, violation): exact n and approximate p50, p90 and p99 of amount due."""
    q = F.percentile_approx("amount_due", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = snapshot.groupBy("report_date", "violation").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "report_date", "violation", "n",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_listing_lag_quantiles(snapshot: DataFrame) -> DataFrame:
    """Per violation: keys and approximate p50 / p90 of days from issue to first listing.

    The issue date and violation are those of the key's first snapshot;
    keys without an issue date are skipped; negative lags stay.
    """
    first = (
        snapshot.filter(F.col("summons_number").isNotNull())
        .groupBy("summons_number")
        .agg(F.min(F.struct("report_date", "issue_date", "violation")).alias("f"))
        .select(F.col("f.violation").alias("violation"),
                F.datediff(F.col("f.report_date"), F.to_date(F.col("f.issue_date"))).alias("lag"))
        .filter(F.col("lag").isNotNull())
    )
    q = F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY)
    return first.groupBy("violation").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "violation", "n", F.col("_q")[0].cast("long").alias("p50_days"), F.col("_q")[1].cast("long").alias("p90_days")
    )


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[str, int] = {}
        total = 0
        for batch in batches:
            total += len(batch)
            for label, n in batch["label"].value_counts(dropna=False).items():
                summary[label] = summary.get(label, 0) + int(n)
            if len(summary) > counters:
                # Subtract the (k+1)-th largest count from every counter and drop
                # the ones that reach zero: at most k counters survive.
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        rows = [(k, v, 0) for k, v in summary.items()]
        rows.append((None, 0, total))
        yield pd.DataFrame(rows, columns=["label", "est", "rows"])

    return summarize


def heavy_hitters(labels: DataFrame, share: float = 0.01, counters: int = 399) -> DataFrame:
    """Labels above ``share`` of all rows, with an undercounting estimate (bounded memory).

    ``labels`` has one string column ``label``. Every label with more than
    ``share`` of the rows is returned; a label at or below ``share / 2`` never
    is, and each estimate is at most rows / (counters + 1) below the truth.
    """
    parts = labels.mapInPandas(_misra_gries(counters), "label string, est long, rows long")
    merged = parts.groupBy("label").agg(F.sum("est").alias("est"), F.sum("rows").alias("rows"))
    # The merged summaries hold at most counters x partitions rows, so a
    # global window over them is small; it keeps the Python pass single.
    total = F.sum("rows").over(Window.partitionBy())
    return merged.withColumn("_total", total).filter(
        F.col("label").isNotNull() & (F.col("est") > F.lit(share / 2) * F.col("_total"))
    ).select("label", F.col("est").cast("long").alias("est_rows"))
