"""Spellings of counties, violations and agencies that mean the same, found by the citations that carry both.

The same citation is delivered on many report dates, now with one spelling, now with
another. Citations that carry the same labels are counted together first, so everything
after that grouping grows with the number of different label sets, not with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citesnap.functions import clean_key, clean_label
from citesnap.operators.cleaning import CLEANED_ROWS_CTE
from citesnap.session import ensure_checkpoint_dir

FACETS = ("violation", "county", "issuing_agency")


def _groups(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``facet``, ``label`` and ``root``, the first label that links lead to; one pass for each step of the longest chain."""
    groups = labels.select("facet", "label", F.col("label").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while not groups.filter("moved").isEmpty():
        near = groups.select("facet", F.col("label").alias("other"), "root").join(links, ["facet", "other"])
        near = near.groupBy("facet", "label").agg(F.min("root").alias("near"))
        groups = groups.join(near, ["facet", "label"], "left").select(
            "facet", "label", F.least("root", "near").alias("root"), F.coalesce(F.col("near") < F.col("root"), F.lit(False)).alias("moved")).checkpoint()
    return groups.drop("moved")


def label_aliases(raw: DataFrame) -> DataFrame:
    """One row per facet and label of the raw rows, with the group of labels it belongs to and that group's commonest label.

    Two labels are linked if more than half of the citations with one also carry the other.
    Null keys and unknown labels don't count.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    rows = raw.select(clean_key("summons_number").alias("key"), *[clean_label(c).alias(c) for c in FACETS]).filter("key IS NOT NULL")
    known = lambda c: F.when(F.col(c) != "Unknown", F.col(c))
    carried = rows.groupBy("key").agg(*[F.array_sort(F.collect_set(known(c))).alias(c) for c in FACETS])
    facets = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("labels")) for c in FACETS])
    sets = carried.select(F.inline(facets)).filter(F.size("labels") > 0).groupBy("facet", "labels").agg(F.count("*").alias("n")).checkpoint()

    each = sets.select("facet", "labels", "n", F.explode("labels").alias("label"))
    labels = each.groupBy("facet", "label").agg(F.sum("n").alias("citations"))
    together = each.select("facet", "label", "n", F.explode("labels").alias("other")).filter("label != other")
    together = together.groupBy("facet", "label", "other").agg(F.sum("n").alias("both"))
    links = together.join(labels, ["facet", "label"]).filter(2 * F.col("both") > F.col("citations")).select("facet", "label", "other")
    links = links.union(links.select("facet", "other", "label")).distinct().checkpoint()

    groups = _groups(labels, links)
    members = labels.join(groups, ["facet", "label"])
    commonest = F.min(F.struct(-F.col("citations"), F.col("label").alias("label")))["label"]
    about = members.groupBy("facet", "root").agg(commonest.alias("canonical"), F.count("*").alias("group_labels"))
    reached = each.join(groups, ["facet", "label"]).select("facet", "root", "labels", "n").distinct()
    reached = reached.groupBy("facet", "root").agg(F.sum("n").alias("group_citations"))
    return members.join(about, ["facet", "root"]).join(reached, ["facet", "root"]).select(
        "facet", "label", "canonical", "citations", "group_labels", "group_citations")


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.
_CARRIED = " UNION ".join(
    f"SELECT '{c}' AS facet, summons_number AS k, {c} AS label FROM cleaned WHERE summons_number IS NOT NULL AND {c} <> 'Unknown'" for c in FACETS)

LABEL_ALIASES_SQL = f"""WITH RECURSIVE {CLEANED_ROWS_CTE},
carried AS ({_CARRIED}),
counts AS (SELECT facet, label, count(*) AS citations FROM carried GROUP BY ALL),
links AS (SELECT a.facet, a.label AS x, b.label AS y FROM carried a JOIN carried b USING (facet, k)
  JOIN counts m ON m.facet = a.facet AND m.label = a.label JOIN counts n ON n.facet = a.facet AND n.label = b.label
  GROUP BY a.facet, a.label, b.label, m.citations, n.citations HAVING 2 * count(*) > least(m.citations, n.citations)),
reach AS (SELECT * FROM links UNION SELECT r.facet, r.x, l.y FROM reach r JOIN links l ON l.facet = r.facet AND l.x = r.y),
groups AS (SELECT facet, x AS label, min(y) AS root FROM reach GROUP BY ALL),
sizes AS (SELECT facet, root, count(DISTINCT k) AS group_citations, count(DISTINCT label) AS group_labels
  FROM carried JOIN groups USING (facet, label) GROUP BY ALL)
SELECT facet, label, first_value(label) OVER (PARTITION BY facet, root ORDER BY citations DESC, label) AS canonical,
  citations, group_labels, group_citations
FROM counts JOIN groups USING (facet, label) JOIN sizes USING (facet, root)"""
