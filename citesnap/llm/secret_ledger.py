"""Find secrets in every version of every file, scanning each distinct text once per rule version.

The ledger is a table of texts by content address (SHA-256), with the rule versions each
was scanned by and the spans they found. A run scans only pairs of text and rule version that
the ledger lacks, then joins the findings to every row that holds the text: copies, renamed files
and old versions cost nothing. All steps are SQL functions. A run that stops before its rows are
written leaves the ledger as it was; the next one scans the same texts again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citesnap.llm.storage import stored
from citesnap.sinks.storage import read_stored


class Rule(NamedTuple):
    """What a kind of secret looks like. Raise ``version`` with every change, so that old texts are scanned again.

    A match counts if its group ``group`` has ``least`` characters or more. Texts without any of
    the words in ``hints`` can't match and skip the pattern.
    """

    kind: str
    version: int
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", (":", "="), 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{0,40}PRIVATE KEY-----)?", ("PRIVATE KEY-----",)),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]{8,}", ("eyJ",)),
    Rule("code_host", 1, r"gh[oprsu]_[A-Za-z0-9]{36,}", ("gho_", "ghp_", "ghr_", "ghs_", "ghu_")),
    Rule("chat_token", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    Rule("url_password", 1, r"://[^\s/:@]{1,64}:[^\s/:@]{1,64}@", ("://",)),
)

SPANS = "array<struct<rule:string,start:int,end:int>>"
MATCHES = "array<struct<rule:string,before:int,length:int,counts:boolean>>"
LEDGER = f"content binary, rules array<string>, spans {SPANS}"
FEW_TEXTS = 1_000_000  # so many 32-byte addresses are broadcast, to leave scanned texts out before the shuffle


def content_address(text: str) -> Column:
    """The SHA-256 of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Per text: all rules it was scanned by, and all spans; a ledger never written is empty."""
    rows = read_stored(spark, ledger, StructType.fromDDL(LEDGER))
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("rules", "spans")]  # one row for each scan of a text
    return rows.groupBy("content").agg(*merged)


def _matches(rule: Rule) -> Column:
    """``rule``, ``before`` (characters since the last match), ``length`` and ``counts`` of every match, left to right."""
    text = F.col("text")
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.split(text, rule.pattern, -1),
        lambda match, before: F.struct(
            F.lit(rule.key).alias("rule"), F.length(before).alias("before"), F.length(match).alias("length"),
            (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("counts")))
    hinted = reduce(or_, [F.contains(text, F.lit(hint)) for hint in rule.hints], F.lit(not rule.hints))
    return F.when(F.array_contains("due", rule.key) & hinted & text.rlike(rule.pattern), found).otherwise(F.array().cast(MATCHES))


def scan_new(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks and append one row for each text scanned, also if nothing was found."""
    spark = docs.sparkSession
    versions = F.array(*[F.lit(r.key) for r in rules])
    texts = docs.select(content_address(text).alias("content"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    known = read_ledger(spark, ledger).select("content", F.col("rules").alias("scanned"))
    if known.take(1):
        due = texts.select("content").distinct().join(known.where(F.size(F.array_except(versions, "scanned")) == 0), "content", "left_anti")
        due = stored(due, "texts-to-scan")
        if due.count() <= FEW_TEXTS:
            texts = texts.join(F.broadcast(due), "content", "left_semi")
    pending = (
        texts.dropDuplicates(["content"]).join(known, "content", "left")
        .withColumn("due", F.array_except(versions, F.coalesce("scanned", F.array().cast("array<string>")))).where("size(due) > 0")
    )
    matches = pending.select("content", "due", F.flatten(F.array(*[_matches(r) for r in rules])).alias("matches"))
    each = matches.select("content", "due", F.posexplode_outer("matches").alias("place", "match")).select("content", "due", "place", "match.*")
    so_far = Window.partitionBy("content", "rule").orderBy("place")
    each = each.withColumn("end", F.sum(F.col("before") + F.col("length")).over(so_far).cast("int"))
    span = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    rows = each.groupBy("content").agg(F.first("due").alias("rules"), F.collect_list(F.when(F.col("counts"), span)).alias("spans"))
    rows.write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: ``start``, ``kind`` and ``end`` of every span that the current rules find, in order.

    Positions are code points, ``end`` exclusive; equal starts follow the order of ``rules``. Null and
    empty texts have none. Rows are never matched by id, so repeated rows and null ids keep their own
    findings. An input column named ``secrets`` is replaced.
    """
    scan_new(docs, ledger, text, rules)
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    current = F.filter("spans", lambda s: s["rule"].isin([r.key for r in rules]))
    ordered = F.array_sort(F.transform(current, lambda s: F.struct(s["start"].alias("start"), order[s["rule"]].alias("at"), s["end"].alias("end"))))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["at"]).alias("kind"), s["end"].alias("end")))
    found = read_ledger(docs.sparkSession, ledger).where("size(spans) > 0").select(F.col("content").alias("found_in"), named.alias("secrets"))
    found = stored(found, "secrets-found")  # a plain table: Spark can then split a text that a large part of all rows holds
    kept = [docs[f"`{c}`"] for c in docs.columns if c != "secrets"]
    rows = docs.select(*kept, content_address(text).alias("content of this row"))
    joined = rows.join(found, F.col("content of this row") == F.col("found_in"), "left")
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    return joined.select(*[rows[f"`{c}`"] for c in docs.columns if c != "secrets"], F.coalesce("secrets", none).alias("secrets"))
