"""Licence notices and texts in documents, retrieved by MinHash bands over windows and verified by containment.

Sentences that name a licence ("released under the MIT License") vary in every word but
the name, so patterns find them. Whole licence texts, and the notices that licences ask
for in source files, are compared as templates. Words are letters and digits in lower case. Each notice is compared with
windows of about twice its length that overlap by half, so every occurrence lies
inside one. Such a window shares at least a quarter of all shingles with the
notice, and one of ``BANDS`` single-row bands agrees with a chance of
1 - (3/4)**24 = 99.9 percent. A hit counts once the notice's shingles are in the
window. The text of AGPL-3.0 repeats that of GPL-3.0 and counts as both. SQL functions do all of it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 24

# Notices for source files, and sentences that only one licence has.
NOTICES = {
    "AGPL-3.0": "your modified version must prominently offer all users interacting with it remotely through a computer network",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
TEXTS = Path(__file__).parent / "license_texts"

_UNDER = (
    r"\b(?:(?:(?:re|sub)?licen[cs]ed|(?:re)?distribut(?:ed|able)|(?:re)?released|available|published|provided|issued|shared|offered|distribute it(?: and or modify it)?|modify it) under"
    r"|(?:(?:is|are|used|falls?|comes?) under|(?:subject|according|pursuant) to|(?:governed|covered) by)(?=(?: \S+){0,8} licen[cs]e)"
    r"|spdx license identifier)(?: (?:the|an?|terms?|conditions?|and|of|either|both))* "
)
_LICENSE, _VERSION = r"(?: (?:public |software )?licen[cs]e)?", r"(?: as published by the free software foundation)?(?: either)?(?: international| version| v)* ?v?"


def _gnu(name: str, short: str) -> dict[str, str]:
    """Patterns of a GNU licence by version, which may also stand before the name, and without one."""
    named = rf"(?:(?:gnu )?{name}general public licen[cs]e|(?:gnu )?{short})(?: {short})?{_LICENSE}"
    versions = {"3.0": r"3(?: 0)?\b", "2.1": r"2 1\b", "2.0": r"2(?: 0)?\b(?! 1\b)", "1.0": r"1(?: 0)?\b"}
    found = {f"{short.upper()}-{v}": rf"(?:{named}{_VERSION}{n}|version {n}(?: \S+){{0,6}} of the {named}\b)" for v, n in versions.items()}
    return found | {short.upper(): rf"{named}\b(?!{_VERSION}[123]\b)"}


def _creative_commons() -> dict[str, str]:
    """Patterns of the six licences in each version, and without one."""
    found = {}
    for nc in ("", "-NC"):
        for more in ("", "-SA", "-ND"):
            parts = {"": "", "-NC": " (?:nc|non ?commercial)", "-SA": " (?:sa|share ?alike)", "-ND": " (?:nd|no ?deriv(?:ative)?s)"}
            named = rf"(?:cc|creative commons) (?:by|attribution){parts[nc]}{parts[more]}"
            for v in ("4.0", "3.0", "2.5", "2.0", "1.0"):
                found[f"CC-BY{nc}{more}-{v}"] = rf"{named}{_LICENSE}{_VERSION}{v.replace('.', ' ')}\b"
            other = "(?! (?:nc|sa|nd|non ?commercial|share ?alike|no ?deriv))"
            found[f"CC-BY{nc}{more}"] = rf"{named}\b{other}(?!{_LICENSE}{_VERSION}[1-4] [05]\b)"
    return found


# What follows "licensed under the" and the like, in words of lower case without punctuation.
NAMES = {
    "Apache-2.0": rf"(?:apache|asl){_LICENSE}{_VERSION}2(?: 0)?\b",
    "Apache": rf"apache (?:public |software )?licen[cs]e\b(?!{_VERSION}[12]\b)",
    "BSD": r"(?:(?:[0234]|two|three|four|new|modified|revised|simplified|original) )?(?:clause )?bsd\b",
    "BSL-1.0": r"(?:boost software licen[cs]e|bsl 1)\b",
    "CC0-1.0": r"(?:creative commons |cc )?(?:cc0|zero|public domain dedication)\b",
    "EPL": r"(?:eclipse public licen[cs]e|epl)\b",
    "ISC": r"isc\b",
    "MIT": r"(?:mit|expat|x11)\b",
    "MPL-2.0": rf"(?:mozilla public licen[cs]e|mpl){_VERSION}2(?: 0)?\b",
    "Unlicense": r"unlicen[cs]e\b",
    "Zlib": r"zlib\b",
    **_gnu("", "gpl"), **_gnu("(?:lesser|library) ", "lgpl"), **_gnu("affero ", "agpl"),
    **_creative_commons(),
}


def templates() -> list[tuple[str, str]]:
    """(license, text) of the notices and of all whole licence texts."""
    return [*NOTICES.items(), *((p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt")))]


def plain_words(text: Column) -> Column:
    """Letters and digits in lower case, with one space between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def named_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` (1) and ``first_word`` of sentences that name a licence, from ``doc_id`` and ``text``."""
    names = F.array(*[F.struct(F.lit(k).alias("license"), F.lit(_UNDER + v).alias("pattern")) for k, v in NAMES.items()])
    at = F.expr("regexp_instr(words, name.pattern)")
    return (
        docs.where(F.lower("text").rlike(r"licen[cs]|under .{0,60}?\b(?:agpl|apache|asl|bsd|bsl|cc|creative|epl|expat|gnu|gpl|isc|lgpl|mit|mpl|x11|zlib)"))
        .select("doc_id", plain_words(F.col("text")).alias("words")).where(F.col("words").rlike(_UNDER))
        .select("doc_id", "words", F.explode(names).alias("name")).withColumn("at", at).where("at > 0")
        .select("doc_id", "name.license", F.lit(1.0).alias("containment"),
                (F.size(F.split(F.expr("left(words, at - 1)"), " ")) - 1).cast("bigint").alias("first_word"))
    )


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text has none."""
    words = F.split(plain_words(text), " ")

    def hashed(words: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE)])
        return F.when(F.size(words) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), run))

    # Binding the words to a lambda's variable computes them once.
    return F.coalesce(F.get(F.transform(F.array(words), hashed), 0), F.array().cast("array<bigint>"))


def band_keys(window: Column) -> Column:
    """The smallest hash under each of the bands' orders, as one key per band."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)),
        lambda b: F.xxhash64(b, F.array_min(F.transform(window, lambda h: F.xxhash64(h, b)))))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``license``, ``notice`` (shingles), ``width`` (half a window), ``keys`` and ``anchors`` of each notice.

    ``anchors`` are the shingles that gave the keys: a window without one has no key of the notice.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("license"), F.lit(v).alias("text")) for k, v in notices])
    least = lambda b: F.array_min(F.transform("notice", lambda h: F.struct(F.xxhash64(h, b).alias("order"), h.alias("hash"))))["hash"]
    return (
        spark.range(1).select(F.explode(pairs).alias("n"))
        .select("n.license", F.array_distinct(shingles(F.col("n.text"))).alias("notice"))
        .withColumn("width", F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int"))
        .withColumn("keys", band_keys(F.col("notice")))
        .withColumn("anchors", F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(BANDS)), least)))
    )


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: dict[str, str] | None = None,
                  percent: int = 80) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``first_word`` for each notice a document holds.

    ``containment`` is the best share of the notice's shingles found in one
    window; it is at least ``percent``. ``first_word`` is where the first such
    window begins. Null, empty and very short texts hold none; repeated rows and
    rows of one id give one result together. ``notices`` (at least five words
    each) replaces all that is known here; it is a list in the program, so its
    table is small whatever the corpus.
    """
    spark = docs.sparkSession
    notice_rows = notice_table(spark, list(notices.items()) if notices else templates())
    known = notice_rows.select("width", "anchors").collect()
    anchors = {w: F.array(*[F.lit(h) for h in sorted({h for n in known if n["width"] == w for h in n["anchors"]})]) for w in sorted({n["width"] for n in known})}
    all_anchors = F.array(*[F.lit(h) for h in sorted({h for n in known for h in n["anchors"]})])
    found = (
        docs.select(F.col(f"`{doc_id}`").alias("doc_id"), shingles(F.col(f"`{text}`")).alias("shingles"))
        .where(F.arrays_overlap("shingles", all_anchors))
    )
    has_anchor = F.lit(False)
    for w, hashes in anchors.items():
        has_anchor = F.when(F.col("width") == w, F.arrays_overlap("window", hashes)).otherwise(has_anchor)
    windows = (
        found.withColumn("width", F.explode(F.array(*[F.lit(w) for w in anchors])))
        .withColumn("at", F.explode(F.expr("sequence(0, greatest(size(shingles) - 1, 0), width)")))
        .select("doc_id", "width", "at", F.slice("shingles", F.col("at") + 1, 2 * F.col("width")).alias("window"))
        .where(has_anchor)
        .withColumn("key", F.explode(band_keys(F.col("window"))))
    )
    keyed = F.broadcast(notice_rows.withColumn("key", F.explode("keys")).drop("keys", "anchors"))
    share = F.size(F.array_intersect("window", "notice")) / F.size("notice")
    hits = (
        windows.join(keyed, ["key", "width"])
        .select("doc_id", "license", share.alias("containment"), F.col("at").cast("bigint").alias("first_word"))
        .where(100 * F.col("containment") >= percent)
    )
    if not notices:
        hits = hits.unionByName(named_licenses(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))))
    return hits.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
