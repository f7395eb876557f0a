"""License scan: templates found in documents by diagonal voting.

Every run of three consecutive words is hashed and joined to its places in the
license templates.  A hit at document word ``p`` and template word ``t`` votes
for the diagonal ``p - t``, the place where the template would begin.  Votes
are counted per diagonal, neighbouring diagonals are merged (a word added or
left out moves the rest of the text by one), and the merged span is kept when
it covers enough of the template.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import read_table, text_key

GRAM = 3
# Runs of ASCII characters that are neither digits nor letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license; they count only where all words stand in order.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Opening sentences of common license notices, found also with small changes.
NOTICES = {
    "gpl": "licensed under the GNU General Public License",
    "gpl-3": "GNU General Public License, version 3",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
    "in compliance with the License",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def license_words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(text), GAP), "")


def _template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template and word run: a table of fixed, small size."""
    rows = []
    for exact, named in ((True, phrases), (False, notices)):
        for label, text in named.items():
            words = [w for w in re.split(GAP, text.lower()) if w]
            if len(words) < GRAM:
                raise ValueError(f"template {label!r} has fewer than {GRAM} words")
            for at in range(len(words) - GRAM + 1):
                gram = F.array(*[F.lit(w) for w in words[at : at + GRAM]])
                rows.append(
                    F.struct(
                        F.lit(f"{label}/{'phrase' if exact else 'notice'}").alias("template"),
                        F.lit(label).alias("label"),
                        F.lit(exact).alias("exact"),
                        F.lit(len(words) - GRAM + 1).alias("template_grams"),
                        F.lit(at).alias("template_at"),
                        gram.alias("gram"),
                    )
                )
    table = spark.range(1).select(F.inline(F.array(*rows)))
    return table.withColumn("gram_hash", F.xxhash64(*[F.col("gram")[i] for i in range(GRAM)]))


def find_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_cover: float = 0.8,
    max_shift: int = 3,
) -> DataFrame:
    """Places of license templates, one row each:
    ``doc_id, text_key, template, label, exact, start_word, cover``.

    ``phrases`` match whole; ``notices`` match where word runs on diagonals at
    most ``max_shift`` apart cover ``min_cover`` of the template.  Rows equal in
    id and text count once.  Null and empty texts have no place.
    """
    words = docs.select("doc_id", text_key().alias("text_key"), license_words(F.col("text")).alias("words"))
    at = words.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("word_at", "word"))
    run = [F.col("word")] + [F.get("words", F.col("word_at") + i) for i in range(1, GRAM)]
    grams = at.select("doc_id", "text_key", "word_at", F.xxhash64(*run).alias("gram_hash"), F.array(*run).alias("found"))
    # The templates are constants of this module or a caller's dict: a few hundred rows.
    templates = F.broadcast(_template_grams(docs.sparkSession, phrases, notices))
    hits = grams.join(templates, "gram_hash").filter(F.col("found") == F.col("gram"))
    place = ["doc_id", "text_key", "template", "label", "exact", "template_grams"]
    votes = hits.groupBy(*place, (F.col("word_at") - F.col("template_at")).alias("diagonal")).agg(
        F.collect_set("template_at").alias("voters")
    )
    order = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(max_shift), F.lit(True))
    merged = (
        votes.withColumn("opens", apart.cast("int"))
        .withColumn("span", F.sum("opens").over(order))
        .groupBy(*place, "span")
        .agg(F.min("diagonal").alias("start_word"), F.array_distinct(F.flatten(F.collect_list("voters"))).alias("voters"))
    )
    cover = F.size("voters") / F.col("template_grams")
    return merged.withColumn("cover", cover).filter(
        F.when(F.col("exact"), F.col("cover") == 1).otherwise(F.col("cover") >= min_cover)
    ).select("doc_id", "text_key", "template", "label", "exact", "start_word", "cover")


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document with its license labels.

    ``n_base`` counts the places of whole phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word at which one begins (null
    without any), ``labels`` adds those of longer notices, and ``score`` is the
    best cover of any template (0 without a match).  Null texts count as empty.
    """
    base = F.when(F.col("exact"), F.col("start_word"))
    found = find_licenses(docs).groupBy("doc_id", "text_key").agg(
        F.count(base).alias("n_base"),
        F.min(base).alias("first_word"),
        F.max(base).alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("cover").alias("score"),
    )
    each = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        F.size(license_words(F.coalesce("text", F.lit("")))).cast("bigint").alias("n_words"),
    )
    joined = each.alias("d").join(
        found.alias("f"),
        F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_key") == F.col("f.text_key")),
        "left",
    )
    def names(c: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(c), ","), F.lit("")).alias(c)

    return joined.select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("bigint")).alias("n_base"),
        F.col("first_word").cast("bigint").alias("first_word"),
        F.col("last_word").cast("bigint").alias("last_word"),
        names("base_labels"),
        names("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return license_report(read_table(spark, folder, "documents"))
