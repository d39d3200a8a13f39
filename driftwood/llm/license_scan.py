"""License notices in documents, found by diagonal voting.

All rolling word k-grams of a document are joined by hash to the positions of
the same k-grams in the templates. A match at word p of the text and word t of
a template votes for the diagonal p - t. A notice copied word for word puts all
its votes on one diagonal; inserted or missing words shift it, so neighbouring
diagonals are merged before the share of matched k-grams decides. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import read_documents

# What parts two words once A-Z are lower-cased: anything in ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
# How far a notice's diagonal may shift, and how many unmatched words may lie between two of its parts.
SHIFT = 8
GAP = 12
# Least share of a notice's k-grams that must be found.
COVERAGE = 0.6


@dataclass(frozen=True)
class Template:
    """Words that show a license. A phrase must stand word for word; a notice may be slightly changed.

    ``telling`` are GRAM words of a notice that licenses with a similar notice
    don't share; without them it is not found.
    """

    words: str
    label: str
    telling: str | None = None

    @property
    def phrase(self) -> bool:
        return self.telling is None


PHRASES = (
    Template("under the mit license", "mit"),
    Template("apache license version 2", "apache-2"),
    Template("cc by nc", "cc-by-nc"),
)

# Sentences from common licenses' notices, with what sets each apart.
NOTICES = (
    Template("permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction including "
             "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
             "of the software", "mit", "to deal in"),
    Template("permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction", "mit", "to deal in"),
    Template("you may not use this file except in compliance with the license you may obtain a copy of the license at "
             "http www apache org licenses license 2 0", "apache-2", "apache org licenses"),
    Template("this work is licensed under a creative commons attribution noncommercial", "cc-by-nc",
             "commons attribution noncommercial"),
    Template("this work is licensed under a creative commons attribution non commercial", "cc-by-nc", "attribution non commercial"),
    Template("this work is licensed under a creative commons attribution 4 0 international license", "cc-by", "attribution 4 0"),
    Template("this work is licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa",
             "commons attribution sharealike"),
    Template("redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met", "bsd", "source and binary"),
    Template("this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation", "gpl", "gnu general public"),
    Template("this work is licensed under the gnu general public license", "gpl", "gnu general public"),
    Template("this library is free software you can redistribute it and or modify it under the terms of the gnu "
             "lesser general public license as published by the free software foundation", "lgpl", "gnu lesser general"),
    Template("permission is granted to copy distribute and or modify this document under the terms of the gnu free "
             "documentation license", "gfdl", "gnu free documentation"),
    Template("this source code form is subject to the terms of the mozilla public license", "mpl", "mozilla public license"),
    Template("permission to use copy modify and or distribute this software for any purpose with or without fee is "
             "hereby granted", "isc", "or without fee"),
)


def text_words(text: Column) -> Column:
    """A text's lower-case words. Only A-Z gain from lower-casing: the Kelvin sign, which would become k, is kept apart."""
    text = F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(text), BETWEEN), "")


def gram_hash(words: Column, at: Column) -> Column:
    """Hash of the GRAM words from place ``at`` on."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(GRAM)])


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """(template, at, hash, gram, tells) for every k-gram of every template."""
    listed = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(t.words.split()).alias("words"),
                                F.lit((t.telling or "").split()).cast("array<string>").alias("telling"))
                       for i, t in enumerate(templates)])
    last = F.size("words") - GRAM
    return (
        spark.range(1).select(F.inline(listed))
        .select("template", "words", "telling", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("template", "at", gram_hash(F.col("words"), F.col("at")).alias("hash"),
                F.slice("words", F.col("at") + 1, GRAM).alias("gram"),
                (F.slice("words", F.col("at") + 1, GRAM) == F.col("telling")).alias("tells"))
    )

def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licenses named in each document (doc_id, text).

    Returns doc_id, n_words, n_base (places of a phrase), first_word and
    last_word (their smallest and largest start, from 0), base_labels (of
    phrases), labels (also of notices; both distinct, sorted, comma-joined) and
    score (the largest share of a template found). Rows equal in doc_id and text
    count as one document.
    """
    templates = phrases + notices
    grams = [len(t.words.split()) - GRAM + 1 for t in templates]
    # Hash 0 of template -1 stands for the document itself, so documents without a match stay too.
    document = docs.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("hash"),
        F.array().cast("array<string>").alias("gram"), F.lit(False).alias("tells"))
    known = template_grams(docs.sparkSession, templates).union(document)
    found = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), text_words(F.col("text")).alias("words"))
        .select("doc_id", "text_key", "words", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("place", "_"))
        .withColumn("hash", F.when(F.col("place") == 0, 0).otherwise(gram_hash(F.col("words"), F.col("place") - 1)))
        # The templates are a fixed list of this module or the caller's.
        .join(F.broadcast(known), "hash")
        .where(F.when(F.col("template") < 0, F.col("place") == 0)
               .otherwise((F.col("place") > 0) & (F.slice("words", F.greatest("place", F.lit(1)), GRAM) == F.col("gram"))))
        .select("doc_id", "text_key", "template", "at", (F.col("place") - 1).alias("word"),
                F.size("words").alias("n_words"), "tells")
    )
    key = ["doc_id", "text_key"]
    diagonals = found.groupBy(*key, "template", (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.size(F.collect_set("at")).alias("votes"), F.min("word").alias("opens"), F.max("word").alias("closes"),
        F.max("n_words").alias("n_words"), F.bool_or("tells").alias("tells"))
    order = Window.partitionBy(*key, "template").orderBy("opens", "diagonal")
    apart = (
        F.col("opens") - F.lag("closes").over(order) > GAP
    ) | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > SHIFT)
    is_phrase = F.col("template").between(0, len(phrases) - 1)
    spans = (
        # A phrase's places stay apart however close they stand.
        diagonals.withColumn("starts", (F.coalesce(apart, F.lit(True)) | is_phrase).cast("int"))
        .withColumn("span", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*key, "template", "span")
        .agg(F.sum("votes").alias("votes"), F.min("opens").alias("opens"), F.max("n_words").alias("n_words"),
             F.bool_or("tells").alias("tells"))
        .withColumn("share", F.when(F.col("template") >= 0, F.least(
            F.lit(1.0), F.col("votes") / F.element_at(F.lit(grams), F.greatest("template", F.lit(0)) + 1))))
    )
    label = F.element_at(F.lit([t.label for t in templates]), F.greatest("template", F.lit(0)) + 1)
    whole = is_phrase & (F.col("share") == 1)
    near = whole | (~is_phrase & F.col("tells") & (F.col("share") >= COVERAGE))
    joined = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, label))), ",")
    return spans.groupBy(*key).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("opens"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("opens"))).cast("long").alias("last_word"),
        joined(whole).alias("base_labels"),
        joined(near).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("text_key")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_documents(spark, tables_dir))
