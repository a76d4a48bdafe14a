"""License notices in texts, found by diagonal voting.

Texts and license templates are cut into all runs of three words, and the runs
are joined by their hashes.  A run at word p of a text and word q of a template
votes for the diagonal p - q: where the template would start.  A template that
is there unchanged gets all its votes on one diagonal; inserted or missing words
split them over neighbouring diagonals, which are merged.  A span counts if it
has most of the template's runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3

#: Phrases that name a license; every place where one stands is counted.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

#: The usual words of license notices.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "licensed under the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
)


def text_words(text: str) -> Column:
    """The words of a text, in small letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All runs of ``RUN`` words of ``words``: ``place`` (from 0), ``w0``, ``w1``, ... and their ``hash``."""
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words") - (RUN - 1), F.lit(0))).alias(f"w{k}") for k in range(RUN)]
    runs = df.where(F.size("words") >= RUN).select(*keys, F.posexplode(F.arrays_zip(*shifted)).alias("place", "_run"))
    columns = [F.col(f"_run.w{k}").alias(f"w{k}") for k in range(RUN)]
    return runs.select(*keys, "place", *columns).withColumn("hash", F.xxhash64(*[f"w{k}" for k in range(RUN)]))


def templates(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    rows = [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in notices]
    listed = F.array(*[F.struct(F.lit(k).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(base).alias("base")) for k, (label, text, base) in enumerate(rows)])
    return spark.range(1).select(F.inline(listed)).withColumn("words", text_words("text"))


def find_licenses(
    documents: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES, least_share: float = 0.8, most_shift: int = 2
) -> DataFrame:
    """Find license phrases and notices of at least three words in each text.

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``, ``n_base`` (places
    of all ``phrases``), ``first_word`` and ``last_word`` (their first and last start,
    words from 0), ``base_labels`` (of the phrases found), ``labels`` (also of the
    notices of which ``least_share`` of the word runs stand in place, give or take
    ``most_shift`` words) and ``score`` (the largest such share).

    A null text is an empty one: it has no words, null places, empty labels and
    score 0.  Repeated rows get equal results.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("_text"), text_words(F.coalesce("text", F.lit(""))).alias("words"))
    known = templates(spark, phrases, notices)
    sizes = (F.size("words") - (RUN - 1)).alias("runs")
    listed = word_runs(known.select("template", "label", "base", sizes, "words"), ["template", "label", "base", "runs"]).withColumnRenamed("place", "at")
    same = ["hash", *[f"w{k}" for k in range(RUN)]]
    # The templates are an argument of a few lines, so every task can hold them.
    hits = word_runs(texts, ["doc_id", "_text"]).join(F.broadcast(listed), same)
    text = ["doc_id", "_text"]
    voted = hits.select(*text, "template", "label", "base", "runs", (F.col("place") - F.col("at")).alias("diagonal"), "at").distinct()
    diagonals = voted.groupBy(*text, "template", "label", "base", "runs", "diagonal").agg(F.count("*").alias("votes"))

    along = Window.partitionBy(*text, "template").orderBy("diagonal")
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > most_shift, F.lit(True))
    spans = (
        diagonals.withColumn("_new", starts.cast("int")).withColumn("span", F.sum("_new").over(along))
        .groupBy(*text, "template", "label", "base", "runs", "span")
        .agg(
            F.least(F.sum("votes") / F.col("runs"), F.lit(1.0)).alias("share"),
            F.count_if(F.col("votes") == F.col("runs")).alias("whole"),
            F.min(F.when(F.col("votes") == F.col("runs"), F.col("diagonal"))).alias("first"),
            F.max(F.when(F.col("votes") == F.col("runs"), F.col("diagonal"))).alias("last"),
        )
    )

    def of_phrases(column: str) -> Column:
        return F.when(F.col("base") & (F.col("whole") > 0), F.col(column))

    def names(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    found = spans.groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_of_text")).agg(
        F.sum(of_phrases("whole")).alias("n_base"), F.min(of_phrases("first")).cast("long").alias("first_word"), F.max(of_phrases("last")).cast("long").alias("last_word"),
        names(of_phrases("label")).alias("base_labels"),
        names(F.when((F.col("whole") > 0) | ~F.col("base") & (F.col("share") >= least_share), F.col("label"))).alias("labels"),
        F.max("share").alias("score"),
    )
    counted = texts.select(*text, F.size("words").cast("long").alias("n_words"))
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_of_text")), "left")
    empty = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score").fillna(empty)
