"""License notices in documents, found by voting on text diagonals.

Every run of ``GRAM`` words of a document is joined to the places where it stands
in the license templates.  Hits with the same difference between document and
template position lie on one diagonal; hits on neighbouring diagonals, where the
document adds or lacks a few words, belong to one notice.  A notice counts if the
words found cover enough of the template, or all of it but for one changed word.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
#: Words that a document may add or lack within a notice.
DRIFT = 3
#: Share of a long template's word runs that a notice must hold.
COVERED = 0.8

#: Words that tell a license from its relatives; a notice must hold those of its template.
TELLING = ["apache", "2", "3", "lesser", "attribution", "sharealike", "noncommercial", "unencumbered"]

#: Short phrases that name a license by themselves: label and words.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Opening or grant sentences of common licenses: label and words.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters.

    ``lower`` would turn two non-ASCII characters, the dotted capital I and the
    kelvin sign, into ASCII letters; they are replaced by another letter first.
    """
    plain = F.coalesce(text.cast("string"), F.lit(""))
    for char in "\u0130\u212a":
        plain = F.replace(plain, F.lit(char), F.lit("\u00e9"))
    return F.array_remove(F.split(F.lower(plain), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_runs(rows: DataFrame, position: str) -> DataFrame:
    """One row per run of ``GRAM`` words in ``words``: its ``position``, words and hash."""
    names = [f"w{i}" for i in range(GRAM)]
    size = F.greatest(F.size("words"), F.lit(1))
    shifted = rows.withColumns({n: F.slice("words", i + 1, size) for i, n in enumerate(names)})
    kept = [c for c in rows.columns if c != "words"]
    runs = shifted.select(*kept, F.posexplode(F.arrays_zip(*names)).alias(position, "run")).select(*kept, position, "run.*")
    return runs.filter(F.col(names[-1]).isNotNull()).withColumn("hash", F.xxhash64(*names))


def templates(spark: SparkSession) -> DataFrame:
    """``template, label, phrase, n_grams, telling, words`` of the fixed template texts."""
    texts = [(label, text, True) for label, text in PHRASES] + [(label, text, False) for label, text in NOTICES]
    rows = [
        F.struct(
            F.lit(i).alias("template"),
            F.lit(label).alias("label"),
            F.lit(phrase).alias("phrase"),
            F.lit(len(text.split()) - GRAM + 1).alias("n_grams"),
            F.array(*(F.lit(at) for at, word in enumerate(text.split()) if word in TELLING)).cast("array<int>").alias("telling"),
            F.split(F.lit(text), " ").alias("words"),
        )
        for i, (label, text, phrase) in enumerate(texts)
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_notices(rows: DataFrame) -> DataFrame:
    """One row per notice in ``key, words``: ``key, label, phrase, first_word, covered``.

    ``first_word`` is where the template's start lies in the document's words, and
    ``covered`` the share of the template's word runs that were found there.
    """
    # The templates are a few hundred short rows that ship with the library.
    known = F.broadcast(word_runs(templates(rows.sparkSession), "at"))
    # The words themselves are compared too, so equal hashes alone are no hit.
    hits = word_runs(rows, "position").join(known, ["hash", *(f"w{i}" for i in range(GRAM))])
    template = ["key", "template", "label", "phrase", "n_grams", "telling"]
    votes = hits.groupBy(*template, (F.col("position") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("found"))

    order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("phrase"), 0).otherwise(DRIFT)
    numbered = votes.withColumn("notice", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
    notices = numbered.groupBy(*template, "notice").agg(
        F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_diagonal"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")
    )
    covered = notices.withColumn("covered", F.size("found") / F.col("n_grams"))
    # One changed word breaks up to GRAM runs in a row.  An added word shifts the diagonal and may name another license.
    missing = F.array_except(F.sequence(F.lit(0), F.col("n_grams") - 1), "found")
    one_changed = (F.col("first_word") == F.col("last_diagonal")) & (F.array_max(missing) - F.array_min(missing) < GRAM)
    told = F.forall("telling", lambda t: F.exists("found", lambda a: (a <= t) & (a > t - GRAM)))
    enough = F.when(F.col("phrase"), F.col("covered") == 1).otherwise(((F.col("covered") >= COVERED) | F.coalesce(one_changed, F.lit(False))) & told)
    return covered.filter(enough).select("key", "label", "phrase", "first_word", "covered")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses each document states.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_words``, ``n_base`` (places where one of ``PHRASES`` stands),
    ``first_word`` and ``last_word`` of these places (null without any),
    ``base_labels`` and ``labels`` (distinct and sorted, the latter with those of
    ``NOTICES``) and ``score``, the best coverage of any template found, else 0.
    A null text counts as empty; repeated rows come back as often as they occur.
    """
    key = F.xxhash64("doc_id", "text", F.col("text").isNull())
    rows = docs.select("doc_id", "text").withColumn("key", key).withColumn("words", words(F.col("text")))
    phrase = F.col("phrase")
    found = find_notices(rows.select("key", "words")).groupBy("key").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("covered").alias("score"),
    )
    all_rows = rows.select("doc_id", "key", F.size("words").cast("long").alias("n_words")).join(found, "key", "left").drop("key")
    return all_rows.fillna({"n_base": 0, "score": 0.0}).withColumns({c: F.coalesce(c, F.array().cast("array<string>")) for c in ("base_labels", "labels")})
