"""License scan: which licenses the files of a corpus name or carry.

A notice is looked up by its rare words. Those of each known notice that the
fewest documents hold are indexed with their positions. A document that holds
enough of them is read word by word: each indexed word says where the notice
would have to start, and where several agree, the notice's key phrases are
looked for. Only documents with enough rare words go through the later steps.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgate.llm.decontamination import words_of
from tickgate.llm.storage import saved


class Notice(NamedTuple):
    label: str
    text: str
    key_phrases: tuple[str, ...]


# Names of licenses; every place where one stands word for word is reported.
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Opening passages and usual one-line notices of common licenses.
NOTICES = [
    Notice("mit", "released under the MIT License", ("mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Notice("apache", "licensed under the Apache License, Version 2.0", ("apache license",)),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        ("gnu general public license",),
    ),
    Notice("gpl", "licensed under the GNU General Public License, version 3", ("gnu general public license",)),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License", ("lesser general public license",)),
    Notice("agpl", "under the terms of the GNU Affero General Public License", ("affero general public license",)),
    Notice("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("with or without fee is hereby granted",),
    ),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Notice("cc0", "released under CC0 1.0 Universal", ("cc0 1 0",)),
    Notice("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0", ("attribution noncommercial",)),
]

# Rare words of a notice that are indexed at most, and how many of them have to agree on its place.
INDEXED, AGREEING = 8, 2
# Words that may have been inserted into or lost from a notice before its key phrases.
SLACK = 5
# Certainty of a license that is named outside any notice.
NAME_ONLY = 0.5


def _templates(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """One row for each word of a notice or name: template, is_name, place, word."""
    texts = [(number, False, notice.text) for number, notice in enumerate(notices)]
    texts += [(len(notices) + number, True, name) for number, name in enumerate(NAMES.values())]
    rows = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(("template", "is_name", "text"), row, strict=True)]) for row in texts])
    return (
        spark.range(1)
        .select(F.inline(rows))
        .select("template", "is_name", F.posexplode(words_of(F.col("text"))).alias("place", "word"))
    )


def rare_word_index(texts: DataFrame, notices: list[Notice]) -> DataFrame:
    """Postings (template, is_name, word, place) of each notice's words that the fewest texts hold, and of all words of names."""
    words = _templates(texts.sparkSession, notices)
    vocabulary = F.array(*[F.lit(row["word"]) for row in words.select("word").distinct().orderBy("word").collect()])
    holding = texts.select(F.explode(F.array_intersect(vocabulary, words_of(F.col("text")))).alias("word")).groupBy("word").count()
    rarest = Window.partitionBy("template").orderBy(F.coalesce("count", F.lit(0)), "word")
    return (
        words.join(F.broadcast(holding), "word", "left")
        .withColumn("rank", F.dense_rank().over(rarest))
        .where(F.col("is_name") | (F.col("rank") <= INDEXED))
        .select("template", "is_name", "word", "place")
    )


def _holds_enough(words: Column, index: list) -> Column:
    """Whether words include enough indexed ones of a notice, or all of a name."""
    keys: dict[int, set[str]] = {}
    for row in index:
        keys.setdefault(row["template"], set()).add(row["word"])
    names = {row["template"] for row in index if row["is_name"]}
    every = F.array(*[F.lit(word) for word in sorted(set().union(*keys.values()))])
    held = F.array_intersect(every, words)

    def enough(held: Column) -> Column:
        found = F.lit(False)
        for template, wanted in sorted(keys.items()):
            least = len(wanted) if template in names else min(AGREEING, len(wanted))
            found |= F.size(F.array_intersect(held, F.array(*[F.lit(word) for word in sorted(wanted)]))) >= least
        return found

    # One pass over a one-element list, so that the words held are worked out once.
    return F.exists(F.array(held), lambda held: (F.size(held) > 0) & enough(held))


def _places(suspects: DataFrame, index: DataFrame, notices: list[Notice]) -> DataFrame:
    """Per suspect, where names stand (`names`) and where indexed words agree that a notice starts (`notices`)."""
    needed = F.when(F.col("is_name"), F.col("size")).otherwise(F.least(F.lit(AGREEING), F.col("size")))
    sizes = index.groupBy("template").agg(F.count_distinct("word").alias("size"))
    postings = index.join(sizes, "template").select("template", "is_name", "word", "place", needed.alias("needed"))
    agreed = (
        suspects.select("row", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(postings), "word")
        .groupBy("row", "template", "is_name", "needed", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.count_distinct("word").alias("agreeing"))
        .where("agreeing >= needed")
    )
    place = F.struct("template", "start")
    return agreed.groupBy("row").agg(
        F.collect_list(F.when(F.col("is_name"), place)).alias("names"),
        F.collect_list(F.when(~F.col("is_name"), place)).alias("notices"),
    )


def _verified(place: Column, words: Column, notices: list[Notice]) -> Column:
    """Label and share of words found of the notice at a place; null if a key phrase is missing."""
    known = F.array(
        *[
            F.struct(
                F.lit(notice.label).alias("label"),
                F.array_distinct(words_of(F.lit(notice.text))).alias("words"),
                F.size(words_of(F.lit(notice.text))).alias("length"),
                F.array(*[F.lit(f" {phrase} ") for phrase in notice.key_phrases]).alias("phrases"),
            )
            for notice in notices
        ]
    )
    notice = F.get(known, place["template"])
    first = F.greatest(place["start"] - SLACK, F.lit(0))
    around = F.slice(words, first + 1, place["start"] - first + notice["length"] + SLACK)
    read = F.concat(F.lit(" "), F.array_join(around, " "), F.lit(" "))
    share = F.size(F.array_intersect(notice["words"], around)) / F.size(notice["words"])
    return F.when(
        F.forall(notice["phrases"], lambda phrase: F.contains(read, phrase)),
        F.struct(notice["label"].alias("label"), share.alias("share")),
    )


def scan_licenses(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """Per document, the licenses that it names and those whose notices it carries.

    Returns doc_id, n_words, n_base (places where the name of a license stands word
    for word), first_word and last_word (the first and last of these places, from 0;
    null without any), base_labels (licenses named), labels (these and the
    licenses of notices found; both sorted and joined by commas) and score (the
    largest share of a notice's words that was found, at least a half where a
    license is named, else 0).

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    Null and empty texts have none. Each of several equal rows gets its own row;
    an empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    index = saved(rare_word_index(texts, notices), "license-index")
    words = F.col("words")
    read = (
        texts.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
        .select("doc_id", "row", F.size(words).alias("n_words"), F.when(_holds_enough(words, index.collect()), words).alias("words"))
    )
    read = saved(read, "license-words")
    suspects = read.where("words is not null").select("row", "words")
    found = (
        suspects.join(_places(suspects, index, notices), "row")
        .select(
            F.col("row").alias("found_row"),
            "names",
            F.array_compact(F.transform("notices", lambda place: _verified(place, words, notices))).alias("verified"),
        )
    )
    starts = F.transform("names", lambda place: place["start"])
    named = F.transform("names", lambda place: F.get(F.array(*[F.lit(label) for label in NAMES]), place["template"] - len(notices)))
    carried = F.transform("verified", lambda notice: notice["label"])
    best = F.array_max(F.transform("verified", lambda notice: notice["share"]))
    none = F.array().cast("array<string>")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return (
        read.drop("words")
        .join(found, F.col("row") == F.col("found_row"), "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce(F.size("names"), F.lit(0)).cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            joined(F.coalesce(named, none)).alias("base_labels"),
            joined(F.concat(F.coalesce(named, none), F.coalesce(carried, none))).alias("labels"),
            F.greatest(F.coalesce(best, F.lit(0.0)), F.when(F.size("names") > 0, NAME_ONLY).otherwise(0.0)).alias("score"),
        )
    )
