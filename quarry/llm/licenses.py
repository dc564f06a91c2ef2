"""Licenses named in texts: fixed phrases, and statements found by an exact set-similarity join.

A statement is found in a block of text that holds most of its words, in any order and with others
between them.  Words are ranked from rare to frequent over all documents.  A block that lacks only a
few words of a statement must hold one of its rarest (the prefix), so only blocks around such words
are joined to the statements; the number of ranked words in the block and the place of the common
one then rule out most pairs before whole sets are compared.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases whose words must stand together, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Usual wording of licenses and of notices that name them, as (label, words).
STATEMENTS = (
    ("mit", "released under the mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction",
    ),
    ("apache-2", "licensed under the apache license version 2 0"),
    (
        "apache-2",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
        "on an as is basis without warranties or conditions of any kind",
    ),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
    ),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ),
)


def words(text: Column) -> Column:
    """The words of a text in order: ASCII letters and digits and all other characters beyond ASCII."""
    # The Kelvin sign is the one character beyond ASCII whose small letter is in ASCII.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("ĸ")))
    return F.array_remove(F.split(lower, BREAKS), "")


def phrase_places(found: Column, phrases: dict[str, str]) -> Column:
    """``(start, label)`` of every place in an array of words where all words of a phrase follow each other."""

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        starts = F.filter(
            F.sequence(F.lit(0), F.size(found) - len(parts)),
            lambda i: reduce(lambda a, b: a & b, (F.get(found, i + k) == part for k, part in enumerate(parts))),
        )
        # Most texts lack one of the words and need no search.
        present = reduce(lambda a, b: a & b, (F.array_contains(found, part) for part in parts), F.size(found) >= len(parts))
        none = F.array().cast("array<struct<start:int,label:string>>")
        return F.when(present, F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))).otherwise(none)

    return F.concat(*(places(phrase, label) for phrase, label in phrases.items()))


def word_ranks(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """The words of ``vocabulary`` numbered from 1, rarest first by the number of texts that hold them."""
    known = F.array(*map(F.lit, sorted(vocabulary)))
    held = docs.select(F.explode(F.array_intersect(words(F.col("text")), known)).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # One row a word at most.
    return {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)), start=1)}


def prefixes(docs: DataFrame, statements: tuple[tuple[str, str], ...], percent: int) -> tuple[DataFrame, dict[str, int]]:
    """A row for each prefix word of each statement, and the ranks of all words.

    ``word``; its ``place`` in the statement's ranked words ``ranks``, from 0; ``needed``, how many of
    these a block must hold; ``step``, half the length of its blocks, so that some block holds the
    whole of any passage as long as the statement.
    """
    ranks = word_ranks(docs, {w for _, text in statements for w in text.split()})
    rows = []
    for label, text in statements:
        ranked = sorted(set(text.split()), key=ranks.get)
        needed = math.ceil(len(ranked) * percent / 100)
        step = 2 ** math.ceil(math.log2(len(text.split())))
        rows += [
            (word, place, [ranks[w] for w in ranked], needed, step, label)
            for place, word in enumerate(ranked[: len(ranked) - needed + 1])
        ]
    schema = "word string, place int, ranks array<int>, needed int, step int, label string"
    return docs.sparkSession.createDataFrame(rows, schema), ranks


def stated_licenses(docs: DataFrame, statements: tuple[tuple[str, str], ...], percent: int) -> DataFrame:
    """``key``, ``labels`` and ``score`` of the rows of ``docs`` with a statement in some block.

    ``docs`` has ``key`` and ``text``; rows of one key must have one text.  ``score`` is the largest
    share of a statement's different words that a block holds, ``percent`` hundredths at least.
    """
    table, ranks = prefixes(docs, statements, percent)
    rare = sorted({r["word"] for r in table.select("word").collect()})
    hits = docs.select("key", words(F.col("text")).alias("words")).where(
        F.arrays_overlap("words", F.array(*map(F.lit, rare)))
    )
    places = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("at")))), lambda s: s.isNotNull()
    )
    hits = hits.select("key", "words", F.explode(places).alias("hit")).select("key", "words", "hit.*")
    # The statements' prefixes are a few rows, set by a parameter.
    pairs = hits.join(F.broadcast(table), "word")
    # The word lies in two blocks of 2 * step words, which begin at multiples of step.
    block = F.floor(F.col("at") / F.col("step")).cast("int")
    pairs = pairs.select("*", F.explode(F.when(block > 0, F.array(block, block - 1)).otherwise(F.array(block))).alias("block"))
    numbers = F.create_map(*(F.lit(v) for pair in ranks.items() for v in pair))
    in_block = F.slice("words", F.col("block") * F.col("step") + 1, 2 * F.col("step"))
    held = F.array_sort(F.array_distinct(F.filter(F.transform(in_block, lambda w: F.try_element_at(numbers, w)), F.isnotnull)))
    pairs = pairs.select("key", "label", "ranks", "needed", "place", held.alias("held"))
    # Of the first common word: no more can be common than what follows it on either side.
    first = F.array_position("held", F.element_at("ranks", F.col("place") + 1)).cast("int")
    possible = (F.size("held") >= F.col("needed")) & (F.size("held") - first + 1 >= F.col("needed"))
    common = F.size(F.array_intersect("held", "ranks"))
    found = pairs.where(possible).select("key", "label", "needed", "ranks", common.alias("common")).where("common >= needed")
    return found.groupBy("key").agg(
        F.collect_set("label").alias("labels"), F.max(F.col("common") / F.size("ranks")).alias("score")
    )


def licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    statements: tuple[tuple[str, str], ...] = STATEMENTS,
    percent: int = 90,
) -> DataFrame:
    """The licenses that each text names.

    Returns for every row of ``docs`` its ``doc_id``; ``n_words``; ``n_base``, the number of places with
    a phrase, and the words they start at first and last (``first_word``, ``last_word``, from 0, else
    null); ``base_labels`` of the phrases, and ``labels`` with those of the statements, both sorted and
    joined by commas; and ``score``, the largest share of a phrase or statement found in one block.

    Null texts count as empty and have no labels.  Rows with equal ids and texts get equal results,
    null ids included.
    """
    key = F.struct("doc_id", F.sha2("text", 256).alias("digest"))
    rows = docs.select("doc_id", "text").select("doc_id", "text", F.to_json(key).alias("key"))
    stated = stated_licenses(rows, statements, percent)
    based = rows.select("doc_id", "key", words(F.col("text")).alias("words")).select(
        "doc_id", "key", F.size("words").cast("long").alias("n_words"), phrase_places(F.col("words"), phrases).alias("places")
    )
    labels = F.array_sort(F.array_distinct("places.label"))
    every = F.array_sort(F.array_union("places.label", F.coalesce("labels", F.array().cast("array<string>"))))
    return based.join(stated, "key", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )
