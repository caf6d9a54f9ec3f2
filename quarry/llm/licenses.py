"""Search for licence notices: fixed phrases, and text blocks that hold most words of a known notice.

The second search is an exact set-similarity join. Texts are cut into overlapping blocks of words, and words
are ordered by the number of texts that hold them, rarest first. A block that holds enough of a notice must
share one of the notice's rarest words within its own first words, so only those prefixes are joined; the
number of words and the places of the shared word rule out most other pairs, and the few left are counted in
full. All of it is DataFrame functions.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: A word is a run of characters other than these; capital letters count as small ones.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words in a row that name a licence.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening words of notices with the licence, or family of licences, that they belong to.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                 "compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("gnu", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation"),
    ("gnu", "This work is licensed under the GNU General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Copies of a text share its notices; they are joined in so many parts, as a third of all rows may be copies.
SALTS = 16


def spaced_words(text: str) -> Column:
    """A text's words with a space on each side, so two spaces between them; null and empty texts give one space."""
    small = F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower())
    words = F.trim(F.regexp_replace(small, BETWEEN_WORDS, "  "))
    return F.concat(F.lit(" "), words, F.when(words != "", " ").otherwise(""))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_columns(words: str, phrases: dict[str, str]) -> dict[str, Column]:
    """Number of places, first and last start, and labels of the phrases in ``spaced_words``."""
    text, counts, firsts, lasts, labels = F.col(words), [], [], [], []
    for phrase, label in phrases.items():
        sought = f" {phrase.replace(' ', '  ')} "
        here = text.contains(sought)
        # A look-ahead consumes nothing, so places that overlap count as well.
        counts.append(F.when(here, F.regexp_count(text, F.lit(f"(?={sought})"))).otherwise(0))
        firsts.append(F.when(here, _spaces(F.substring_index(text, sought, 1)) / 2))
        lasts.append(F.when(here, (_spaces(text) - _spaces(F.substring_index(text, sought, -1))) / 2 - len(phrase.split())))
        labels.append(F.when(here, F.lit(label)))
    return {"n_phrases": sum(counts, F.lit(0)).cast("long"),
            "first_word": F.array_min(F.array(*firsts)).cast("long"),
            "last_word": F.array_max(F.array(*lasts)).cast("long"),
            "phrase_labels": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))}


def _notice_table(notices: list[tuple[str, str]], min_share: float) -> list[dict]:
    """Each notice as a set of words, with the number of them that a block must hold."""
    table = []
    for label, text in notices:
        words = sorted(set(re.sub(BETWEEN_WORDS, " ", text.lower()).split()))
        table.append({"label": label, "words": words, "least": ceil(min_share * len(words) - 1e-9)})
    return table


def _blocks(docs: DataFrame, words: Column, ordered: list[str], prefixes: set[str], least: int, stride: int) -> DataFrame:
    """Blocks of ``2 * stride`` words with their known words, rarest first, for texts with a word of ``prefixes``."""
    split = docs.select("key", F.split(F.trim(words), "  ").alias("words"))
    split = split.where(F.arrays_overlap("words", F.array(*map(F.lit, sorted(prefixes)))))
    last = F.greatest(F.lit(0), F.floor((F.size("words") - 1) / stride) - 1).cast("int")
    blocks = split.select("key", "words", F.explode(F.sequence(F.lit(0), last)).alias("block")).select(
        "key", (F.col("block") * stride).alias("start"),
        F.array_intersect(F.array(*map(F.lit, ordered)), F.slice("words", F.col("block") * stride + 1, 2 * stride)).alias("known"))
    return blocks.where(F.size("known") >= least)


def _held_notices(docs: DataFrame, words: Column, counts: dict[str, int], notices: list[dict]) -> DataFrame:
    """``(key, label, share, start)``: the best block of each text for each label that it holds a notice of."""
    spark = docs.sparkSession
    ordered = sorted({w for n in notices for w in n["words"]}, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ordered)}
    prefixes = []
    for number, notice in enumerate(notices):
        own = sorted(notice["words"], key=rank.get)
        prefixes += [(w, number, notice["label"], own, notice["least"], i) for i, w in enumerate(own[:len(own) - notice["least"] + 1])]
    least = min(n["least"] for n in notices)
    blocks = _blocks(docs, words, ordered, {p[0] for p in prefixes}, least, max(len(n["words"]) for n in notices) * 2)
    sought = spark.createDataFrame(prefixes, "word string, notice int, label string, sought array<string>, least int, sought_at int")
    shared = (blocks.select("*", F.posexplode(F.slice("known", 1, F.size("known") - least + 1)).alias("known_at", "word"))
              # As many rows as the notices have words in their prefixes.
              .join(F.broadcast(sought), "word")
              .where((F.size("known") >= F.col("least"))
                     & (F.least(F.size("sought") - F.col("sought_at"), F.size("known") - F.col("known_at")) >= F.col("least"))))
    equal = F.size(F.array_intersect("known", "sought"))
    return (shared.select("key", "label", "start", (equal / F.size("sought")).alias("share"), (equal >= F.col("least")).alias("held"))
            .where("held").groupBy("key", "label").agg(F.max(F.struct("share", -F.col("start"))).alias("best"))
            .select("key", "label", "best.share", (-F.col("best.col2")).alias("start")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, min_share: float = 0.9) -> DataFrame:
    """The licence phrases and notices in every whole text, one row per row of ``docs``.

    Returns ``id_col``, ``n_words``; ``n_phrases``, the places where the words of a phrase (in small letters,
    one space between words) stand in a row, ``first_word`` and ``last_word``, the smallest and largest start
    of such a place, counted in words from 0 or null, and ``phrase_labels``; and ``notices``, an array of
    ``(label, share, start)``: the block that holds the largest share of the words of one of the label's
    notices, ``min_share`` or more, and the word where that block starts.

    Null and empty texts have no words and hold nothing. Repeated rows keep a result row each. Columns other
    than the two named are not read.
    """
    table = _notice_table(notices, min_share)
    known = sorted({w for n in table for w in n["words"]})
    source = docs.select(F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("key"), F.col(text_col).alias("text"))
    words = F.split(F.trim("words"), "  ")
    rows = materialize(source.select("id", "key", spaced_words("text").alias("words")).select(
        "id", "key", F.floor(_spaces(F.col("words")) / 2).alias("n_words"), *(c.alias(k) for k, c in _phrase_columns("words", phrases).items()),
        F.array_intersect(words, F.array(*map(F.lit, known))).alias("known")), "license-phrases")
    # One count for each word of the notices, whatever the number of texts.
    counts = {r["word"]: r["count"] for r in rows.select(F.explode("known").alias("word")).groupBy("word").count().collect()}
    held = _held_notices(source, spaced_words("text"), counts, table)
    found = (held.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("label", "share", "start"))).alias("notices"))
             .select("key", "notices", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    none = F.array().cast(found.schema["notices"].dataType)
    return salted.join(found, ["key", "salt"], "left").select(
        F.col("id").alias(id_col), "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", F.coalesce("notices", none).alias("notices"))
