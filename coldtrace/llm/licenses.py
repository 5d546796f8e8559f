"""Licence notices found through a positional index of their rarest words.

Each notice is a template: a sequence of words. Its words are weighted by how few
documents of the corpus contain them, and its rarest word is its posting in the
index, with the position it has in the notice. A document's places of that word
then say where the notice would have to start; the other rare words of the notice
must stand at their positions relative to that start, and the key phrase must be
there word for word. Everything runs as column expressions inside the scan.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.text import quoted

# What stands between words: ASCII characters other than digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    label: str
    words: str
    key_phrase: str


# Every place of these phrases is counted.
PHRASES = (
    Notice("gpl", "gnu general public license", "gnu general public license"),
    Notice("apache", "apache license", "apache license"),
    Notice("cc-by", "cc by", "cc by"),
    Notice("mit", "mit license", "mit license"),
)

# Sentences from the licences' own notices, in lower case, for texts that quote a licence without naming it.
NOTICES = (
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache", "unless required by applicable law or agreed to in writing software distributed under the license is"
                     " distributed on an as is basis without warranties or conditions of any kind", "distributed on an as is basis"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"
                  " that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("cc-by", "creative commons attribution", "creative commons attribution"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"
                  " general public license", "free software you can redistribute it"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is"
                  " hereby granted", "permission to use copy modify"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
                  " associated documentation files", "permission is hereby granted free of charge"),
    Notice("mpl", "mozilla public license", "mozilla public license"),
)


# How many of a notice's rarest words must stand in place, besides its key phrase.
RARE_WORDS = 3

MATCHES = "array<struct<label:string,first:long,last:long,share:double>>"
FOUND = ("n_words", "phrases", "notices")


def _words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z (and nothing else) in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, GAP), "")


def word_weights(documents: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word of the notices."""
    vocabulary = sorted({w for n in notices for w in n.words.split()})
    held = documents.select(F.array_intersect(_words(F.col(quoted(text))), F.array(*map(F.lit, vocabulary))).alias("held"))
    # As many rows as the notices have words, however large the corpus.
    counts = dict(held.select(F.explode("held").alias("word")).groupBy("word").count().collect())
    total = documents.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def _matches(words: Column, places: Column, notice: Notice, weights: dict[str, float]) -> Column:
    """Where the notice stands: its label, first and last word (from 0) and the share of its words that are there."""
    sequence, phrase = notice.words.split(), notice.key_phrase.split()
    rarest = sorted(range(len(sequence)), key=lambda i: (-weights[sequence[i]], i))[:RARE_WORDS]
    key = next(i for i in range(len(sequence)) if sequence[i:i + len(phrase)] == phrase)
    needed = sorted({*rarest, *range(key, key + len(phrase))})
    anchor = rarest[0]

    def stands(start: Column) -> Column:
        found = start >= 0
        for i in needed:
            found &= F.get(words, start + i) == sequence[i]
        return F.coalesce(found, F.lit(False))

    def match(start: Column) -> Column:
        there = F.zip_with(F.slice(words, start + 1, len(sequence)), F.array(*map(F.lit, sequence)), lambda w, s: w == s)
        return F.struct(F.lit(notice.label).alias("label"), start.cast("long").alias("first"),
                        (start + len(sequence) - 1).cast("long").alias("last"),
                        (F.size(F.filter(there, lambda t: t)) / len(sequence)).alias("share"))

    starts = F.transform(F.filter(places, lambda p: p["word"] == sequence[anchor]), lambda p: p["at"] - anchor)
    return F.transform(F.filter(starts, stands), match)


def find_licenses(documents: DataFrame, *, text: str = "text", phrases: tuple[Notice, ...] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add the licence phrases and notices that stand in each document.

    New columns: ``n_words``; ``phrases`` and ``notices``, arrays of matches with
    ``label``, ``first`` and ``last`` word (from 0) and ``share`` (how much of the
    sequence is there: 1 for a whole one). Columns of these names are replaced.
    A null or empty text has no words and no matches.
    """
    weights = word_weights(documents, phrases + notices, text)
    anchors = sorted({max(n.words.split(), key=weights.__getitem__) for n in phrases + notices})
    words, places, row, held = "words", "places", "row", "found"
    split = documents.select(F.struct("*").alias(row), _words(F.col(quoted(text))).alias(words))
    # Most documents hold none of the rare words; places are only worked out for those that do.
    located = split.withColumn(places, F.when(F.arrays_overlap(words, F.array(*map(F.lit, anchors))), F.filter(
        F.transform(words, lambda w, at: F.struct(w.alias("word"), at.alias("at"))), lambda p: p["word"].isin(anchors))))

    def all_matches(wanted: tuple[Notice, ...]) -> Column:
        found = F.concat(*(_matches(F.col(words), F.col(places), n, weights) for n in wanted))
        return F.when(F.col(places).isNotNull(), found).otherwise(F.array().cast(MATCHES))

    result = F.struct(F.size(words).cast("long").alias("n_words"), all_matches(phrases).alias("phrases"), all_matches(notices).alias("notices"))
    found = located.select(row, result.alias(held))
    kept = [F.col(row)[c].alias(c) for c in documents.columns if c.lower() not in FOUND]
    return found.select(*kept, f"{held}.*")
