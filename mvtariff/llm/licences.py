"""Find licence texts by a positional index of their rare words.

Licence passages share most of their words with any prose, so each passage is
indexed under its rarest words only, by document frequency in the corpus at
hand.  Looking up those words in a file gives postings (passage, place where it
would start); where the postings of different rare words agree on the start,
the passage is compared there.  Its key phrase must stand word for word; the
rest may differ and lowers the score.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose places are counted: label and phrase.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Passages of licence texts and notices: label, passage, key phrase within it.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge to any person"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "not use this file except in compliance"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "free software you can redistribute it"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
    ("cc-by", "licensed under cc by", "cc by"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]
#: Rare words that each passage is indexed under.
INDEXED_WORDS = 4

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX = (
    "struct<postings: array<struct<word: string, passage: int, offset: int>>,"
    " passages: array<struct<label: string, base: boolean, words: array<string>, weights: array<double>, key_at: int, key: array<string>>>>"
)
_PLACES = "array<struct<label: string, base: boolean, start: long, key: boolean, score: double>>"


def _words(text: str) -> Column:
    """Lower-cased words of a text column; a missing text has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_WORD), F.lit(0))


def _find(words: list[str], phrase: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def positional_index(frequencies: dict[str, int], n_documents: int) -> dict:
    """Postings of the rarest words of every passage, and the passages with inverse document frequencies."""
    postings, passages, rarest_of_all = [], [], set()
    entries = [(label, phrase, phrase, True) for label, phrase in PHRASES] + [(*passage, False) for passage in PASSAGES]
    for number, (label, text, key, base) in enumerate(entries):
        words, key_words = text.split(), key.split()
        weights = [math.log((n_documents + 1) / (frequencies.get(word, 0) + 1)) + 1e-3 for word in words]
        start = _find(words, key_words)
        in_key = range(start, start + len(key_words))
        rarest = sorted(in_key, key=lambda i: (-weights[i], i))[:INDEXED_WORDS]
        postings += [{"word": words[i], "passage": number, "offset": i} for i in rarest]
        rarest_of_all.add(words[rarest[0]])
        passages.append({"label": label, "base": base, "words": words, "weights": weights, "key_at": start, "key": key_words})
    return {"postings": postings, "passages": passages, "rarest": sorted(rarest_of_all)}


def _matches(words: Column, index: Column) -> Column:
    """Places ``(passage, start, score)`` where a passage's key phrase stands."""
    def postings_of(word: Column, at: Column) -> Column:
        same = F.filter(index["postings"], lambda p: p["word"] == word)
        return F.transform(same, lambda p: F.struct(p["passage"].alias("passage"), (at - p["offset"]).alias("start")))

    def agreeing(starts: Column) -> Column:
        return F.filter(starts, lambda s, i: F.coalesce(F.get(starts, i + 1) == s, F.lit(False)) & ~F.coalesce(F.get(starts, i - 1) == s, F.lit(False)))

    def compared(start: Column) -> Column:
        passage = F.get(index["passages"], start["passage"])
        here = F.zip_with(passage["words"], F.sequence(F.lit(0), F.size(passage["words"]) - 1), lambda word, i: F.coalesce((F.get(words, start["start"] + i) == word), F.lit(False)))
        shared = F.aggregate(F.zip_with(here, passage["weights"], lambda same, weight: F.when(same, weight).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b)
        whole = F.aggregate(passage["weights"], F.lit(0.0), lambda a, b: a + b)
        key_at = start["start"] + passage["key_at"]
        key = (key_at >= 0) & (F.slice(words, F.greatest(key_at, F.lit(0)) + 1, F.size(passage["key"])) == passage["key"])
        return F.struct(
            passage["label"].alias("label"), passage["base"].alias("base"), start["start"].cast("long").alias("start"), key.alias("key"), (shared / whole).alias("score")
        )

    hits = F.flatten(F.transform(words, postings_of))
    starts = F.transform(F.array(F.array_sort(hits)), agreeing)[0]
    return F.filter(F.transform(starts, compared), lambda found: found["key"])


def licence_report(documents: DataFrame) -> DataFrame:
    """Scan every row of ``documents (doc_id, text)`` for licence phrases and passages.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the counted phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, words
    counted from 0), ``base_labels``, ``labels`` (of passages too; both sorted
    and comma-joined) and ``score`` (the largest share of a passage's word
    weights found in place, 0 to 1).
    """
    vocabulary = sorted({word for _, text, *_ in [*PHRASES, *PASSAGES] for word in text.split()})
    listed = F.array(*map(F.lit, vocabulary))
    held = documents.select(F.explode(F.array_intersect(_words("text"), listed)).alias("word"))
    frequencies = {row.word: row["count"] for row in held.groupBy("word").count().collect()}
    index = positional_index(frequencies, documents.count())
    literal = F.from_json(F.lit(json.dumps(index)), _INDEX)
    found = documents.select("doc_id", _words("text").alias("words"))
    places = F.transform(F.array(F.struct("words", literal.alias("index"))), lambda x: _matches(x["words"], x["index"]))[0]
    has_rare = F.arrays_overlap("words", F.array(*map(F.lit, index["rarest"])))
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(has_rare, places).alias("places"))
    found = found.withColumn("places", F.coalesce("places", F.array().cast(_PLACES)))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    base = F.filter("places", lambda place: place["base"])
    starts = F.transform(base, lambda place: place["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["score"])), F.lit(0.0)).alias("score"),
    )
