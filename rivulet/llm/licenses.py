"""Licence scan by a positional index of rare licence words.

Templates of well-known licence notices are indexed by word and position. Each
text's licence words are looked up, and every posting votes for the place where its
template would begin. Words of a real notice agree on one place, but for a few words
put in between. A template is reported when its key phrases stand in the text and,
of its words found around that place, enough of the rarest in the corpus agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import NON_WORD, documents, saved, words

# Phrases reported wherever their words stand together, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices as their licences word them, with phrases that a copy must contain.
TEMPLATES = {
    "agpl-notice": ("this program is free software you can redistribute it and or modify it under the terms of the"
                    " gnu affero general public license as published by the free software foundation",
                    ["gnu affero general public license"]),
    "apache-2.0": ("licensed under the apache license version 2 0 you may not use this file except in compliance"
                   " with the license", ["apache license"]),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided"
            " that the following conditions are met", ["redistribution and use"]),
    "cc-by-4.0": ("this work is licensed under a creative commons attribution 4 0 international license",
                  ["creative commons attribution", "attribution 4 0"]),
    "cc-by-sa-4.0": ("this work is licensed under a creative commons attribution sharealike 4 0 international license",
                     ["creative commons attribution sharealike"]),
    "bsl-1.0": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the"
                " software and accompanying documentation covered by this license",
                ["any person or organization obtaining"]),
    "epl-2.0": ("this program and the accompanying materials are made available under the terms of the eclipse public"
                " license 2 0", ["eclipse public license"]),
    "gpl-notice": ("this program is free software you can redistribute it and or modify it under the terms of the"
                   " gnu general public license as published by the free software foundation",
                   ["free software", "gnu general public license"]),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
            " granted provided that the above copyright notice and this permission notice appear in all copies",
            ["for any purpose with or without fee"]),
    "lgpl-notice": ("this library is free software you can redistribute it and or modify it under the terms of the"
                    " gnu lesser general public license as published by the free software foundation",
                    ["gnu lesser general public license"]),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and"
            " associated documentation files the software to deal in the software without restriction including without"
            " limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the"
            " software", ["permission is hereby granted", "associated documentation files"]),
    "mit-reference": ("released under the mit license", ["mit license"]),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0",
                ["mozilla public license"]),
    "unlicense": ("this is free and unencumbered software released into the public domain",
                  ["free and unencumbered software"]),
    "zlib": ("this software is provided as is without any express or implied warranty in no event will the authors be"
             " held liable for any damages arising from the use of this software",
             ["in no event will the authors be held liable"]),
}
# Words too common in prose to point at a licence.
COMMON = set("a and any are as by can for in is it may not of or that the this to under use with you".split())
RARE_WORDS = 6
AGREEMENT = 0.6
# A notice may be cut short after so many telling words, and have so many words put in.
LEAST_WORDS = 4
PUT_IN = 4


def index(templates: dict[str, tuple[str, list[str]]]) -> dict[str, dict[str, list[int]]]:
    """Positions of every telling word in each template."""
    return {name: {w: [i for i, x in enumerate(text.split()) if x == w]
                   for w in dict.fromkeys(text.split()) if w not in COMMON and not w.isdigit()}
            for name, (text, _) in templates.items()}


def _phrase_starts(w: Column, phrase: str) -> Column:
    """Word positions where the words of a phrase stand one after another."""
    parts = phrase.split()
    return F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: _all([F.get(w, i + k) == part for k, part in enumerate(parts)]))


def _all(conditions: list[Column]) -> Column:
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & F.coalesce(condition, F.lit(False))
    return result


def _best_place(votes: Column, n_words: int) -> Column:
    """The place that most different words agree on, as the first of ``PUT_IN + 1`` places.

    ``votes`` are structs of a place and the number of the word that votes for it.
    In their order, the last vote of each word tells which words agree up to there.
    """
    start = F.struct(F.array_repeat(F.lit(None).cast("int"), n_words).alias("last"),
                     F.lit(0).alias("best"), F.lit(None).cast("int").alias("place"))

    def step(state: Column, vote: Column) -> Column:
        last = F.transform(state["last"], lambda place, i: F.when(i == vote["word"], vote["place"]).otherwise(place))
        agree = F.size(F.filter(last, lambda place: place >= vote["place"] - PUT_IN))
        return F.transform(F.array(agree), lambda n: F.struct(
            last.alias("last"), F.greatest(state["best"], n).alias("best"),
            F.when(n > state["best"], vote["place"] - PUT_IN).otherwise(state["place"]).alias("place")))[0]

    return F.aggregate(F.array_sort(votes), start, step)["place"]


def _agreement(hits: Column, entry: dict[str, list[int]], rarest: list[str], length: int) -> Column:
    """Share of the rarest words around a notice's likeliest place that agree on it; 0 where too few agree."""

    def votes_of(hit: Column) -> Column:
        result = F.array().cast("array<struct<place: int, word: int, at: int>>")
        for i, word in enumerate(rarest):
            result = F.when(hit["word"] == word, F.array(*[F.struct(
                (hit["at"] - p).alias("place"), F.lit(i).alias("word"), hit["at"].alias("at")) for p in entry[word]])).otherwise(result)
        return result

    def share(found: Column) -> Column:
        votes, place = found["votes"], found["place"]
        around = F.filter(votes, lambda v: v["at"].between(place, place + length + PUT_IN))["word"]
        agreeing = F.array_distinct(F.filter(votes, lambda v: v["place"].between(place, place + PUT_IN))["word"])
        chosen = F.slice(F.array_sort(F.array_distinct(around)), 1, RARE_WORDS)
        return F.when(F.size(agreeing) >= min(LEAST_WORDS, len(entry)),
                      F.size(F.array_intersect(chosen, agreeing)) / F.size(chosen)).otherwise(0.0)

    # One-element arrays bind the votes and the place to names, so that each is computed once.
    votes = F.flatten(F.transform(hits, votes_of))
    found = F.transform(F.array(votes), lambda v: F.struct(v.alias("votes"), _best_place(v, len(entry)).alias("place")))
    return F.transform(found, share)[0]


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, list[str]]] = TEMPLATES) -> DataFrame:
    """Find licence phrases and notices in every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: the
    number of words, the number of phrase places with the first and last of them,
    the labels of the phrases, all labels, and as ``score`` the share of a notice's
    rare words that agree on its place, or 1 where a phrase was found. Null and
    empty texts have no words and no labels; an empty table gives an empty result.
    """
    postings = index(templates)
    telling = sorted({w for entry in postings.values() for w in entry})
    w = F.col("w")
    # Joined words make phrases plain substrings; few texts have one, and only those are searched by position.
    joined = F.col("joined")
    has = {p: joined.contains(f" {p} ") for p in {*PHRASES, *(k for _, keys in templates.values() for k in keys)}}
    nowhere = F.array().cast("array<int>")
    keyed = F.lit(False)
    for _, keys in templates.values():
        keyed = keyed | _all([has[k] for k in keys])
    hits = F.when(keyed, F.filter(
        F.transform(w, lambda x, i: F.struct(x.alias("word"), i.alias("at"))),
        lambda h: h["word"].isin(telling))).otherwise(F.array().cast("array<struct<word: string, at: int>>"))
    rows = saved(
        docs.select("doc_id", words(F.col("text"), NON_WORD).alias("w"))
        .withColumn("joined", F.concat(F.lit(" "), F.array_join("w", " "), F.lit(" ")))
        .select("doc_id", F.size("w").cast("long").alias("n_words"),
                *[F.when(has[p], _phrase_starts(w, p)).otherwise(nowhere).alias(label) for p, label in PHRASES.items()],
                F.array(*[F.when(_all([has[k] for k in keys]), F.lit(name)) for name, (_, keys) in templates.items()])
                .alias("keyed"),
                F.array_intersect(w, F.array(*map(F.lit, telling))).alias("telling"),
                hits.alias("hits")))

    # Rarity over all texts; there are as many rows as telling words.
    seen = {r.word: r.n for r in rows.select(F.explode("telling").alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).collect()}
    scores = []
    for name, entry in postings.items():
        rarest = sorted(entry, key=lambda x: (seen.get(x, 0), x))
        share = _agreement(F.col("hits"), entry, rarest, len(templates[name][0].split()))
        scores.append(F.when(F.array_contains(F.array_compact("keyed"), name), share).otherwise(0.0).alias(name))
    labels = {label: F.size(F.col(f"`{label}`")) > 0 for label in PHRASES.values()}
    starts = F.concat(*[F.col(f"`{label}`") for label in PHRASES.values()])
    found = rows.select("*", F.struct(*scores).alias("s"))
    matched = [F.when(F.col("s")[name] >= AGREEMENT, F.lit(name)) for name in templates]
    based = [F.when(there, F.lit(label)) for label, there in labels.items()]
    joined_labels = lambda parts: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*parts)))), ",")
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined_labels(based).alias("base_labels"), joined_labels(based + matched).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.greatest(*[F.col("s")[n] for n in templates])).alias("score"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices in the ``documents`` table."""
    return scan_licenses(documents(spark, base))
