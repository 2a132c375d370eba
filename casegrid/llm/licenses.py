"""License scans: which licenses a text names or quotes.

Fixed phrases give labels on their own. Beyond them, the wording of common notices is found by a
positional index of rare words: it has the words of every notice that the fewest documents use, with
their places. A text's rare words are looked up there, and where several of them stand as far from
each other as in the notice, the notice is likely quoted; its key phrases then decide.

Everything is a Column expression on one row, so texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrid.llm.texts import column

#: Phrases that give a label wherever their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """The label of a license, words by which texts announce it, and the phrases that they must have."""

    label: str
    wording: str
    keys: tuple[str, ...]


#: Opening words of common license notices.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license version 2",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license version 3",)),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
           ("gnu lesser general public license",)),
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
           ("gnu affero general public license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("permission is hereby granted free of charge",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted", ("with or without fee is hereby granted",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("redistribution and use in source and binary forms",)),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
           ("mozilla public license",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           ("free and unencumbered software",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           ("creative commons attribution 4 0",)),
)

#: Stands for the Kelvin sign, the only other character that ``lower`` turns into an ASCII letter.
KELVIN, OTHER_LETTER = "K", "ĸ"


def plain_words(text: Column) -> Column:
    """The words of a text (runs of letters, digits and non-ASCII characters, A-Z in lower case) with a
    space before and after each."""
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit(OTHER_LETTER)))
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def count_words(plain: Column) -> Column:
    return F.when(F.length(plain) <= 2, 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "))) - 1).cast("long")


def rare_words(docs: DataFrame, notices: Sequence[Notice], size: int) -> list[list[str]]:
    """For each notice the ``size`` words of it that the fewest documents have, rarest first.

    The counts cover all documents; the driver gets one per word of the notices.
    """
    words = sorted({w for n in notices for w in n.wording.split()})
    found = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, words)), F.split(plain_words(column("text")), " ")))
                        .alias("word"))
    documents = dict(found.groupBy("word").count().collect())
    return [sorted(set(n.wording.split()), key=lambda w: (documents.get(w, 0), w))[:size] for n in notices]


def aligned(words: Column, notices: Sequence[Notice], rare: Sequence[Sequence[str]], agree: int) -> Column:
    """For every notice that a text may quote, how many of its rare words at most keep their distances.

    Gives an array of ``notice`` (its number) and ``n``. The occurrences of the rare words are looked up
    in the index; each says where the notice would start, and equal starts are counted after a sort.
    """
    index = {}
    for number, (notice, chosen) in enumerate(zip(notices, rare)):
        for place, word in enumerate(notice.wording.split()):
            if word in chosen:
                index.setdefault(word, []).append(F.struct(F.lit(number).alias("notice"), F.lit(place).alias("place")))
    postings = F.create_map(*[c for word, places in index.items() for c in (F.lit(word), F.array(*places))])
    known = F.array(*map(F.lit, index))
    places = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda x: F.array_contains(known, x["word"]))
    starts = F.flatten(F.transform(places, lambda x: F.transform(
        F.element_at(postings, x["word"]),
        lambda p: F.struct(p["notice"].alias("notice"), (x["at"] - p["place"]).alias("start"), x["word"].alias("word")))))
    kept = "array<struct<notice:int,n:int>>"
    first = F.struct(F.lit(-1).alias("notice"), F.lit(0).alias("start"), F.lit(0).alias("n"), F.lit(0).alias("most"),
                     F.array().cast(kept).alias("found"))

    def closed(state: Column) -> Column:
        """The findings with those on the last notice, if enough words agree."""
        return F.when(state["most"] >= agree, F.concat(state["found"], F.array(F.struct(
            state["notice"].alias("notice"), state["most"].alias("n"))))).otherwise(state["found"])

    def step(state: Column, x: Column) -> Column:
        same = state["notice"] == x["notice"]
        n = F.when(same & (state["start"] == x["start"]), state["n"] + 1).otherwise(1)
        return F.struct(x["notice"].alias("notice"), x["start"].alias("start"), n.alias("n"),
                        F.when(same, F.greatest(state["most"], n)).otherwise(n).alias("most"),
                        F.when(same, state["found"]).otherwise(closed(state)).alias("found"))

    return F.aggregate(F.array_sort(F.array_distinct(starts)), first, step, closed)


def scan_licenses(docs: DataFrame, carry: Sequence[str] | None = None, phrases: dict[str, str] = PHRASES,
                  notices: Sequence[Notice] = NOTICES, size: int = 8, agree: int = 4) -> DataFrame:
    """The licenses that each row's ``text`` names.

    Columns: ``document`` (the carried columns of ``docs``), ``n_words``, ``n_base`` (places where one of
    ``phrases`` stands), ``first_word`` and ``last_word`` (where the first and the last of them start,
    counted from 0; null without any), ``base_labels`` (theirs), ``labels`` (with those of quoted
    ``notices``), both sorted and joined by commas, and ``score``: 1 with a phrase, otherwise the greatest share of a
    quoted notice's rare words that stand where they should, 0 without a label.

    ``size`` rare words of each notice are looked up, and ``agree`` of them must keep their distances.
    A null or empty text has no words. Repeated rows each get their result.
    """
    carried = docs.columns if carry is None else carry
    rare = rare_words(docs, notices, size)
    plain = docs.select(F.struct(*[column(c) for c in carried]).alias("document"), plain_words(column("text")).alias("plain"))
    starts = "(?<= )(?=(?:" + "|".join(re.escape(p) for p in phrases) + ") )"
    named = F.array(*[F.when(F.contains("plain", F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items()])
    based = plain.select("document", "plain", F.array_distinct(F.array_compact(named)).alias("base"),
                         F.array_intersect(F.array(*map(F.lit, sorted({w for r in rare for w in r}))), F.split("plain", " "))
                         .alias("rare"))
    # Few texts have a phrase or enough rare words of one notice; only those are looked at word by word.
    parts = F.when(F.size("base") > 0, F.split("plain", starts))
    likely = [F.size(F.array_intersect(F.col("rare"), F.array(*map(F.lit, r)))) >= agree for r in rare]
    quoted = F.when(F.size("rare") >= agree, F.when(F.exists(F.array(*likely), lambda x: x),
                                                   aligned(F.split(F.btrim("plain"), " "), notices, rare, agree)))
    keys = F.array(*[F.forall(F.array(*[F.lit(f" {k} ") for k in n.keys]), lambda k: F.contains(F.col("plain"), k))
                     for n in notices])
    looked = based.select("document", "plain", "base", parts.alias("parts"), quoted.alias("quoted"))
    sure = F.filter("quoted", lambda q: F.element_at(keys, q["notice"] + 1))
    judged = looked.select("document", "plain", "base", "parts", F.when(F.size("quoted") > 0, sure).alias("sure"))
    labels = F.array(*[F.lit(n.label) for n in notices])
    sizes = F.array(*[F.lit(float(len(r))) for r in rare])
    added = F.coalesce(F.transform("sure", lambda q: F.element_at(labels, q["notice"] + 1)), F.array().cast("array<string>"))
    share = F.array_max(F.transform("sure", lambda q: q["n"] / F.element_at(sizes, q["notice"] + 1)))
    words = count_words(F.col("plain"))
    return judged.select(
        "document", words.alias("n_words"), F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long").alias("n_base"),
        count_words(F.element_at("parts", 1)).alias("first_word"),
        (words - count_words(F.concat(F.lit(" "), F.element_at("parts", -1)))).alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat("base", added))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0))).alias("score"))
