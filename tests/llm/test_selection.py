"""Resampling, ranked search and license scans against plain versions, on small rows made for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casegrid.llm import lexical, licenses, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = "Tide HARBOUR rope café sail net 7 crew fog lamp K日本 ebb chart".split() + [f"w{k}" for k in range(60)]


def terms(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: short and long ones, many copies of one, shared ids and none."""
    rng = random.Random(8)
    prose = lambda n: rng.choice([" ", "\n", "--"]).join(rng.choices(VOCABULARY, k=n))
    rows = [(None, prose(30)), (None, None), (3, ""), (4, " \t,."), (5, prose(9000)), (6, prose(40)), (6, prose(40))]
    rows += [(k, prose(rng.randrange(1, 90))) for k in range(10, 200)] + [(k, "tide rope " * 12) for k in range(300, 420)]
    return spark.createDataFrame([(i, t, 1.5, 7) for i, t in rows], "doc_id long, text string, score double, rank int").repartition(6).cache()


@pytest.fixture(scope="module")
def items(spark):
    """Made-up queries."""
    return spark.createDataFrame([(1, "Tide, tide and the ROPE"), (2, None), (3, "nowhere"), (4, "w1 w2 w3 café"),
                                  (4, "fog"), (None, "lamp 7")], "item_id long, text string")


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling(docs, items, longest):
    def features(text):
        words = terms(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 97 for n in range(1, longest + 1)
                for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, r.text) for r in docs.collect()]
    s, t = (Counter(b for text in texts for b in features(text))
            for texts in ([x for _, x in rows], [r.text for r in items.collect()]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97)))) for b in range(97)]
    wanted = []
    for doc, text in rows:
        drawn = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        wanted.append((doc, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32))),
                       len(terms(text)) >= 20))
    best = sorted((w for w in wanted if w[4]), key=lambda w: (-w[3], w[0] is None, w[0] or 0))
    ranks = Counter((*w[:4], k) for k, w in enumerate(best[:len(best) * 30 // 100], 1))
    got = resampling.resample(docs, items, percent=30, buckets=97, longest=longest).collect()
    assert Counter(tuple(r) for r in got if r.rank) == ranks
    assert Counter(tuple(r)[:4] for r in got) == Counter(w[:4] for w in wanted)


def test_ranks_with_many_equal_rows(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("doc_id"), F.lit(5).alias("score"), (F.col("id") < 4000).alias("ok"))
    got = resampling.rank_highest(rows, "ok", 100, segments=7).collect()
    assert sorted(r.rank for r in got if r.ok) == list(range(1, 4001)) and len(got) == 5000
    assert [r.doc_id for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == sorted(r.doc_id for r in got if r.ok)


def test_resampling_of_nothing(docs, items):
    assert resampling.resample(docs.where("false"), items).count() == 0
    assert resampling.resample(docs, items.where("false")).where("rank is not null").count() > 0


def plain_search(docs, queries, k):
    rows = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    count, total = sum(1 for _, c in rows if c), sum(c.total() for _, c in rows)
    used = Counter(w for _, c in rows for w in c)
    result = []
    for query in queries.collect():
        found = []
        for doc, words in rows:
            norm = 75 + 25 * words.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * used[w] + 1)))
                        * (1_000_000_000 * words[w] // (1000 * words[w] + 12 * norm)) for w in terms(query.text) if w in words)
            if score > 0:
                found.append((-score, doc is None, doc))
        result += [(query.item_id, rank, doc, -score)
                   for rank, (score, _, doc) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return Counter(result)


@pytest.mark.parametrize("queries", [1024, 2])
def test_search(docs, items, monkeypatch, queries):
    monkeypatch.setattr(lexical, "QUERIES", queries)
    assert Counter(map(tuple, lexical.top_documents(docs, items, k=7).collect())) == plain_search(docs, items, 7)


def test_search_with_crowded_sketches(docs, items, monkeypatch):
    monkeypatch.setattr(lexical, "PLACES", 3)  # bounds are then far too high, but still bounds
    block = lexical.QueryBlock.of(lexical._one(items.select("text").fillna("").toArrow()["text"], "string"))
    assert block.lookups().shape == (6, 3)
    ranking = lexical.Ranking(block, 2)
    statistics = lexical.collect_statistics(docs, block.terms)
    texts = [r.text or "" for r in docs.collect()]
    import numpy as np
    import pyarrow as pa
    for a in range(0, len(texts), 50):
        owner, term, times, lengths = lexical.count_terms(pa.array(texts[a:a + 50]), block.terms)
        ranking.add(np.arange(a, min(a + 50, len(texts))), owner, term, statistics.impacts(term, times, lengths[owner], 25))
    numbered = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = plain_search(numbered, items, 2)
    assert sorted(ranking.score.tolist()) == sorted(key[3] for key in wanted.elements())


def test_search_in_nothing(docs, items):
    assert lexical.top_documents(docs.where("false"), items).count() == 0
    assert lexical.top_documents(docs, items.where("false")).count() == 0


def test_licenses(spark):
    """The texts are made up around license notices."""
    filler = "boats at the pier " * 30
    rows = [
        (1, f"{filler}\nLicensed under the Apache License, Version 2.0. {filler}", 123, "apache", "apache,apache-2.0"),
        (2, "MIT License mit license", 0, "mit", "mit"),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy", None, "", "mit"),
        (4, "cc BY cc by-nc\tgnu general public licenses", 0, "cc-by", "cc-by"),
        (5, "Licensed under CC BY-NC 4.0.", 2, "cc-by", "cc-by,cc-by-nc"),
        (6, "charge of free, granted hereby is permission: person any to obtaining copy a", None, "", ""),
        (7, "mIt lİcense mit licenſe MIT LICENSE", 4, "mit", "mit"),
        (8, None, None, "", ""), (9, "", None, "", ""), (10, "?!", None, "", ""), (None, "the apache license", 1, "apache", "apache"),
        (11, "redistribution and use in source and binary forms with or without modification " * 3000, None, "", "bsd"),
    ]
    data = spark.createDataFrame([(i, t, "x") for i, t, *_ in rows], "doc_id long, text string, labels string")
    got = {r.document.doc_id: r for r in licenses.scan_licenses(data).collect()}
    for doc, text, first, base, labels in rows:
        words, r = " ".join(terms(text)), got[doc]
        places = sorted(words[:m.start()].count(" ") for p in licenses.PHRASES for m in re.finditer(rf"(?<!\S){p}(?!\S)", words))
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(terms(text)), len(places), places[0] if places else None, places[-1] if places else None), text
        assert (r.first_word, r.base_labels, r.labels) == (first, base, labels), text
        assert (r.score > 0) == bool(labels) and r.score <= 1
    assert licenses.scan_licenses(data.where("false")).count() == 0
