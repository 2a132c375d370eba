"""Each operator on small rows made for the test, against a brute-force version or a round trip."""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from casegrid.llm import (bytebpe, languages, packing, passages, pseudolikelihood, quality, search, shards, simhash,
                          warc)
from casegrid.llm.components import connected_components
from casegrid.llm.queries import SPLIT, tokenizer_file
from casegrid.llm.tokens import TextEncoder
from casegrid.llm.wavelet import WaveletMatrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "the river runs past old mills and quiet farms where nobody ever counts the boats at dawn".split()


def make_texts():
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    shared, long = prose(30), prose(4000)
    texts = [None, "", " \n\t ", "a", "Ünï  <|endoftext|>   x\r\n\x85y", "x" * 5000, long, long + " end"]
    for _ in range(25):
        texts += [prose(60), prose(20) + "\n" + shared + "\n" + prose(9)]
    return texts + texts[8:20] + ["same line here\n" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, text, "en", k) for k, text in enumerate(make_texts())]
    # Columns named like results must not disturb.
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_top_matches(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.integers(-9, 9, 6).tolist()) for k in range(120)] + [(500 + k, [5] * 6) for k in range(40)] + [(900, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in search.top_matches(vectors.where("vec_id % 50 = 0"), vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query, vector in rows:
        if query % 50 == 0:
            score = [(-sum(a * b for a, b in zip(vector, v)), k) for k, v in rows if k != query]
            assert got.pop(query) == [(k, -s) for s, k in sorted(score)[:5]]
    assert not got
    assert search.top_matches(vectors.limit(1), vectors.limit(1)).count() == 0


def test_rows_without_an_id(spark, tmp_path):
    vectors = spark.createDataFrame([(1, [1, 2]), (None, [3, 3]), (2, [1]), (3, None)], "vec_id long, vector array<long>")
    assert sorted(map(tuple, search.top_matches(vectors, vectors).collect())) == [(1, 1, 2, 1), (2, 1, 1, 1)]
    large = (1 << 60) + 1  # not a floating-point number
    documents = spark.createDataFrame([(large, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    shards.write_shards(documents, str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"))
    got = shards.read_shards(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, large]


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_quick_ids_are_those_of_the_tokenizer(name, keeps_spaces):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    rng = random.Random(2)
    vocabulary = [t for t, n in tokenizer.get_vocab().items() if n % 7 == 0]
    odd = ["don't", "I'LL", "x2y", "a\xa0b", "Straße", "ÀÉ", "İΣ", "µ", "e\u0301", "日本", "<|endoftext|>", "\n", "\r\n", "--", "\x00", ""]
    made = [rng.choice([" ", "", "\t ", "  "]).join(rng.choices(vocabulary + odd * 200, k=50)) for _ in range(400)]
    made += [" " * 1_100_000 + "x", "", "end ", " "]
    ids, starts = TextEncoder(tokenizer_file(name), keeps_spaces)(pa.array(made))
    for text, a, b in zip(made, starts, starts[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:200]


def test_packing(docs, texts, empty):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    packed = packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), size=256), size=256,
                          max_documents=5).collect()
    ids, filled = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 256)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {k: tokenizer.encode(t, add_special_tokens=False).ids + [2] for k, t in texts.items()}
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256 and len(parts) <= 5
    assert packing.pack(packing.token_pieces(empty, tokenizer_file("byte_bpe_50k.json"))).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packer_keeps_every_limit(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 3000)
    sequence, _ = packing.Packer((100, 4, 5000), (1, 1, 1), rule).place(lengths)
    assert np.bincount(sequence, lengths).max() <= 100 and np.bincount(sequence).max() <= 4
    shared = np.bincount(sequence) > 1
    assert np.bincount(sequence, lengths ** 2)[shared].max() <= 5000


def test_packer_keeps_all_sequences_with_room():
    packer = packing.Packer((100, 100, 10000), (1, 0.1, 0.1), "norm")
    packer.place(np.array([95] + [90] * 20_000))
    assert packer.place(np.array([5]))[1].tolist() == [95]


def test_byte_bpe(docs, texts):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=bytebpe.read_ranks(path), special_tokens={})
    ids = bytebpe.encode_texts(docs, path, SPLIT, ["doc_id"]).select("document.doc_id", "ids")
    for r in bytebpe.decode_ids(ids, path).collect():
        assert r.ids == known.encode_ordinary(texts[r.doc_id]) and bytes(r.decoded) == texts[r.doc_id].encode()


def test_shards(spark, docs, texts, empty, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    shards.write_shards(docs, str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"), shard_ids=3000)
    start = 0
    for r in shards.read_shards(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        want = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    shards.write_shards(empty, str(tmp_path / "none"), tokenizer_file("word_bpe_49k.json"))
    assert shards.read_shards(spark, str(tmp_path / "none")).count() == 0


def test_wavelet_matrix():
    values = np.random.default_rng(2).integers(0, 300, 5000)
    matrix, at = WaveletMatrix.of(values), np.arange(0, 5000, 7)
    assert (matrix.decode() == values).all() and (matrix.access(at) == values[at]).all()
    assert (matrix.positions(7) == np.flatnonzero(values == 7)).all()
    assert matrix.count(np.array([7]), np.array([100]), np.array([4000]))[0] == (values[100:4000] == 7).sum()


@pytest.mark.parametrize("common", [5000, 3])
def test_passages(docs, texts, empty, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    got = {r.doc_id: r for r in passages.remove_repeats(docs, carry=["doc_id", "kept"])
           .select("document.*", "text", "n_words", "n_removed").collect()}
    first = {}
    for k in sorted(texts):
        words = WORD.findall(texts[k])
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), k) < k:
                gone |= set(range(at, at + 13))
        kept = [w for at, w in enumerate(words) if at not in gone]
        assert (WORD.findall(got[k].text), got[k].n_words, got[k].n_removed) == (kept, len(words), len(gone))
        assert gone or got[k].text == texts[k]
    assert passages.remove_repeats(empty).count() == 0


def test_passages_of_rows_that_share_an_id(spark):
    text = lambda start, count: " ".join(f"w{k}" for k in range(start, start + count))
    rows = [(None, text(1000, 300) + " " + text(0, 40)), (None, text(0, 40)), (None, "few words"), (1, text(0, 40)),
            (7, text(2000, 500) + " " + text(0, 40)), (7, text(0, 40) + " x"), (7, "short"), (7, None)]
    result = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), carry=["doc_id"])
    got = sorted((r.document.doc_id or 99, r.n_words, r.n_removed) for r in result.collect())
    assert got == [(1, 40, 0), (7, 0, 0), (7, 1, 0), (7, 41, 40), (7, 540, 40), (99, 2, 0), (99, 40, 40), (99, 340, 40)]


def test_passages_of_texts_with_equal_hashes(spark, monkeypatch):
    """All texts get one hash, as two of one id may by chance: places of a long text then also go to a short one."""
    rows = [(None, " ".join(f"w{k}" for k in range(900))), (None, "w1 w2"), (3, " ".join(f"w{k}" for k in range(20, 60))),
            (4, " ".join(f"w{k}" for k in range(30, 50)))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = sorted(map(str, passages.remove_repeats(table).collect()))
    monkeypatch.setattr(passages.F, "xxhash64", lambda *columns: F.lit(5).cast("long"))
    monkeypatch.setattr(passages.F, "hash", lambda *columns: F.lit(5))
    assert sorted(map(str, passages.remove_repeats(table).collect())) == wanted


def test_passages_of_many_rows_without_an_id(spark):
    many = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(0), F.lit(13)), lambda k: F.concat(F.lit("v"), (k + F.col("id") % 9000).cast("string")))).alias("text"))
    first = spark.createDataFrame([(1, " ".join(f"v{k}" for k in range(13)))], "doc_id long, text string")
    got = passages.remove_repeats(many.unionAll(first)).groupBy("n_words", "n_removed").count().collect()
    assert {tuple(r) for r in got} == {(13, 0, 1), (14, 13, 3), (14, 0, 19_997)}


def test_repeated_queries_are_one(spark):
    vectors = spark.createDataFrame([(1, [1, 0]), (2, [3, 1]), (3, [2, 1]), (4, [1, 1])], "vec_id long, vector array<long>")
    twice = vectors.where("vec_id = 1").union(vectors.where("vec_id = 1"))
    assert sorted(map(tuple, search.top_matches(twice, vectors, k=2).collect())) == [(1, 1, 2, 3), (1, 2, 3, 2)]


def simhash_of(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("free_bits", [12, 37])
def test_many_fingerprints_under_one_key(spark, free_bits):
    rng = random.Random(free_bits)
    prints = sorted({rng.getrandbits(free_bits) for _ in range(1500)})
    prints += [p ^ 5 ^ 1 << free_bits - 1 for p in prints[:40]]
    prints = np.unique(np.array(prints, np.int64))
    group = np.arange(len(prints))
    for a in range(len(prints)):
        near = np.bitwise_count(prints ^ prints[a]) <= 4
        group[np.isin(group, group[near])] = group[near].min()
    wanted = {int(p): int(prints[g]) for p, g in zip(prints, group) if prints[g] != p}
    rows = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    links = simhash.close_fingerprints(rows, 4, 7, looks=0)
    assert {r.node: r.root for r in connected_components(links).collect() if r.node != r.root} == wanted


def test_near_duplicates(docs, texts, empty):
    prints = {k: simhash_of(t) for k, t in texts.items()}
    root = {k: k for k in texts}
    for _ in texts:  # spread the smallest id along links until nothing changes
        after = {a: min(root[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4) for a in texts}
        if after == root:
            break
        root = after
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {k: (prints[k], root[k]) for k in texts}
    assert simhash.near_duplicates(empty).count() == 0


def test_pipeline_keeps_rows_without_an_id_of_their_own(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(400)) for _ in range(n))
    a, b, c, d, shared = prose(50), prose(50), prose(50), prose(50), prose(20)
    table = lambda rows: spark.createDataFrame([(k, t, len(t)) for k, t in rows], "doc_id long, text string, n_chars int")
    copies = table([(None, a), (None, b), (None, c), (5, c), (5, c), (9, c), (5, d), (None, d)]).repartition(3)
    kept = corpus_pipeline.one_of_each(spark, copies, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(None, a), (None, b), (5, c), (5, d)], key=repr)
    repeats = table([(None, f"{a} {shared}"), (None, f"{b} {shared}"), (5, f"{c} {d}"), (5, f"{prose(9)} {d}")])
    found = corpus_pipeline.without_repeats(spark, repeats, "").collect()
    assert len(found) == 4 and all(r.n_chars == len(r.text) for r in found)
    assert sum(shared in r.text for r in found) == sum(d in r.text for r in found) == 1


def test_quality(spark, docs, texts):
    rng = random.Random(8)
    line = lambda words, n: " ".join(rng.choice(words) for _ in range(n)) + f" {rng.random()}"
    # Made-up labelled rows: plain prose, symbol noise, and prose with one insulting word.
    rows = [(k, *[(line(WORDS, 60), 1, 0), (line([w + "%%" for w in WORDS], 60), 0, 0),
                  (line(WORDS, 50) + " scoundrel " + line(WORDS, 9), 1, 1)][k % 3]) for k in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    model = quality.fit_quality(labelled.where("doc_id < 450"), labelled)
    found = quality.judge_quality(labelled.where("doc_id >= 450"), model, min_words=1, max_repeat_percent=100)
    right = found.where(F.col("kept") == ((F.col("document.quality") == 1) & (F.col("document.toxic") == 0))).count()
    assert right >= 147
    for r in quality.judge_quality(docs, quality.QualityModel()).collect():
        text, words = texts[r.document.doc_id], WORD.findall(texts[r.document.doc_id])
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(8)} if len(words) < 1000 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (not r.base_failed) == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_languages(spark, docs):
    rng = random.Random(2)
    sounds = {"aa": ["kala", "muta", "sano"], "bb": ["chron", "strex", "wyrd"]}
    say = lambda lang, n: " ".join(rng.choice(sounds[lang]) + rng.choice(sounds[lang]) for _ in range(n))
    rows = [(k, say("ab"[k % 2] * 2, 40), "ab"[k % 2] * 2) for k in range(60)]
    rows += [(100, say("aa", 200) + " " + say("bb", 100), None), (101, None, None), (102, "12 34", "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(table, F.col("doc_id") < 40)
    got = {r.doc_id: r for r in languages.identify_languages(table, model).select("document.*", "lang_pred", "score", "languages").collect()}
    assert all(got[k].lang_pred == got[k].lang and got[k].languages == [got[k].lang] for k in range(40, 60))
    assert got[100].languages == ["aa", "bb"] and 0.5 < got[100].score < 0.8
    assert got[101].lang_pred == got[102].lang_pred == "und"
    none = languages.learn_languages(table.where("false"))
    assert {r.lang_pred for r in languages.identify_languages(table, none).collect()} == {"und"}


def test_a_text_in_all_languages_gets_them_all(spark):
    rng = random.Random(3)
    # Five made-up languages with words of equal length.
    sounds = {"aa": ["kala", "muta"], "bb": ["chro", "stre"], "cc": ["jipo", "fewu"], "dd": ["gozd", "vlhk"], "ee": ["yaqi", "xoub"]}
    say = lambda lang, n: " ".join(rng.choice(sounds[lang]) + rng.choice(sounds[lang]) for _ in range(n))
    rows = [(lang, say(lang, 200)) for lang in sounds]
    rows += [(None, " ".join(say(lang, 300 - 40 * k) for k, lang in enumerate(sounds))), (None, say("dd", 300) + " " + say("bb", 200))]
    table = spark.createDataFrame(rows, "lang string, text string")
    found = languages.identify_languages(table, languages.learn_languages(table)).collect()
    assert sorted(r.languages for r in found if r.document.lang is None) == [list(sounds), ["dd", "bb"]]
    assert all(r.languages == [r.document.lang] for r in found if r.document.lang)
    assert all(sum(r.shares) == pytest.approx(1) for r in found)


def test_pseudo_likelihood(spark):
    # Made-up text in a fixed order of words; shuffled, the same words are less likely.
    order = [f"w{k}" for k in range(12)]
    rows = [(k, " ".join(order * 40)) for k in range(400)]
    shuffled = random.Random(1).sample(order * 40, 480)
    table = spark.createDataFrame([*rows, (1000, " ".join(shuffled)), (1001, None)], "doc_id long, text string").coalesce(1)
    model = pseudolikelihood.train_words(table)
    got = {r.doc_id: r for r in pseudolikelihood.score_documents(table, model).select("document.doc_id", "n_words", "log_likelihood", "per_word").collect()}
    assert got[0].per_word > got[1000].per_word + 0.5 and got[0].n_words == 480
    assert (got[1001].n_words, got[1001].log_likelihood, got[1001].per_word) == (0, 0.0, None)


def test_rare_words_keep_their_own_counts(spark):
    # Made-up words: more frequent ones than the network knows, then rare ones of one group.
    group = lambda word: int(pseudolikelihood.hash_strings(pa.array([word]))[0]) % pseudolikelihood.RARE
    often, seldom, never = [w for w in (f"r{k}" for k in range(9000)) if group(w) == 7][:3]
    common = " ".join(f"w{k}" for k in range(pseudolikelihood.TOKENS - pseudolikelihood.RARE))
    texts = [common] * 12 + [f"{often} w1"] * 9 + [f"{seldom} w1"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(k, f"{w} w1") for k, w in enumerate([often, seldom, never, often])] + [(None, "w1")],
                                  "doc_id long, text string")
    found = pseudolikelihood.score_documents(asked, pseudolikelihood.train_words(table)).collect()
    got = {r.document.doc_id: r.log_likelihood for r in found}
    assert len(found) == 5 and got[0] == pytest.approx(got[3])
    # Counts 9, 1 and 0, each with 0.5 added.
    assert got[0] - got[1] == pytest.approx(np.log(9.5 / 1.5)) and got[1] - got[2] == pytest.approx(np.log(1.5 / 0.5))


def test_word_scores_against_a_plain_version(spark):
    """Made-up texts, scored word by word without batches."""
    rng = random.Random(6)
    texts = [None, "", "alone", *(" ".join(rng.choices(WORDS, k=rng.randrange(1, 60))) for _ in range(60))]
    table = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts + texts)], "doc_id long, text string, n_words int")
    model = pseudolikelihood.train_words(table)
    w, number = model.weights, {word: k for k, word in enumerate(model.words)}

    def softmax(x):
        return np.exp(x) / np.exp(x).sum()

    def plain(text):
        tokens, total = [number[word] for word in (text or "").split()], 0.0
        for at, token in enumerate(tokens):
            near = [tokens[at + s] if 0 <= at + s < len(tokens) else pseudolikelihood.EDGE for s in pseudolikelihood.NEIGHBOURS]
            hidden = np.tanh(sum(w["embed"][t] * w["place"][k] for k, t in enumerate(near)) + w["bias"])
            group, member = divmod(token, pseudolikelihood.SIDE)
            inner = np.tanh(hidden + w["class_embed"][group])
            total += np.log(softmax(hidden @ w["to_class"] + w["class_bias"])[group])
            total += np.log(softmax(inner @ w["to_member"] + w["member_bias"])[member])
        return total

    found = pseudolikelihood.score_documents(table, model).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        assert r.log_likelihood == pytest.approx(plain(r.document.text), rel=1e-4, abs=1e-6)
        assert r.n_words == len((r.document.text or "").split())
    assert pseudolikelihood.score_documents(table.where("false"), model).count() == 0


def test_archive_audit(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://example.org/{k}", "<p>" + "text " * k) for k in range(300)] + [(None, None, None)],
                                  "page_id long, url string, html string").repartition(2)
    original, replica = tmp_path / "a", tmp_path / "b"
    warc.write_warc(pages, str(original))
    replica.mkdir()
    layout = {(r.file, r.place): r for r in warc.read_layout(spark, str(original)).collect()}
    damaged = random.Random(4).sample(sorted(layout), 5)
    for path in original.glob("*.gz"):
        data = bytearray(path.read_bytes())
        for key in damaged:
            if key[0] == path.name:  # made-up damage: one flipped bit in the record
                data[layout[key].offset + 20] ^= 1
        (replica / path.name).write_bytes(data)
    audit = warc.audit_replica(spark, str(original), str(replica), str(tmp_path / "work"))
    found = audit.collect()
    assert len(found) == 301 and sorted((r.file, r.place) for r in found if not r.intact) == sorted(damaged)
    one = layout[damaged[0]]
    content = zlib.decompress((original / one.file).read_bytes()[one.offset:one.offset + one.length], 31)
    assert content.startswith(b"WARC/1.1\r\n") and hashlib.sha256(content.split(b"\r\n\r\n", 1)[1][:-4]).hexdigest().encode() in content
