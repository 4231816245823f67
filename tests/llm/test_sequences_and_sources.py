"""Packing, mixing, languages and URLs on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tickerlake.llm.language_id import ByteNetwork, identify_languages, pooled, train, training_sample
from tickerlake.llm.mixing import Mixture, leaf_budgets, mixed, n_tokens
from tickerlake.llm.near_dedup import _links
from tickerlake.llm.packing import Packer, Piece, pack
from tickerlake.llm.queries import corpus_mixture
from tickerlake.llm.url_filter import Rule, judge_urls

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, "a  b\t　ć 'll I'll x\r\n\n İΣΑΣ ΣΑΣ́ don't 12,3 <|endoftext|> é\x1c y\x85z 한국어 👍🏽", "\n", " É, ΑΣ, a'S. a., b,."]


def test_packing_loses_no_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(0)
    texts = ODD + [" ".join(rng.choice("Maybe the house, falls. down".split()) for _ in range(rng.randrange(2000))) for _ in range(40)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5, texts[5], 1), (None, "x", 2)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3), VOCABULARY, size=512).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    assert sum(p["length"] for p in pieces) == sum(len(ids[i]) for i, _, _ in rows)
    sequences = {}
    for p in pieces:
        own = ids[p["doc_id"]]
        part = np.array(own[p["start"]:p["start"] + p["length"]], "<u4")
        assert len(own) == p["doc_tokens"] and zlib.crc32(part.tobytes()) == p["ids_crc32"] and p["length"] > 0
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 512 or at & (at - 1) == 0


def test_packer_takes_the_smallest_sum_of_squares():
    rng, size = random.Random(1), 12
    packer, level = Packer(size), np.zeros(size + 1, int)
    for i in range(400):
        n = rng.randrange(1, size)
        cost = {}
        for fill in range(size - n + 1):
            if fill == 0 or level[fill]:
                after = level.copy()
                after[fill] -= fill > 0
                after[fill + n] += fill + n < size
                cost[fill] = int((after ** 2).sum())
        list(packer.add(Piece(i, 0, b"abcd" * n, n)))
        level = packer.level.copy()
        assert int((level ** 2).sum()) == min(cost.values())


def test_linked_fingerprints_connect_all_within_radius():
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 2 ** 63, 20).astype(np.uint64)
    value = np.unique(np.concatenate([centre ^ np.uint64((1 << int(a)) | (1 << int(b)))
                                      for a, b in rng.integers(0, 64, (30, 2))]))
    a, b = _links(np.zeros(len(value), int), value, 3)
    label = {int(v): int(v) for v in value}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for x, y in zip(a.tolist(), b.tolist()):
        label[root(x)] = root(y)
    near = np.bitwise_count(value[:, None] ^ value[None]) <= 3
    assert all(root(int(value[i])) == root(int(value[j])) for i, j in zip(*np.nonzero(near)))


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "x", 5000), ("b", None, 5000), ("c", "x", 900)],
                                   "domain string, lang string, available long")
    mix = Mixture({"domain": F.col("domain"), "lang": F.col("lang")},
                  {"domain": {"a": 1, "b": 1}, "lang": {"x": 1, "y": 1, None: 1}}, budget=1600, max_epochs=1)
    found = {(r["domain"], r["lang"]): round(r["budget"]) for r in leaf_budgets(leaves, mix).collect()}
    assert found == {("a", "x"): 100, ("a", "y"): 700, ("b", "x"): 400, ("b", None): 400}
    mix.budget = 4000
    found = {(r["domain"], r["lang"]): round(r["budget"]) for r in leaf_budgets(leaves, mix).collect()}
    assert found == {("a", "x"): 100, ("a", "y"): 1000, ("b", "x"): 1450, ("b", None): 1450}


def test_mixture_fills_budgets_with_whole_documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randrange(1, 9) for _ in range(rng.randrange(1, 30))), rng.choice(["en"] * 9 + ["fr"]), "e")
            for i in range(2000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, budget string")
    mix = Mixture({"lang": F.col("lang")}, {"lang": {"en": 1.0, "fr": 0.5}}, budget=15000, max_epochs=4)
    found = mixed(docs, mix)
    assert found.columns == [*docs.columns, "epoch"]
    sums = {r[0]: r[1] for r in found.groupBy("lang").agg(F.sum(n_tokens(F.col("text")))).collect()}
    assert 10000 <= sums["en"] < 10030 and 5000 <= sums["fr"] < 5030 and set(sums) == {"en", "fr"}
    uses = found.groupBy("doc_id", "lang").agg(F.count("*").alias("n"), F.max("epoch").alias("last")).collect()
    assert all(r["n"] == r["last"] for r in uses)
    fr = [r["n"] for r in uses if r["lang"] == "fr"]
    assert max(fr) - min(fr) <= 1
    assert mixed(docs.limit(0), mix).count() == 0


def test_training_mixture_has_every_language(spark):
    rows = [(i, "w " * 10, lang, "s") for i, lang in enumerate(["en"] * 40 + ["it", "pl"] * 10 + [None] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["lang"] for r in mixed(docs, corpus_mixture()).collect()} == {"en", "it", "pl", None}


def test_network_gradients_and_accuracy(spark):
    rng = np.random.default_rng(0)
    net = ByteNetwork.fresh(["a", "b"], 4, rng)
    net.inputs, net.states, net.outputs = (w.astype(float) for w in (net.inputs, net.states, net.outputs))
    text, language = rng.integers(97, 103, (9, 5)).astype(np.uint8), np.array([0, 1, 0, 1, 1])
    loss = lambda: -np.log(net.positions(text)[:, np.arange(5), language]).mean()
    for weights, gradient in zip((net.inputs, net.states, net.outputs), net.gradients(text, np.ones((9, 5), bool), language)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = weights[at]
        weights[at] = old + 1e-3
        up = loss()
        weights[at] = old - 1e-3
        down = loss()
        weights[at] = old
        assert abs((up - down) / 2e-3 - gradient[at]) < 1e-4

    draw = random.Random(1)
    of = {"en": "the and thing with that".split(), "de": "der und nicht schön über".split()}
    text = lambda k: " ".join(draw.choice(of[k]) for _ in range(draw.randrange(5, 90)))
    rows = [(i, text(k), k) for i in range(300) for k in [draw.choice(["en", "de"])]]
    odd = [(1000, None, None), (1001, "", "en"), (1002, "12 !?", "de"), (1003, text("de") * 40, None), (1000, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["id"]: r for r in identify_languages(docs, F.col("doc_id") < 200).collect()}
    held = [i for i, _, k in rows if i >= 200 and found[i]["lang_pred"] == k]
    assert len(held) >= 95 and found[1003]["lang_pred"] == "de"
    assert {found[i]["lang_pred"] for i in (1000, 1001, 1002)} == {"und"}
    assert identify_languages(docs, F.lit(False)).select("lang_pred").distinct().collect()[0][0] == "und"


def test_training_sample_is_balanced_and_bounded(spark):
    rows = [(f"{lang} text {i}", lang) for lang, n in (("common", 9000), ("rare", 60)) for i in range(n)]
    rows += [("same text", "copied")] * 500 + [(None, "common"), ("", "common"), ("text", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    parts, languages = training_sample(docs, "text", "lang", per_language=100)
    assert {k: languages.count(k) for k in set(languages)} == {"common": 100, "rare": 60, "copied": 1}
    assert all(p.decode().startswith(k) or k == "copied" for p, k in zip(parts, languages))
    assert training_sample(docs.limit(0), "text", "lang") == ([], [])


def test_urls(spark):
    urls = ["https://A.example.ORG/es/1?x", "http://example.org/en/12", "http://notexample.org/en/1", "x://m.com/fr/", "//m.com/fr/",
            None, "http://n.net/de/7#a", "http://a.org", "http://com/de/x", "http://u.org?q=a/b://c"]
    rules = [Rule("org/", True), Rule("example.org/es/", False), Rule("example.org/en/1", False), Rule("com/fr/", True), Rule("com/de/", False)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(0, urls[0], None)], "page_id long, url string, host string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(urls) + 1 and {r["verdict"] for r in rows} <= {"allow", "block"}
    found = {r["id"]: (r["host"], r["path"], r["rule"]) for r in rows}
    assert [found[i] for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("notexample.org", "/en/1", "org/"), ("m.com", "/fr/", "com/fr/"), ("", "", None), ("", "", None),
        ("n.net", "/de/7", None), ("a.org", "", None), ("com", "/de/x", "com/de/"), ("u.org", "", None)]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_boosted_trees_learn_from_ruled_urls(spark):
    rng = random.Random(6)
    pages = [(i, f"http://site{rng.randrange(9)}.org/{'9' * 20 if i % 2 else 'page'}/{rng.randrange(99)}", i % 2) for i in range(600)]
    pages += [(i, f"http://site{rng.randrange(9)}.net/{'9' * 20 if i % 2 else 'page'}/{rng.randrange(99)}", i % 2) for i in range(600, 700)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, odd int"), [Rule("org/9", False), Rule("org/p", True)])
    right = [(r["verdict"] == "block") == (r["id"] % 2 == 1) for r in found.where("id >= 600").collect()]
    assert sum(right) >= 95
