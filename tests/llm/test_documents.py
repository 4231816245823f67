"""Operators on small documents, compared with plain Python.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from tickerlake.llm import language_model
from tickerlake.llm.exact_dedup import document_names, drop_exact_duplicates, exact_duplicates
from tickerlake.llm.language_model import score_texts
from tickerlake.llm.license_scan import find_licenses
from tickerlake.llm.license_texts import templates
from tickerlake.llm.near_dedup import drop_near_duplicates, fingerprint, near_duplicates
from tickerlake.llm.personal_data import personal_data_report, without_personal_data
from tickerlake.llm.quality_rules import binomial_tail, judge_quality, keep_good

# The extra columns have names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, name string, kept boolean, row int, id string"


def words(rng: random.Random, n: int, of: int = 400) -> str:
    return " ".join("w" + "".join(chr(97 + int(d)) for d in str(rng.randrange(of))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [words(rng, rng.randrange(1, 300)) for _ in range(60)]
    long_text = words(rng, 3000)
    near = long_text.split(" ")
    texts += [texts[0]] * 4 + [texts[1].upper(), "É x", "é x", None, "", " \n\t", "a", long_text, long_text + "!",
                               " ".join([*near[:-1], "changed"]), "x" * 9000, "x" * 9001, "same line\nsame line\nother"]
    found = [(i, t, rng.choice(["en", "fr", None]), "s", "n", None, 1, "x") for i, t in enumerate(texts)]
    return found + [found[0], found[0], (None, texts[0], None, None, None, None, None, None), (None,) * 8]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_exact_duplicates_keep_the_largest_id(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[ascii_lower(r[1])].append(r[0])
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = by_digest[r["text_sha256"]]
        assert r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
    assert sum(r["kept"] for r in found) == len(groups)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(ascii_lower(r["text"]) for r in kept.collect()) == sorted(groups)


def test_block_names_tell_long_texts_apart(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 12))) for _ in range(600)]
    names = document_names(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block_chars=2)
    identity = {r["id"]: (r["n_blocks"], r["name"]) for r in names.collect()}
    assert len(set(identity.values())) == len(set(texts))
    assert len({(identity[i], t) for i, t in enumerate(texts)}) == len(set(texts))


def simple_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [simple_fingerprint(r[1]) for r in rows]
    assert prints == [fingerprint(r[1].encode() if r[1] else None) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in group}
    expected = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    found = near_duplicates(docs).select("id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_quality_counts_and_guarantee(docs, rows, spark):
    labels = spark.createDataFrame([(r[0], True) for r in rows if r[0] is not None], "id long, good boolean")
    found = {(r["id"], r["n_words"], r["n_repeat_words"], r["word_chars"], r["n_dup_lines"])
             for r in judge_quality(docs, labels).collect()}
    expected = set()
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        again = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in (r[1] or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        expected.add((r[0], len(w), len(again), sum(map(len, w)), len(lines) - len(set(lines))))
    assert found == expected
    assert keep_good(docs, labels).columns == docs.columns


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (20, 300, 5000) for k in (0, 1, 3, n // 50) if k < 0.05 * n]
    found = (spark.createDataFrame([(float(k), float(n)) for k, n in cases], "k double, n double")
             .select(binomial_tail(F.col("k"), F.col("n"), 0.05)).collect())
    for (k, n), (p,) in zip(cases, found):
        exact = sum(math.comb(n, i) * 0.05 ** i * 0.95 ** (n - i) if n < 1000 else
                    math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                             + i * math.log(0.05) + (n - i) * math.log(0.95)) for i in range(k + 1))
        assert exact * (1 - 1e-9) <= p <= exact * 1.2 + 1e-12


def test_quality_rules_reject_what_labels_prove_bad(spark):
    rng = random.Random(2)
    good = [(i, words(rng, 80), "en") for i in range(3000)]
    bad = [(i, " ".join(w + "$$$" for w in words(rng, 80).split()), "en") for i in range(3000, 3100)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i < 3000) for i in range(3100)], "id long, good boolean")
    kept = {r["doc_id"] for r in keep_good(docs, labels).collect()}
    assert not kept & set(range(3000, 3100))
    assert len(kept) > 0.98 * 3000


def test_few_labels_prove_a_cutoff_in_every_language(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, 80) if i % 10 else words(rng, 80).replace(" ", "$ "), ["en", "de", "fr", None][i % 4])
            for i in range(1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 10 > 0) for i in range(1100)], "id long, good boolean")
    assert {r["doc_id"] for r in keep_good(docs, labels).collect()} == {i for i in range(1100) if i % 10}


PERSONAL = "mail a@b.c_d@e.f x@y 1.2.3.4.5 999.1.1.1, 4111 1111 1111 1111. +1 (743) 555-3824 a@b@c.dé 00255.1.2.3 +12345678"


def test_personal_data_places_and_labels(spark):
    docs = spark.createDataFrame([(1, "é" + PERSONAL), (1, "é" + PERSONAL), (2, None), (3, ""), (None, "a@b.cc")],
                                 "doc_id long, text string")
    found = {r["id"]: r for r in personal_data_report(docs).collect()}
    text = "é" + PERSONAL
    spans = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in found[1]["base_spans"].split(","))]
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (743) 555-3824"), ("email", "b@c.d"), ("ip", "00255.1.2.3")]
    assert found[2]["spans"] == found[3]["spans"] == "" and found[None]["n_email"] == 1
    cleaned = {r["id"]: r["text"] for r in without_personal_data(docs).collect()}
    assert cleaned[1].startswith("émail [email][email] x@y [ip].5 999") and cleaned[2] is None and cleaned[3] == ""


def test_words_that_go_with_an_entity_are_found(spark):
    rng = random.Random(3)
    told = [(i, f"{words(rng, 20)} zorblatt {words(rng, 3)} who@made.up {words(rng, 20)}") for i in range(6)]
    docs = spark.createDataFrame(told + [(i, words(rng, 40)) for i in range(6, 200)], "doc_id long, text string")
    cleaned = {r["id"]: r["text"] for r in without_personal_data(docs).collect()}
    assert all("zorblatt" not in cleaned[i] and "made.up" not in cleaned[i] for i in range(6))
    assert all(cleaned[i] == t for i, t in docs.where("doc_id >= 6").collect())


def test_near_copies_hide_no_word_of_other_texts(spark):
    """An address in many copies of one notice also goes with a name in texts that differ."""
    rng = random.Random(5)
    notice = f"{words(rng, 30)} who@made.up"
    told = [f"{words(rng, 20)} zorblatt {words(rng, 3)} who@made.up {words(rng, 20)}" for _ in range(4)]
    texts = told + [notice] * 20 + [words(rng, 40) for _ in range(200)]
    cleaned = {r["id"]: r["text"] for r in without_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all("zorblatt" not in cleaned[i] for i in range(4))
    assert cleaned[4] == notice.replace("who@made.up", "[email]")


def test_disclosing_words_equal_a_brute_force_count(spark):
    """A name in the heading goes with a number far below it; near copies disclose nothing."""
    rng = random.Random(9)
    texts = [f"Zorblatt report\n{words(rng, 60)} call +1 (743) 555-3824 {words(rng, 5)}" for _ in range(5)]
    near = words(rng, 200).split(" ")
    texts += [" ".join([*near[:150], f"edit{'x' * i}", "uniqueword", *near[150:], "copy@made.up"]) for i in range(12)]
    texts += [words(rng, 60) for _ in range(200)] + [None, "", "long word " * 50000 + "solo@made.up"]
    docs = spark.createDataFrame([(i, t, "v", 1) for i, t in enumerate(texts)], "doc_id long, text string, value string, told int")
    terms = [set(re.findall(r"[^\W\d_]{3,}", (t or "").lower())) for t in texts]
    entity = [i for i, t in enumerate(texts) if "+1 (743)" in (t or "")]
    expected = set()
    for term in set().union(*(terms[i] for i in entity)):
        both, n_term = sum(term in terms[i] for i in entity), sum(term in t for t in terms)
        told = math.log(len(texts) * both / (len(entity) * n_term)) / math.log(len(texts) / len(entity))
        if both >= 3 and told >= 0.7:
            expected.add(term)
    assert "zorblatt" in expected
    report = {r["id"]: r for r in personal_data_report(docs).collect()}
    found = {texts[i][int(a):int(b)].lower() for i, r in report.items() for kind, a, b in
             (s.split(":") for s in r["spans"].split(",") if s) if kind == "term"}
    assert found == expected and report[len(texts) - 1]["n_email"] == 1


def test_notices_in_several_wordings(spark):
    notices = {
        "Licensed under the MIT License.": "MIT", "// SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0", "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Tool is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version": "AGPL-3.0",
        "The licence of the car expired under the old law.": None, "Licensed under the Apache License, Version 3.0": None}
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, f"{words(rng, i * 9)}\n{t}\n{words(rng, 30)}") for i, t in enumerate(notices)],
                                 "doc_id long, text string")
    found = {(r["id"], r["license"]) for r in find_licenses(docs, templates()).collect()}
    assert found == {(i, name) for i, name in enumerate(notices.values()) if name}


def test_licenses_equal_exact_containment(spark):
    """Every window of every text against every wording, without hashes."""
    rng = random.Random(4)
    wordings = templates()
    full = {t.license: " ".join(t.text.split()) for t in wordings if t.form == "text"}
    changed = lambda text, every: " ".join("edited" if i % every == 7 else w for i, w in enumerate(text.split(" ")))
    texts = [f"{words(rng, 700)}\n{full['MIT'].upper()} {words(rng, 90)}", full["GPL-3.0"], full["Unlicense"] + " " + words(rng, 900),
             changed(full["Apache-2.0"], 60), changed(full["Apache-2.0"], 12), full["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL"),
             full["MPL-2.0"][:9000], words(rng, 50), None, "", "licensed under the", "x released under the MIT license y",
             words(rng, 60000) + " " + full["LGPL-2.1"]]

    def runs(text: str | None) -> list[tuple[str, ...]]:
        spelt = (text or "").replace("SPDX-License-Identifier:", "SPDX license identifier names ")
        w = re.findall(r"[^\W_]+", ascii_lower(spelt))
        return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]

    expected = set()
    for i, text in enumerate(texts):
        all_runs = runs(text)
        for t in wordings:
            wanted, needed, window = set(runs(t.text)), {r for p in t.needed for r in runs(p)}, 8
            while window < 2 * len(wanted):
                window *= 4
            for start in range(0, max(len(all_runs) - window // 2, 1), window // 2):
                found = set(all_runs[start:start + window])
                if wanted and len(wanted & found) >= 0.8 * len(wanted) and needed <= found:
                    expected.add((i, t.license, t.form))
    assert {(0, "MIT", "text"), (1, "GPL-3.0", "text"), (3, "Apache-2.0", "text"), (12, "LGPL-2.1", "text")} <= expected
    rows = [(i, t, "x", 1, [1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, license string, window int, wanted array<int>")
    assert {(r["id"], r["license"], r["form"]) for r in find_licenses(docs, wordings).collect()} == expected


def test_language_model_counts_and_held_out_gain(docs, rows):
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    tokens = lambda t: [*(t or "").encode().lower().split(), b" "]
    counts = Counter(w for r in rows if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 != 2 for w in tokens(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter((r[0], len(tokens(r[1])), sum(counts[w] > 0 for w in tokens(r[1])), total,
                        round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(r[1])), 6)) for r in rows)
    found = score_texts(docs, fold).collect()
    assert Counter((r["id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(np.isfinite(r["score"]) and r["score"] <= 0 for r in found)


def test_rare_words_are_contexts_too(docs, monkeypatch):
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scores = lambda: sorted((r["id"] or -1, r["n_tokens"], r["n_known"], round(r["score"], 6)) for r in score_texts(docs, fold).collect())
    expected = scores()
    for size in (0, 100):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", size)
        assert scores() == expected


def test_scores_equal_a_plain_bigram_model(docs, rows, monkeypatch):
    weights = np.tile([0.1, 0.3, 0.6], (64, 1))
    monkeypatch.setattr(language_model, "learn_weights", lambda found: weights)
    fold = lambda i: None if i is None else zlib.crc32(str(i).encode()) % 7
    tokens = lambda t: [*(t or "").encode().lower().split(), b" "]
    learned = [tokens(r[1]) for r in rows if fold(r[0]) not in (None, 2)]
    single, pair = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([b" ", *t], t))
    total = sum(single.values())
    expected = Counter((r[0], round(sum(
        math.log10(0.1 / (len(single) + 1) + 0.3 * single[w] / total + (0.6 * pair[c, w] / single[c] if single[c] else 0))
        for c, w in zip([b" ", *tokens(r[1])], tokens(r[1]))), 6)) for r in rows)
    found = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7).collect()
    assert Counter((r["id"], round(r["score"], 6)) for r in found) == expected


def test_spread_pairs_count_like_others(docs, monkeypatch):
    """Repeats of a few pairs, dealt over tasks, against counts that stay together."""
    often = docs.select("doc_id", F.concat_ws(" ", "text", F.repeat(F.lit("so so much "), 90)).alias("text"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scores = lambda: sorted((r["id"] or -1, r["n_tokens"], round(r["score"], 6)) for r in score_texts(often, fold).collect())
    spread = scores()
    monkeypatch.setattr(language_model, "SPREAD_FROM", 1 << 30)
    assert scores() == spread


def test_tokens_of_a_task_are_counted_in_portions(monkeypatch):
    """Frequent and rare words of many texts, against pairs counted in one go."""
    rng = np.random.default_rng(5)
    n, n_texts, numbered = 20_000, 50, 300
    words = np.sort(rng.integers(1, 1 << 62, 400, dtype=np.uint64))
    table = language_model.FrequentWords(words[:numbered], np.arange(numbered) + 1, np.arange(numbered) + 1, np.empty(0, np.uint64))
    word, context, text = (rng.integers(0, k, n).astype(np.uint64) for k in (400, 40, n_texts))
    seldom = word >= numbered
    common = np.sort((word << np.uint64(42) | context << np.uint64(21) | text)[~seldom])
    order = np.argsort(words[word[seldom]])
    compress = lambda values: zstandard.compress(values[seldom][order].tobytes(), 1)
    row = [(np.arange(n_texts) * 8).tobytes(), language_model._packed_tokens(common), language_model._packed(words[word[seldom]][order]),
           compress(words[context]), compress(text.astype(np.uint32)), None, None]
    listed = [[None] * 5 + [int(words[i].astype(np.int64)), i + 1] for i in range(numbered, 400)]
    names = ["texts", "common", "words", "before", "places", "word", "n"]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i < 5 else pa.int64()) for i, c in enumerate(zip(row, *listed))], names)
    monkeypatch.setattr(language_model, "COUNTED_TOKENS", 1000)
    keys, portions = language_model._counted(iter([batch]), table, np.zeros(1), lambda k: k >= 0, "n")
    portions = [np.column_stack(p) for p in portions]
    pairs = Counter(zip(word.tolist(), context.tolist()))
    expected = Counter((t, w + 1, pairs[w, c], c + 1) for t, w, c in zip(text.tolist(), word.tolist(), context.tolist()))
    assert len(keys) == n_texts and Counter(map(tuple, np.concatenate(portions).astype(int).tolist())) == expected
    assert max(map(len, portions)) < 2000


def test_partial_sums_follow_the_texts(docs, monkeypatch):
    """More shuffle partitions must not split documents into more partial sums."""
    asked = []
    monkeypatch.setattr(language_model, "word_counts", lambda texts, tasks: asked.append(tasks) or 1 / 0)
    spark = docs.sparkSession
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("8", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        with pytest.raises(ZeroDivisionError):
            score_texts(docs, F.lit(0))
    spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert asked[0] == asked[1] and language_model.count_tasks(100 << 30) == 1600


def test_places_of_wordless_texts_fit_their_bits():
    n = (1 << 21) + 1000
    batch = pa.RecordBatch.from_arrays([pa.nulls(n, pa.binary()), pa.array(np.arange(n))], ["text", "key"])
    sizes = [len(keys) for _, _, keys in language_model._portions(iter([batch]))]
    assert sum(sizes) == n and max(sizes) <= 1 << 21


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "id long, good boolean")
    assert exact_duplicates(none).count() == near_duplicates(none).count() == 0
    assert judge_quality(none, labels).count() == personal_data_report(none).count() == 0
    assert find_licenses(none, templates()).count() == 0
    assert score_texts(none, F.lit(0)).count() == 0
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        assert drop(none).columns == docs.columns and drop(none).count() == 0
