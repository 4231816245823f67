"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def write_tables(spark, folder, docs):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, kept string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")


def test_pipeline_keeps_one_of_each_text_and_spreads_epochs(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(n)) + "."
    docs = [(i, prose(rng.randrange(80, 300)), rng.choice(["en", "de", None]), "s", 1, "k") for i in range(300)]
    near = docs[0][1].split(" ")
    docs += [(1000 + i, docs[1][1].upper(), "en", "s", 1, None) for i in range(20)]
    docs += [(2000, None, None, None, None, None), (2001, "", "en", "s", 0, "k"), (None, prose(90), "en", None, 1, "k"), docs[5], docs[5],
             (2002, " ".join([*near[:-1], "changed."]), "en", "s", 1, "k"), (2003, prose(30000), "en", "s", 1, "k")]
    write_tables(spark, str(tmp_path), docs)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    used = {p["doc_id"] for p in pieces}
    # The mixture may leave out some documents, but no copy comes beside its twin.
    assert not used & {2000, 2001} and len(used & {1, *range(1000, 1020)}) <= 1 and len(used & {0, 2002}) <= 1
    assert len(used) >= 150, len(used)
    # A document of several epochs is in different sequences, but for the last ones, which are cut.
    twice = Counter((p["sequence_id"], p["doc_id"]) for p in pieces if p["start"] == 0 and p["doc_id"] is not None)
    assert sum(n > 1 for n in twice.values()) <= 0.02 * len(twice)


def test_pipeline_without_documents(spark, tmp_path):
    write_tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
