"""Token ids and token files against the tokenizer itself; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerlake.llm.token_files import read_token_files, write_token_files
from tickerlake.llm.token_ids import TokenIds

PARTS = [*" \n\t.,'!1\x1c\x85\xa0 　éİßΣ́한👍", "  ", "\n\n", "'s", "'LL", "word", "Word,", "ends.", "<|endoftext|>", "<|ENDOFTEXT|>"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    with open(vocabulary(name), "rb") as f:
        words = TokenIds.shared(f.read())
    for _ in range(20000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(12)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_unknown_tokenizer_rules_encode_whole_texts():
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.add_special_tokens(["two words"])
    words = TokenIds(tokenizer.to_str().encode())
    text = "says two words here"
    assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text).ids


def test_token_files_hold_every_document(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("Maybe the house, falls. down <|endoftext|>".split()) for _ in range(rng.randrange(400))) for _ in range(300)]
    texts += [None, "", "\n", "long text " * 60000]
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)] + [(9, texts[3], 1), (None, "no id", 2)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(7)
    write_token_files(docs, f"{tmp_path}/all", vocabulary("byte_bpe_50k.json"))
    tokenizer, at = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 0
    found = sorted(read_token_files(spark, f"{tmp_path}/all").collect(), key=lambda r: r["start"])
    rows.sort(key=lambda r: (r[0] is not None, r[0]))
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    for (_, text, _), r in zip(rows, found):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == at and ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at += len(ids)
    few = read_token_files(spark, f"{tmp_path}/all", [9, 300, 10]).collect()
    assert sorted(r["doc_id"] for r in few) == [9, 9, 300] and {tuple(r) for r in few} <= {tuple(r) for r in found}

    write_token_files(docs.limit(0), f"{tmp_path}/none", vocabulary("byte_bpe_50k.json"))
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
    write_token_files(docs.where("doc_id = 6"), f"{tmp_path}/one", vocabulary("byte_bpe_50k.json"))
    assert read_token_files(spark, f"{tmp_path}/one").first()["start"] == 0
