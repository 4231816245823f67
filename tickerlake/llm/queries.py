"""The corpus operators applied to whole landed tables.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.common import table
from tickerlake.llm.exact_dedup import exact_duplicates
from tickerlake.llm.filter_audit import audit_filters
from tickerlake.llm.language_id import identify_languages
from tickerlake.llm.language_model import FOLDS, HELD_OUT, score_texts
from tickerlake.llm.license_scan import find_licenses
from tickerlake.llm.license_texts import templates
from tickerlake.llm.mixing import Mixture, mixed, n_tokens, text_form
from tickerlake.llm.near_dedup import near_duplicates
from tickerlake.llm.packing import pack
from tickerlake.llm.personal_data import personal_data_report
from tickerlake.llm.quality_rules import judge_quality
from tickerlake.llm.token_files import read_token_files, write_token_files
from tickerlake.llm.url_filter import Rule, judge_urls
from tickerlake.llm.whitening import whiten
from tickerlake.session import scratch_path

# Hosts and path beginnings with a known verdict.
URL_RULES = [
    Rule("org/", allow=True),
    Rule("example.org/es/", allow=False),
    Rule("example.org/en/1", allow=False),
    Rule("com/fr/", allow=True),
    Rule("com/de/", allow=False),
]


def fold_of(parts: int) -> Column:
    """Deals documents into parts by their id (NULL for a NULL id)."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents people judged good."""
    return table(spark, folder, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))


def corpus_mixture() -> Mixture:
    """The training mixture: half English, mostly articles, sources as they come.

    Languages without a weight of their own share that of "other".
    """
    languages = {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15, None: 0.05, "other": 0.05}
    lang = F.col("lang")
    listed = lang.isNull() | lang.isin([k for k in languages if k is not None])
    return Mixture(
        levels={"domain": text_form(n_tokens(F.col("text"))), "language": F.when(listed, lang).otherwise("other"),
                "origin": F.col("source")},
        weights={"domain": {"short": 0.1, "article": 0.75, "long": 0.15}, "language": languages})


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary; unless named, the one that sequences are packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4,096 tokens."""
    return pack(table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "fingerprint", "component_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules."""
    return judge_quality(table(spark, folder, "documents"), quality_labels(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the training mixture uses, once for each time."""
    docs = table(spark, folder, "documents")
    return mixed(docs, corpus_mixture()).select(
        "doc_id", text_form(n_tokens(F.col("text"))).alias("domain"), "lang", "source",
        n_tokens(F.col("text")).alias("tokens"), "epoch")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text; a quarter is held out from learning."""
    docs = table(spark, folder, "documents")
    found = identify_languages(docs, learn_from=fold_of(4) != 2)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", F.coalesce(fold_of(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and places."""
    found = personal_data_report(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_term")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability; a seventh is held out from learning."""
    found = score_texts(table(spark, folder, "documents"), fold_of(FOLDS))
    return found.select(F.col("id").alias("doc_id"), F.coalesce(F.col("fold") == HELD_OUT, F.lit(False)).alias("held_out"),
                        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices found in documents."""
    return find_licenses(table(spark, folder, "documents"), templates()).select(
        F.col("id").alias("doc_id"), "license", "form", "contained", "first_word", "n_windows")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components, at unit variance."""
    return whiten(table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", "explained", "identity_error")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each language, in every order."""
    labels = table(spark, folder, "labels").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(table(spark, folder, "documents"), labels)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: where each lies among all tokens."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
