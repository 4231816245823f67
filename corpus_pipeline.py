"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
``docs`` is what the step before it kept and ``folder`` holds the landed
tables, and returns a DataFrame that is written before the next step reads it.

Documents with a NULL or empty text fail the quality rules.  Rows that repeat an
id and text count as copies, of which one stays; a NULL id, language or source is
a value like any other.  Long texts go through whole.  Without documents there
are no sequences.  Further columns of ``documents`` are carried along.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tickerlake
from tickerlake.llm.common import stored, table
from tickerlake.llm.exact_dedup import drop_exact_duplicates
from tickerlake.llm.mixing import mixed
from tickerlake.llm.near_dedup import drop_near_duplicates
from tickerlake.llm.packing import pack
from tickerlake.llm.quality_rules import keep_good
from tickerlake.llm.queries import corpus_mixture, quality_labels, tokenizer_file

# Python workers may not have the library on their path; ship it by value.
cloudpickle.register_pickle_by_value(tickerlake)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, quality_labels(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the training mixture, shuffled within each epoch."""
    drawn = mixed(docs, corpus_mixture())
    epoch = drawn.columns[-1]
    return drawn.repartitionByRange(epoch, F.xxhash64(epoch, "doc_id")).sortWithinPartitions(
        epoch, F.xxhash64(epoch, "doc_id")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
