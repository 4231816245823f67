"""What each filter adds in every order of filters.

A filter that runs late finds little left to remove, so its count says more
about its place than about itself.  The audit judges each document by all
filters at once and counts documents by outcome.  With one axis for each
filter these counts are a small tensor, and whatever happens at any step of any
order is a contraction of it: ``pass`` along the axes of earlier filters,
``fail`` along the step's own, and both along the others.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import stored, words_of

# The filter that removes texts which an earlier document has.
REPEATED = "E"
PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])


def document_faults(text: Column) -> dict[str, Column]:
    """The faults that show in a text alone: too short, repetitive, in capitals, with symbols."""
    words = words_of(text)
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_orders(counts: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order and step, from counts by outcome.

    ``counts`` has an axis for documents, good and toxic ones, then one for each
    filter, with those that pass first.
    """
    def count(**chosen: np.ndarray) -> np.ndarray:
        operands = [x for axis, name in enumerate(names, 1) for x in (chosen.get(name, ALL), [axis])]
        return np.einsum(counts, list(range(len(names) + 1)), *operands, [0])

    rows = []
    for order in permutations(names):
        for step, name in enumerate(order, 1):
            before = dict.fromkeys(order[:step - 1], PASS)
            removed, good, toxic = count(**before, **{name: FAIL})
            rows.append({
                "filter_order": "".join(order), "step": step, "kept": count(**before, **{name: PASS})[0], "removed": removed,
                "redundant": count(**{name: FAIL})[0] - removed,
                "unique_fails": count(**dict.fromkeys(names, PASS) | {name: FAIL})[0], "good_lost": good, "toxic_lost": toxic,
                "name": name})
    found = pd.DataFrame(rows)
    found["shapley"] = found.groupby("name")["removed"].transform("sum")
    return found.drop(columns="name")


def outcome_counts(docs: DataFrame, labels: DataFrame, faults: dict[str, Column], part: Column, id_col: str,
                   text: Column) -> DataFrame:
    """Documents, good and toxic ones for each ``part`` and ``outcome``.

    Bit i of ``outcome`` is set where a document fails filter i; the last filter
    removes repeated texts.
    """
    bit = lambda fails, i: F.when(fails, 1 << i).otherwise(0)
    outcome = sum((bit(fails, i) for i, fails in enumerate(faults.values())), F.lit(0))
    judged = stored(docs.select(F.col(id_col).alias("id"), part.alias("part"), outcome.alias("outcome"),
                                F.unhex(F.sha2(text, 256)).alias("digest")), "judged")
    # Texts are grouped by digest, but joined by id, so that a text which very
    # many documents share never meets them all in one task.
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    repeated = F.col("id").isNotNull() & F.col("first").isNull()
    return (judged.join(first, ["id", "digest"], "left").join(known, "id", "left")
            .groupBy("part", (F.col("outcome") + bit(repeated, len(faults))).alias("outcome"))
            .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """What every filter removes at every step of every order of the filters.

    ``labels`` has ``id`` and booleans ``good`` and ``toxic``.  Returns for each
    part, ``filter_order`` and ``step`` the documents ``kept`` after the step,
    ``removed`` there, ``redundant`` (they fail this filter but went earlier),
    ``unique_fails`` (they fail no other), ``good_lost`` and ``toxic_lost``
    (removed there), and ``shapley``: what the filter removes over all orders.

    A NULL text counts as empty and a NULL part as "".  Of documents with equal
    texts the one with the smallest id passes filter E, as do all of its
    repeated rows; so does a row without an id, which has no place among the
    others.  An id that is labelled twice is good, or toxic, if either row says
    so.  Long texts are judged whole.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    faults = document_faults(text)
    names = "".join(faults) + REPEATED
    counts = outcome_counts(docs, labels, faults, F.coalesce(F.col(part_col), F.lit("")), id_col, text)

    def audit(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((3, 1 << len(names)), np.int64)
        tensor[:, rows["outcome"]] = rows[["n", "good", "toxic"]].T
        # The last axis of an array changes fastest, but the first bit does.
        tensor = tensor.reshape(3, *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
        return audit_orders(tensor, names).assign(part=key[0])

    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return counts.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))
