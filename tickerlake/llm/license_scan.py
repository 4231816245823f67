"""Finding licence texts inside documents.

Texts are compared as sets of five-word shingles.  Every document is read in
overlapping windows.  The hashes of a window are dealt into bands, and the
smallest hash of each band is kept (a MinHash with one permutation); a window
that agrees with a licence in any band is compared with it exactly.  A licence
is found where a window contains 80 % of its shingles, and all of those that
tell its name and version.

A licence is sought in windows of two to eight times its length, which begin
every half window, so any run of its length lies within one.  At least 0.097 of
all shingles of such a window and a licence are then common to both.  For texts
of hundreds of words all 512 bands differ with a probability below 1e-20.  Few
shingles rarely meet in a band: a single one is hidden by its seven neighbours
with a probability of 0.7 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import let, lower_ascii, stored, text_hash
from tickerlake.llm.license_texts import Template

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8
# The upper bits of a hash tell its band.
BAND_BITS = 9
# Window lengths grow by this factor.
SMALLEST_WINDOW, GROWTH = 8, 4


def shingles(text: Column) -> Column:
    """Hashes of the shingles of a text's letter and digit runs, in order.

    An SPDX tag is spelt out, so that its value ends a shingle.
    """
    spelt = F.replace(F.coalesce(text, F.lit("")), F.lit("SPDX-License-Identifier:"), F.lit("SPDX license identifier names "))
    words = F.array_remove(F.split(lower_ascii(spelt), r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda w: F.transform(
        F.slice(w, SHINGLE_WORDS, F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(0))),
        lambda last, i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS - 1)], last)))


def _band(value: Column) -> Column:
    return F.shiftright(value, 64 - BAND_BITS)


def _agreeing(found: Column, window: int, least: int, known: list[int]) -> Column:
    """Windows of a text with a band whose smallest hash is among the ``known``.

    Texts of fewer than ``least`` shingles have none.
    """
    half = window // 2
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(found) - half - 1, F.lit(0)), F.lit(half)),
                      lambda _: F.size(found) >= least)
    # In sorted order the first value of each band is its smallest.
    agreed = lambda start: let(F.sort_array(F.slice(found, start + 1, F.lit(window))), lambda s: F.filter(
        s, lambda x, i: x.isin(known) & ((i == 0) | (_band(F.get(s, i - 1)) != _band(x)))))
    return F.filter(F.transform(starts, lambda start: F.struct(
        F.lit(window).alias("window"), start.alias("start"), agreed(start).alias("agreed"))), lambda w: F.size(w["agreed"]) > 0)


def _wanted(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """One row per wording: its shingles, those it needs, window length and smallest hashes."""
    rows = docs.sparkSession.createDataFrame(
        [(i, t.license, t.form, t.text, list(t.needed)) for i, t in enumerate(templates)],
        "wording int, license string, form string, text string, phrases array<string>")
    growth = F.ceil(F.log(float(GROWTH), 2 * F.size("wanted") / SMALLEST_WINDOW) - 1e-9)
    rows = (rows.select("wording", "license", "form", F.array_distinct(shingles(F.col("text"))).alias("wanted"),
                        F.array_distinct(F.flatten(F.transform("phrases", shingles))).alias("needed"))
            .where(F.size("wanted") > 0)
            .withColumn("window", (SMALLEST_WINDOW * F.pow(F.lit(GROWTH), F.greatest(growth, F.lit(0)))).cast("int")))
    least = (rows.select("wording", F.explode("wanted").alias("x")).groupBy("wording", _band(F.col("x"))).agg(F.min("x").alias("x"))
             .groupBy("wording").agg(F.collect_list("x").alias("bands")))
    return stored(rows.join(least, "wording").coalesce(1), "licenses")


def find_licenses(docs: DataFrame, templates: list[Template], id_col: str = "doc_id", text_col: str = "text",
                  min_contained: float = MIN_CONTAINED) -> DataFrame:
    """Which licences each document holds, as full texts or as notices.

    Columns: ``id``, ``text_hash``, ``license``, ``form``, ``contained`` (the
    largest share of a wording's shingles in one window), ``first_word`` (where
    the first such window begins) and ``n_windows``.  ``templates`` is a bounded
    list; wordings of fewer than five words find nothing.  Repeated rows of an id
    give one row; NULL and short texts hold no licence, and very long ones are
    read whole.  Of wordings that fit equally well, none is preferred: each
    licence has its own row.  An empty table gives an empty result.
    """
    wanted = _wanted(docs, templates)
    texts = docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"),
                        shingles(F.col(text_col)).alias("shingles"))
    sizes = (wanted.groupBy("window").agg(F.min(F.size("wanted")).alias("least"),
                                          F.array_distinct(F.flatten(F.collect_list("bands"))).alias("known")).collect())
    if not sizes:
        return texts.where("false").selectExpr("id", "text_hash", "'' AS license", "'' AS form", "0D AS contained",
                                               "0 AS first_word", "0L AS n_windows")
    windows = texts.select("*", F.explode(F.flatten(F.array(*[
        _agreeing(F.col("shingles"), r["window"], int(min_contained * r["least"]), r["known"]) for r in sizes]))).alias("at"))
    windows = windows.select("id", "text_hash", "at.*", F.slice("shingles", F.col("at.start") + 1, F.col("at.window")).alias("found"))
    return (windows.join(F.broadcast(wanted), "window").where(F.arrays_overlap("bands", "agreed"))
            .withColumn("contained", F.size(F.array_intersect("wanted", "found")) / F.size("wanted"))
            .where((F.col("contained") >= min_contained) & (F.size(F.array_except("needed", "found")) == 0))
            .groupBy("id", "text_hash", "license", "form")
            .agg(F.max("contained").alias("contained"), F.min("start").alias("first_word"),
                 F.count_distinct("window", "start").alias("n_windows")))
