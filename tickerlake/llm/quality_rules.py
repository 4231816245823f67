"""Quality rules whose cutoffs come with a guarantee.

Each rule measures one defect of a text, as a multiple of its usual limit; the
worst of them is the text's score.  Labelled documents decide, for each stratum
(language), how strict the cutoff of the score may be: it is used only when an
exact binomial test on the good documents shows that it rejects no more than a
set share of them.  Cutoffs are tested from loose to strict until one fails, so
only the strata share the set small probability that a guarantee is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import NOT_SPACE, let, stored, unused, words_of

# A document below this many words, or with more than this percentage of its
# words in repeated three-word windows, fails whatever the labels say.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Share of a stratum's good documents that all rules together may reject, and
# the probability that any of the guarantees fails.
MAX_FALSE_REJECTION = 0.02
FAILURE_PROBABILITY = 0.05

# Defects by name, each larger for worse texts, with their usual limits.
DEFECTS = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.1),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.3),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.2),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.3),
    "long_words": ("try_divide(word_chars, n_words)", 10.0),
}
# Cutoffs of the score, from loose to strict.
CUTOFFS = [16.0, 8.0, 4.0, 3.0, 2.0, 1.5, 1.25, 1.0, 0.8, 0.65, 0.5, 0.35, 0.25]


def _score() -> Column:
    """The worst defect as a multiple of its limit (NULL without words)."""
    return F.greatest(*[F.expr(defect) / limit for defect, limit in DEFECTS.values()])


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        def spread(ordered: Column) -> Column:
            same = lambda x, j: F.get(ordered, j)["window"] == x["window"]
            again = F.filter(ordered, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False))
                             | F.coalesce(same(x, i + 1), F.lit(False)))
            return F.size(F.array_distinct(F.flatten(
                F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        by_window = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
                .otherwise(let(by_window, spread)))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 3, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda third, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), third))

    return let(words, lambda w: let(windows(w), covered))


def measured(docs: DataFrame, text_col: str, into: str) -> DataFrame:
    """``docs`` with a struct column ``into`` of each whole text's counts.

    A NULL text has no words.  ``n_symbols`` counts ``#*$%&|<>``;
    ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, lines = unused(docs, "words_of_text", "lines_of_text")
    split = docs.withColumns({
        words: words_of(text),
        lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))})
    return split.withColumn(into, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col(words)).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )).drop(words, lines)


def _log_gamma(x: Column) -> Column:
    """Stirling's series, moved up by eight so that it is exact to 1e-12."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    shift = F.log(x)
    for i in range(1, 8):
        shift = shift + F.log(x + i)
    return series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most k successes in n trials), for k below n * p.

    Adds the terms from k downwards, up to 2,000 of them; what remains is
    bounded by a geometric series, so the result is exact or slightly high.
    """
    first = F.exp(_log_gamma(n + 1.0) - _log_gamma(k + 1.0) - _log_gamma(n - k + 1.0)
                  + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    ratio = lambda i: i * (1 - p) / ((n - i + 1) * p)
    steps = F.sequence(F.lit(0), F.least(k, F.lit(2000)).cast("int"))
    state = lambda total, term: F.struct(total.alias("total"), term.alias("term"))
    summed = F.aggregate(steps, state(F.lit(0.0), first),
                         lambda s, j: state(s["total"] + s["term"], s["term"] * ratio(k - j)))
    return let(summed, lambda s: s["total"] + s["term"] / (1 - ratio(k)))


def certified_cutoffs(measures: DataFrame, labels: DataFrame,
                      max_false_rejection: float = MAX_FALSE_REJECTION,
                      failure_probability: float = FAILURE_PROBABILITY) -> DataFrame:
    """The strictest cutoff of the score that the labels allow, by stratum.

    ``measures`` has ``id``, ``stratum`` and the counts of :func:`measured`;
    ``labels`` has ``id`` and ``good``.  An id labelled both ways counts as
    good.  Columns: ``stratum`` and ``cutoff``; strata where none is proven are
    missing, so that nothing is rejected there.
    """
    good = labels.where("id IS NOT NULL").groupBy("id").agg(F.max("good").alias("good")).where("good")
    held = measures.join(good.select("id"), "id").where("n_words > 0").select("stratum", _score().alias("score"))
    tried = F.explode(F.array(*[F.struct(F.lit(c).alias("cutoff"), (F.col("score") > c).alias("rejected")) for c in CUTOFFS]))
    counts = stored(held.select("stratum", tried.alias("x")).groupBy("stratum", "x.cutoff")
                    .agg(F.count("*").cast("double").alias("n"), F.count_if("x.rejected").cast("double").alias("k")),
                    "rejections")
    strata = max(counts.select("stratum").distinct().count(), 1)
    # A stricter cutoff rejects all that a looser one does, so wherever it is
    # proven, all before it are.
    proven = counts.where(F.col("k") < F.col("n") * max_false_rejection).where(
        binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= failure_probability / strata)
    return stored(proven.groupBy("stratum").agg(F.min("cutoff").alias("cutoff")), "cutoffs")


def verdicts(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``."""
    limits = cutoffs.select(F.col("stratum").alias("limit_stratum"), F.col("cutoff").alias("limit"))
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    rejected = F.coalesce(_score() > F.col("limit"), F.lit(False))
    return (measures.join(limits, F.col("stratum").eqNullSafe(F.col("limit_stratum")), "left")
            .withColumn("base_failed", base)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected))
            .drop("limit_stratum", "limit"))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang") -> DataFrame:
    """One row per document row: ``id``, the counts, ``base_failed``, ``kept``.

    Repeated rows are judged alike; documents of a stratum without enough
    labels are judged by the base limits alone.  An empty table gives an
    empty result.
    """
    measures = stored(measured(docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                                           F.col(text_col).alias("text")), "text", "m")
                      .select("id", "stratum", "m.*"), "measures")
    return verdicts(measures, certified_cutoffs(measures, labels))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns.

    The documents are stored once with their counts, so texts are measured
    once and never shuffled.
    """
    into, kept = unused(docs, "measures", "passed")
    all_docs = stored(measured(docs, text_col, into), "measured")
    measures = all_docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), f"{into}.*")
    limits = certified_cutoffs(measures, labels)
    held = all_docs.select(F.struct(*docs.columns).alias("doc"), F.col(stratum_col).alias("stratum"), f"{into}.*")
    return verdicts(held, limits).where("kept").select("doc.*")
