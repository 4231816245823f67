"""Finding and removing personal data, and words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Each
distinct value is a protected entity.  A word anywhere in its texts may disclose
it as well as the value itself does: how much it tells is the pointwise mutual
information of word and entity over the whole corpus, as a share of all there is
to know about the entity.  Words above one threshold are replaced by a general
label, and above a higher one they are removed.

Near copies of one text would make every rare word in it look telling.  So an
entity and a word must also meet in texts that differ, which their smallest word
hashes show: near copies nearly always share it, unrelated texts hardly ever.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.common import join_null_safe, stored, text_hash

# In the order in which spans that begin together are listed.  Matches never
# begin inside a run that has already failed, which keeps the search linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
WORD = r"\p{L}{3,}"

# Different texts in which a word must go with an entity before it counts, and
# the share of all their texts that these must be.
MIN_CONTEXTS, CONTEXT_SHARE = 3, 0.5
# Shares of an entity's information from which a word is generalised, removed.
GENERALISE, REMOVE = 0.7, 0.9

KEY = ["id", "text_hash"]


def _located(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Every match with its place, by code points,.

    Rows that repeat a key count once.  Between n matches lie n + 1 gaps, so a
    running sum of lengths gives the places.
    """
    text = F.col("text")
    found = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("matches"), F.lit(p).alias("p"))
        for kind, p in patterns.items()])
    gaps = F.coalesce(*[F.when(F.col("f.kind") == kind, F.split(text, p, -1)) for kind, p in patterns.items()])
    pieces = (texts.withColumn("f", F.explode(found)).where(F.size("f.matches") > 0)
              .select(*KEY, "f.kind", "f.matches", gaps.alias("gaps"))
              .select(*KEY, "kind", F.posexplode(F.arrays_zip("matches", "gaps")))
              .where("col.matches IS NOT NULL")
              .select(*KEY, "kind", "pos", F.col("col.matches").alias("value"), F.char_length("col.gaps").alias("gap"))
              .dropDuplicates([*KEY, "kind", "pos"]))
    so_far = Window.partitionBy(*KEY, "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.char_length("value")).over(so_far)
    return (pieces.withColumn("end", end)
            .select(*KEY, "kind", "value", (F.col("end") - F.char_length("value")).alias("start"), "end"))


def _luhn(digits: Column) -> Column:
    back = F.reverse(digits)
    digit = lambda i: F.substring(back, i, F.lit(1)).cast("int") * (2 - i % 2)
    total = F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0),
                        lambda s, i: s + F.when(digit(i) > 9, digit(i) - 9).otherwise(digit(i)))
    return total % 10 == 0


def _valid() -> Column:
    """Drops matches whose digits cannot be what they look like."""
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    byte = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return (F.when(F.col("kind") == "ip", value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
            .when(F.col("kind") == "card",
                  F.when(F.char_length(digits).between(12, 19), _luhn(digits)).otherwise(False))
            .when(F.col("kind") == "phone", F.char_length(digits).between(9, 15))
            .otherwise(True))


def _disclosing_terms(texts: DataFrame, spans: DataFrame) -> DataFrame | None:
    """``value``, ``term`` and ``told``: the share of the entity's information."""
    often = (spans.select(*KEY, "value").distinct().groupBy("value").count()
             .where(F.col("count") >= MIN_CONTEXTS).select("value"))
    named = stored(spans.select(*KEY, "value").distinct().join(often, "value"), "recurring-entities")
    if named.isEmpty():
        return None
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    contexts = F.count_distinct("context")
    differ = (F.col("contexts") >= MIN_CONTEXTS) & (F.col("contexts") >= CONTEXT_SHARE * F.col("n_both"))
    met = stored(join_null_safe(texts, named, KEY).select("value", words.alias("terms")).select(
        "value", "terms", F.array_min(F.transform("terms", lambda w: F.xxhash64(w))).alias("context")), "entity-texts")
    # No word can go with an entity in more contexts than it has.  Many near copies
    # beside them say nothing about its words in other texts.
    entities = stored(met.groupBy("value").agg(F.count("*").alias("n_entity"), contexts.alias("contexts"))
                      .where(F.col("contexts") >= MIN_CONTEXTS).select("value", "n_entity"), "entities")
    pairs = stored(met.join(entities, "value").select("value", "n_entity", "context", F.explode("terms").alias("term"))
                   .groupBy("value", "n_entity", "term").agg(F.count("*").alias("n_both"), contexts.alias("contexts"))
                   .where(differ), "entity-terms")
    if pairs.isEmpty():
        return None
    n = texts.count()
    # Written before the join, which would otherwise meet every occurrence.
    counts = stored(texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")), "terms")
    mutual = F.log(F.lit(float(n)) * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    return stored(pairs.where(F.col("n_entity") < n).join(counts, "term")
                  .select("value", "term", (mutual / F.log(F.lit(float(n)) / F.col("n_entity"))).alias("told"))
                  .where(F.col("told") >= GENERALISE), "disclosing-terms")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data and of words that disclose it.

    Columns: ``id``, ``text_hash``, ``kind`` (one of ``KINDS``), ``start``,
    ``end`` (code points, end exclusive), ``value`` and ``label``, which takes
    the span's place in a cleaned text.  Rows that repeat an id and text share
    their spans.  NULL and empty texts have none; long ones are searched whole.
    """
    texts = (docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    base = stored(_located(texts, PATTERNS).where(_valid()), "spans")
    told = _disclosing_terms(texts, base)
    listed = base.select(*KEY, "kind", "start", "end", "value", F.concat(F.lit("["), "kind", F.lit("]")).alias("label"))
    if told is None or told.isEmpty():
        return listed
    named = stored(base.select(*KEY, "value").join(told, "value").groupBy(*KEY, "term").agg(F.max("told").alias("told")),
                   "named-terms")
    affected = join_null_safe(texts, named.select(*KEY).distinct(), KEY, "left_semi")
    terms = (join_null_safe(_located(affected, {"term": WORD}).withColumn("term", F.lower("value")),
                            named, [*KEY, "term"], "inner"))
    return listed.unionByName(terms.select(
        *KEY, "kind", "start", "end", "value", F.when(F.col("told") >= REMOVE, "").otherwise("[word]").alias("label")))


def _gathered(spans: DataFrame) -> DataFrame:
    """The spans of each key in order, as one array."""
    order = F.coalesce(*[F.when(F.col("kind") == k, F.lit(i)) for i, k in enumerate(KINDS)])
    return spans.groupBy(*KEY).agg(F.array_sort(F.collect_list(
        F.struct("start", order.alias("order"), "end", "kind", "label"))).alias("spans"))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: counts by kind and the places of all spans.

    ``base_spans`` and ``spans`` list ``kind:start:end``, joined by commas,
    without and with disclosing words.
    """
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    found = _gathered(find_personal_data(docs, id_col, text_col)).select(
        *KEY, *[count(k).alias(f"n_{k}") for k in KINDS],
        listed(F.filter("spans", lambda s: s["kind"] != "term")).alias("base_spans"), listed(F.col("spans")).alias("spans"))
    rows = docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"))
    return join_null_safe(rows, stored(found, "personal-data"), KEY, "left").fillna(
        {**{f"n_{k}": 0 for k in KINDS}, "base_spans": "", "spans": ""})


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``text`` of every row, each span replaced by its label.

    Where spans overlap, the first one's label stands for all of them.
    """
    found = stored(_gathered(find_personal_data(docs, id_col, text_col)), "spans-by-text")
    rows = docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"),
                       F.col(text_col).alias("text"))
    state = lambda out, at: F.struct(out.alias("out"), at.cast("long").alias("at"))
    between = lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int"))
    done = F.aggregate(
        "spans", state(F.lit(""), F.lit(0)),
        lambda s, x: F.when(x["start"] >= s["at"],
                            state(F.concat(s["out"], between(s["at"], x["start"]), x["label"]), x["end"]))
        .otherwise(state(s["out"], F.greatest(s["at"], x["end"]))),
        lambda s: F.concat(s["out"], between(s["at"], F.char_length("text"))))
    return join_null_safe(rows, found, KEY, "left").select(
        "id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(done).alias("text"))
