"""Judging URLs by rules, and by boosted trees where no rule applies.

URLs that a rule covers are the labelled examples.  Gradient-boosted trees
learn from the way they are written: length, depth, digits, entropy,
parameters, and how URLs of the same host suffix were judged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import let, lower_ascii, stored

# The trees learn from about this many labelled URLs at most.
TRAINING_URLS = 200_000
TREES, DEPTH = 20, 4


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and the beginning of a path: ``example.org/en/``."""

    target: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.target.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for NULL and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    def bits(chars: Column) -> Column:
        share = lambda c: (F.char_length(text) - F.char_length(F.replace(text, c, F.lit("")))) / F.char_length(text)
        return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))

    return F.when(F.char_length(text) > 0, let(F.split(text, ""), lambda c: bits(F.filter(c, lambda x: x != ""))))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the spelling of a URL tells; 0 where it has nothing to measure."""
    text = F.coalesce(url, F.lit(""))
    count = lambda c, pattern: F.regexp_count(c, F.lit(pattern)).cast("double")
    size = F.greatest(F.char_length(text), F.lit(1))
    found = {
        "url_chars": F.char_length(text).cast("double"),
        "host_chars": F.char_length(host).cast("double"),
        "host_parts": count(host, r"[^.]+"),
        "path_depth": count(path, r"/[^/]+"),
        "first_part_chars": F.char_length(F.regexp_extract(path, r"^/([^/]*)", 1)).cast("double"),
        "digit_share": count(text, "[0-9]") / size,
        "hyphen_share": count(text, "[-_]") / size,
        "parameters": count(F.regexp_extract(text, r"\?([^#]*)", 1), "[^&]+"),
        "has_fragment": F.contains(text, F.lit("#")).cast("double"),
        "entropy": _entropy(text),
    }
    return {name: F.coalesce(c, F.lit(0.0)) for name, c in found.items()}


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """One row per page: ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    The longest rule that fits decides and is named in ``rule``; otherwise the
    trees do, and ``score`` is their probability that the URL is allowed.
    ``rules`` is a short list that becomes part of the query.  Where the
    labelled URLs are all judged alike, so are the others; without any
    labelled URL everything is allowed.  An empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rule, allowed = F.lit(None).cast("string"), F.lit(None).cast("double")
    for r in sorted(rules, key=lambda r: (len(r.target), r.target)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, F.lit(r.target)).otherwise(rule)
        allowed = F.when(fits, F.lit(float(r.allow))).otherwise(allowed)
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    urls = stored(parts.select("id", "url", "host", "path", rule.alias("rule"), allowed.alias("allowed"),
                               F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"),
                               *[c.alias(n) for n, c in features.items()]), "urls")
    labelled = urls.where("allowed IS NOT NULL")
    n, n_allowed = labelled.agg(F.count("*"), F.sum("allowed")).first()
    if not n or n_allowed in (0, n):
        score = F.lit(1.0 if n_allowed == n or not n else 0.0)
        return urls.select("id", "host", "path", "rule", _verdict(score), score.alias("score"))

    # A suffix's judged URLs, drawn towards the overall share where few.
    share = n_allowed / n
    suffixes = stored(labelled.groupBy("suffix").agg(
        ((F.sum("allowed") + 10 * share) / (F.count("*") + 10)).alias("suffix_allowed"),
        F.log1p(F.count("*")).alias("suffix_size")), "suffixes")
    columns = [*features, "suffix_allowed", "suffix_size"]
    known = (urls.join(suffixes, "suffix", "left")
             .fillna({"suffix_allowed": share, "suffix_size": 0.0}))
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(known)
    kept = F.pmod(F.xxhash64("id", "url"), F.lit(1_000_000)) < int(min(1.0, training_urls / n) * 1_000_000)
    examples = stored(vectors.where("allowed IS NOT NULL").where(kept).select("features", "allowed"), "labelled-urls")
    model = GBTClassifier(featuresCol="features", labelCol="allowed", maxIter=TREES, maxDepth=DEPTH,
                          stepSize=0.2, seed=7).fit(examples)
    from pyspark.ml.functions import vector_to_array

    score = vector_to_array("probability")[1]
    return (model.transform(vectors).withColumn("score", score)
            .select("id", "host", "path", "rule", _verdict(F.col("score")), "score"))


def _verdict(score: Column) -> Column:
    return F.when(F.coalesce("allowed", score) >= 0.5, "allow").otherwise("block").alias("verdict")
