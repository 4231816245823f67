"""Mixing a corpus to target weights along a tree of domain, language, source.

A token budget runs down the tree: every node shares its budget among its
children by weight.  A child that has too little text takes what it can, and
its siblings share the shortage by weight; what they cannot take either goes
to the siblings of their parent.  Each leaf then fills its budget with whole
passes over its documents (epochs), each in an order of its own, and a prefix
of one more pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.common import NOT_SPACE, join_null_safe, stored, text_hash, unused


@dataclass
class Mixture:
    """What the mixed corpus should look like.

    ``levels`` names the tree's levels, from the root down.  ``weights`` holds
    target weights by level and value; a value that is not listed has weight 0.
    A level without weights keeps the proportions of the text at hand.
    ``budget`` is in tokens (None: as many as the corpus has); no document is
    used more than ``max_epochs`` times.
    """

    levels: dict[str, Column]
    weights: dict[str, dict[str | None, float]] = field(default_factory=dict)
    budget: int | None = None
    max_epochs: int = 4
    seed: int = 20


def n_tokens(text: Column) -> Column:
    """Words of a text, which stand for its tokens here (NULL: none)."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast("long")


def text_form(tokens: Column) -> Column:
    """The kind of document by its length: short, article or long."""
    return F.when(tokens < 200, "short").when(tokens < 2000, "article").otherwise("long")


def _weight(mix: Mixture, level: str) -> Column:
    targets = mix.weights.get(level)
    if targets is None:
        return F.col("capacity")
    weight = F.lit(0.0)
    for value, w in targets.items():
        weight = F.when(F.col(level).eqNullSafe(F.lit(value)), F.lit(float(w))).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, mix: Mixture) -> DataFrame:
    """Add ``budget`` to the leaves (the level columns and ``available``)."""
    levels = list(mix.levels)
    usable = F.lit(True)
    for level in mix.weights:
        usable = usable & (_weight(mix, level) > 0)
    leaves = leaves.withColumn("capacity", F.when(usable, F.col("available") * mix.max_epochs).otherwise(0).cast("double"))
    total = leaves.agg(F.sum("available")).first()[0] or 0
    nodes = leaves.agg(F.least(F.lit(float(mix.budget if mix.budget is not None else total)),
                               F.sum("capacity")).alias("budget"))
    for depth, level in enumerate(levels):
        parent = levels[:depth]
        children = (leaves.groupBy(*levels[:depth + 1]).agg(F.sum("capacity").alias("capacity"))
                    .where("capacity > 0").withColumn("weight", _weight(mix, level)))
        children = join_null_safe(children, nodes.withColumnRenamed("budget", "shared"), parent)
        # In order of capacity by weight, those that run short come first.
        # The water level is what the rest gets per unit of weight.
        siblings = Window.partitionBy(*parent)
        before = siblings.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
        after = siblings.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(0, Window.unboundedFollowing)
        level_here = ((F.col("shared") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
                      / F.sum("weight").over(after))
        nodes = (children.withColumn("here", level_here)
                 .withColumn("water", F.max("here").over(siblings))
                 .withColumn("budget", F.least("capacity", F.col("weight") * F.col("water")))
                 .select(*levels[:depth + 1], "budget"))
    return nodes


def _place(mix: Mixture, epoch: Column, identity: Column, digest: Column) -> Column:
    """A document's place in the order of an epoch."""
    return F.xxhash64(F.lit(mix.seed), epoch, identity, digest)


def plan_mixture(docs: DataFrame, mix: Mixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far each leaf reads: ``epochs`` whole passes, and one to ``last_place``.

    The prefix ends with the document that reaches the budget, which is taken
    whole.  Repeated rows have the same place and are taken together.
    """
    levels = list(mix.levels)
    sizes = stored(docs.select(*[c.alias(n) for n, c in mix.levels.items()],
                               F.col(id_col).alias("identity"), text_hash(F.col(text_col)).alias("digest"),
                               n_tokens(F.col(text_col)).alias("tokens")), "sizes")
    leaves = stored(sizes.groupBy(*levels).agg(F.sum("tokens").alias("available")), "leaves")
    passes = stored(
        join_null_safe(leaves, leaf_budgets(leaves, mix), levels).where("available > 0")
        .select(*levels, F.floor(F.col("budget") / F.col("available") + 1e-9).alias("epochs"),
                "budget", "available")
        .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("available"), F.lit(0.0))), "passes")
    placed = stored(
        join_null_safe(sizes, passes.where("rest >= 1"), levels)
        .select(*levels, "tokens", "rest",
                _place(mix, F.col("epochs") + 1, F.col("identity"), F.col("digest")).alias("place"))
        .withColumn("bin", F.shiftright("place", 52)), "places")
    # Running sums over a leaf's documents would gather them in one task, so
    # the end of the prefix is found among 4,096 bins first, then in its bin.
    by_bin = Window.partitionBy(*levels).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last_bin = (placed.groupBy(*levels, "rest", "bin").agg(F.sum("tokens").alias("in_bin"))
                .withColumn("before", F.coalesce(F.sum("in_bin").over(by_bin), F.lit(0)))
                .where("before < rest").groupBy(*levels).agg(F.max_by(F.struct("bin", "before"), "bin").alias("last"))
                .select(*levels, "last.*"))
    in_bin = (join_null_safe(placed, last_bin, [*levels, "bin"])
              .groupBy(*levels, "rest", "before", "place").agg(F.sum("tokens").alias("tokens")))
    by_place = Window.partitionBy(*levels).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ends = (in_bin.withColumn("read", F.col("before") + F.coalesce(F.sum("tokens").over(by_place), F.lit(0)))
            .where("read < rest").groupBy(*levels).agg(F.max("place").alias("last_place")))
    return stored(join_null_safe(passes, ends, levels, "left")
                  .select(*levels, "epochs", "budget", "available", "last_place"), "mixture")


def mixed(docs: DataFrame, mix: Mixture, id_col: str = "doc_id", text_col: str = "text",
          epoch_col: str = "epoch") -> DataFrame:
    """The mixed corpus: one row for each time that a document is used.

    Keeps all columns of ``docs`` and adds ``epoch_col``, counted from 1.
    Documents without a word need no budget and are used in whole passes only.
    An empty table gives an empty result.
    """
    plan = plan_mixture(docs, mix, id_col, text_col)
    names = unused(docs, *[f"plan_{n}" for n in mix.levels], "plan_epochs", "plan_last", "plan_uses")
    levels, (epochs, last, uses) = names[:-3], names[-3:]
    plan = plan.select(*[F.col(n).alias(a) for n, a in zip(mix.levels, levels)],
                       F.col("epochs").alias(epochs), F.col("last_place").alias(last))
    same = [c.eqNullSafe(F.col(a)) for c, a in zip(mix.levels.values(), levels)]
    place = _place(mix, F.col(epochs) + 1, F.col(id_col), text_hash(F.col(text_col)))
    extra = F.coalesce(place <= F.col(last), F.lit(False)).cast("long")
    on = same[0]
    for s in same[1:]:
        on = on & s
    return (docs.join(plan, on).withColumn(uses, F.col(epochs) + extra).where(F.col(uses) > 0)
            .select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(uses))).alias(epoch_col)))
