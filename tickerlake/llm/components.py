"""Connected components of a large graph, as joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``).

    Every round takes the smallest label among a node's neighbours and then
    the label's own label, until nothing changes; the distance covered grows
    with each round.  Labels are written to the shared scratch folder after
    each round.  Returns ``node``, ``component``; no links, no rows.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("near")))
        hooked = stored(labels.join(near, labels["node"] == near["a"])
                        .select("node", F.col("component").alias("old"),
                                F.least("component", "near").alias("component")), "hooked")
        up = hooked.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = stored(hooked.join(up, "component", "left")
                       .select("node", "old", F.least("component", "further").alias("component")), "labels")
        labels = after.drop("old")
        if after.where("component <> old").isEmpty():
            return labels


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place.

    ``labels`` points every node straight at the smallest node of its group.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further
