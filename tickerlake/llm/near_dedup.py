"""Near duplicates by SimHash fingerprints and BK-trees.

A BK-tree keeps each child under the edge numbered with its Hamming distance
to the parent.  By the triangle inequality a search with radius r follows only
edges within r of the distance between query and parent.

One tree of all fingerprints would neither fit a machine nor prune much, so
the trees are sharded: the 64 bits are cut into blocks, and fingerprints that
differ in at most r bits must agree on all but r of the blocks.  Every choice
of agreeing blocks gives a shard key, and each task receives the trees of its
own keys together with their queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import drop_decided, stored, text_hash
from tickerlake.llm.components import connected_components, merge

SHINGLE_WORDS = 3
MAX_BITS = 3
# Blocks beyond the radius: fingerprints must agree on this many blocks.
AGREEING_BLOCKS = 2
# A shard key with more fingerprints than this is split over several tasks.
TREE_SIZE = 20_000
# Pairs of a query and a node that a task looks at together.
FRONTIER = 2_000_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole UTF-8 text; 0 for a text without words.

    On bytes, ``lower`` changes A-Z only and ``split`` cuts at ASCII white space.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) > shingle_words else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``text_hash`` and ``fingerprint`` (its bits as a long) of each row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(found)], ["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"),
                       F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {id_type}, text_hash long, fingerprint long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Forest:
    """BK-trees, one for each shard, laid out in arrays.

    Nodes are in order of (parent, edge), so a node's children are a slice.
    """

    def __init__(self, shard: np.ndarray, value: np.ndarray) -> None:
        n = len(value)
        self.value = value
        self.parent = np.full(n, -1)
        self.edge = np.zeros(n, np.int64)
        _, first, tree = np.unique(shard, return_index=True, return_inverse=True)
        self.root = first[tree]
        below = self.root.copy()
        waiting = np.flatnonzero(below != np.arange(n))
        while len(waiting):
            # All nodes that arrive at a parent over the same edge go below
            # the first of them.
            at = below[waiting]
            edge = _distance(value[waiting], value[at])
            _, first, group = np.unique(at * 65 + edge, return_index=True, return_inverse=True)
            child = waiting[first]
            self.parent[child], self.edge[child] = at[first], edge[first]
            below[waiting] = child[group]
            waiting = waiting[waiting != below[waiting]]
        self.order = np.argsort(self.parent * 65 + self.edge, kind="stable")
        self.keys = (self.parent * 65 + self.edge)[self.order]

    def near(self, query: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query node, node) of one shard within the radius."""
        asked, node = query, self.root[query]
        while len(asked):
            d = _distance(self.value[asked], self.value[node])
            hit = (d <= radius) & (asked != node)
            yield asked[hit], node[hit]
            start = np.searchsorted(self.keys, node * 65 + np.maximum(d - radius, 0), "left")
            stop = np.searchsorted(self.keys, node * 65 + np.minimum(d + radius, 64), "right")
            size = stop - start
            asked = np.repeat(asked, size)
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            node = self.order[np.repeat(start, size) + step]


def _links(shard: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within the radius, one per fingerprint."""
    _, first, tree, size = np.unique(shard, return_index=True, return_inverse=True, return_counts=True)
    shared = size[tree] > 1
    shard, value, work = shard[shared], value[shared], size[tree][shared]
    order = np.argsort(shard, kind="stable")
    shard, value, work = shard[order], value[order], work[order]
    forest = Forest(shard, value)
    distinct, node = np.unique(value, return_inverse=True)
    labels = np.arange(len(distinct))
    batch = np.cumsum(work) // FRONTIER
    for query in np.split(np.arange(len(value)), np.flatnonzero(np.diff(batch)) + 1):
        for a, b in forest.near(query, radius):
            merge(labels, node[a], node[b])
    linked = labels != np.arange(len(distinct))
    return distinct[linked], distinct[labels[linked]]


def linked_fingerprints(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``values`` has distinct ``fingerprint`` longs.  Fingerprints that are
    connected through others need not be linked directly.
    """
    n_blocks = max_bits + AGREEING_BLOCKS
    edges = [round(64 * i / n_blocks) for i in range(n_blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in chosen)
             for chosen in combinations(range(n_blocks), AGREEING_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = values.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
        for i, m in enumerate(signed)])).alias("shard"))
    # A key that very many fingerprints share is cut into parts, and every
    # pair of parts is searched together, so no tree outgrows a task.
    large = stored(keyed.groupBy("shard").count().where(F.col("count") > TREE_SIZE)
                   .select("shard", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("parts")), "large-shards")
    if not large.isEmpty():
        part = F.pmod(F.xxhash64("fingerprint", F.lit(7)), "parts").cast("int")
        other = F.sequence(F.lit(0), F.col("parts") - 1)
        spread = F.transform(other, lambda j: F.xxhash64("shard", F.least(part, j), F.greatest(part, j)))
        keyed = keyed.join(large, "shard", "left").select(
            "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array("shard")).otherwise(spread)).alias("shard"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if rows:
            rows = pd.concat(rows)
            a, b = _links(rows["shard"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(tasks, "shard").mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near duplicates that each document row belongs to.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits, and groups are what links connect.  Returns ``id``,
    ``text_hash``, ``fingerprint`` (16 hexadecimal digits), ``component_id``,
    the smallest id of the group (NULL ids do not count), and ``component``,
    which names the group even where it has no id.
    NULL and empty texts have fingerprint 0 and form a group like any other.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    values = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    parts = connected_components(linked_fingerprints(values, max_bits))
    labelled = (values.join(parts, values["fingerprint"] == parts["node"], "left")
                .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    groups = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    found = stored(labelled.join(groups, "component").select("fingerprint", "component_id", "component"), "groups")
    return marked.join(found, "fingerprint").select(
        "id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of every group: that of the smallest id.

    A group whose ids are all NULL keeps one of its rows.
    """
    groups = stored(near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
                    .withColumn("row", F.monotonically_increasing_id()), "near-duplicates")
    stays = stored(groups.where(F.col("id").eqNullSafe(F.col("component_id")))
                   .groupBy("component").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("kept")), "stays")
    decided = groups.join(stays, "row", "left").select("id", "text_hash", F.coalesce("kept", F.lit(False)).alias("kept"))
    return drop_decided(docs, decided, id_col, text_col)
