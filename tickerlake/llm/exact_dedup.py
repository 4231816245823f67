"""Exact duplicates, found by naming blocks.

Every text is cut into blocks of a fixed size.  The distinct blocks are sorted
and numbered, so a block's number (its *name*) stands for its content.  Then
neighbouring names are paired, the distinct pairs are numbered in the same
way, and so on until one name is left for each document.  Two texts of equal
length in blocks are equal exactly when their last names are: no step relies
on a hash being free of collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.common import drop_decided, lower_ascii, stored, text_hash

# Characters in a block.
BLOCK_CHARS = 4096
# A value that makes up more than one in so many rows is numbered on its own,
# in a table that therefore has at most this many rows.
FREQUENT_SHARE = 1000


def _named(rows: DataFrame, value: str) -> DataFrame:
    """Add ``name``: equal values get equal integers, others different ones.

    Values are dealt into buckets by hash and numbered in sorted order within
    each bucket, which depends on nothing but the values themselves.  Values
    that occur very often would overload their bucket; there are at most
    FREQUENT_SHARE of them, so they are numbered apart and looked up by
    content in a broadcast table.
    """
    spark = rows.sparkSession
    buckets = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("h", F.xxhash64(value))
    counts = stored(rows.groupBy("h").count(), "block-counts")
    n = counts.agg(F.sum("count")).first()[0] or 0
    often = stored(counts.where(F.col("count") > max(100, n // FREQUENT_SHARE)).select("h"), "frequent")
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(value)).cast("long")
    rare = rows
    frequent = None
    if not often.isEmpty():
        rare = rows.join(F.broadcast(often), "h", "left_anti")
        frequent = rows.join(F.broadcast(often), "h", "left_semi")
        names = stored(frequent.select(value).distinct()
                       .select(F.col(value).alias("v"),
                               (-F.row_number().over(Window.orderBy(value))).cast("long").alias("name")),
                       "frequent-names")
        frequent = frequent.join(F.broadcast(names), F.col(value) == F.col("v")).drop("v")
    rare = (rare.withColumn("bucket", F.pmod("h", F.lit(buckets)))
            .withColumn("name", F.col("bucket") * F.lit(1 << 40) + rank).drop("bucket"))
    return (rare if frequent is None else rare.unionByName(frequent)).drop("h")


def _blocks(text: Column, size: int) -> Column:
    return (F.when(F.char_length(text) <= size, F.array(text))
            .otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))))


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document row, with an identity shared by equal texts only.

    Columns: ``id``, ``text_hash`` (of the text as it came), ``text_sha256``
    (of the text with A-Z lower-cased), and the identity ``n_blocks``,
    ``name``.  A NULL text counts as empty.
    """
    normal = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"),
                        F.monotonically_increasing_id().alias("row"), normal.alias("t"))
    blocks = (texts.select("id", "text_hash", "row", F.sha2("t", 256).alias("text_sha256"),
                           _blocks(F.col("t"), block_chars).alias("blocks"))
              .withColumn("n_blocks", F.size("blocks"))
              .select("*", F.posexplode("blocks").alias("pos", "block")).drop("blocks")
              .withColumn("text_sha256", F.when(F.col("pos") == 0, F.col("text_sha256"))))
    level = stored(_named(blocks, "block").drop("block"), "names")
    documents = level.where("pos = 0").select("row", "id", "text_hash", "text_sha256", "n_blocks", "name")
    left = level.where("n_blocks > 1").select("row", "pos", "n_blocks", "name")
    most = left.agg(F.max("n_blocks")).first()[0] or 1
    if most == 1:
        return documents.drop("row")
    while most > 1:
        most = (most + 1) // 2
        pairs = (left.groupBy("row", F.shiftright("pos", 1).alias("pos"))
                 .agg(F.struct(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                               F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("right")).alias("pair"),
                      F.first("n_blocks").alias("n_blocks")))
        # A document without a right neighbour at its end is paired with 0,
        # which names nothing.
        pairs = pairs.withColumn("pair", F.struct(
            F.col("pair.left").alias("left"), F.coalesce("pair.right", F.lit(0)).alias("right")))
        left = stored(_named(pairs, "pair").drop("pair"), "names")
    whole = left.select("row", F.col("name").alias("whole"))
    return (documents.join(whole, "row", "left")
            .withColumn("name", F.coalesce("whole", "name")).drop("row", "whole"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of every group of equal texts.

    Texts are equal when they are identical after lower-casing A-Z; NULL is an
    empty text.  The row with the largest id stays (a NULL id is smallest); of
    repeated rows of that id, one.  Returns one row per document row: ``id``,
    ``text_hash``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    An empty table gives an empty result.
    """
    names = stored(document_names(docs, id_col, text_col)
                   .withColumn("row", F.monotonically_increasing_id()), "document-names")
    groups = stored(
        names.groupBy("n_blocks", "name")
        .agg(F.count("*").alias("group_size"),
             F.max(F.struct("id", "row")).alias("keep"))
        .where("group_size > 1"), "duplicate-groups")
    shared = names.join(groups, ["n_blocks", "name"], "left")
    return shared.select(
        "id", "text_hash",
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep").isNull() | (F.col("keep.row") == F.col("row"))).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of every group of equal texts."""
    return drop_decided(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)
