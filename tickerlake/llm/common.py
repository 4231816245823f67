"""What the corpus operators share: reading, storing, text columns, row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import scratch_path

# ASCII white space, as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage: a lost executor then costs a reread, not a rerun.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space (NULL: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body``.

    Inside array lambdas an ordinary column expression would be evaluated
    again for every element.
    """
    return F.transform(F.array(value), body)[0]


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def drop_decided(docs: DataFrame, decided: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``decided`` keeps, with all their columns.

    ``decided`` holds one row per document row: ``id``, ``text_hash`` (see
    :func:`text_hash`) and ``kept``.  Rows that share both id and text are
    interchangeable; when only some of several such rows are to stay, one
    does.  Only documents with something to drop are listed for the join.
    """
    key, digest, once = unused(docs, "marked_id", "marked_hash", "marked_once")
    marks = stored(
        decided.groupBy("id", "text_hash")
        .agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept"))
        .where("n_kept < n")
        .select(F.col("id").alias(key), F.col("text_hash").alias(digest),
                (F.col("n_kept") > 0).alias(once)),
        "marks")
    marked = docs.join(marks, docs[id_col].eqNullSafe(marks[key])
                       & (text_hash(docs[text_col]) == marks[digest]), "left")
    kept = marked.where(F.col(once).isNull())
    if not marks.where(once).isEmpty():
        kept = kept.unionAll(marked.where(once).dropDuplicates([key, digest]))
    return kept.select(*docs.columns)


def text_hash(text: Column) -> Column:
    """Tells rows of one id with different texts apart."""
    return F.xxhash64(text)


def join_null_safe(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join on equal columns, where NULL equals NULL."""
    right = right.withColumnsRenamed({n: f"right_{n}" for n in names})
    on = F.lit(True)
    for n in names:
        on = on & F.col(n).eqNullSafe(F.col(f"right_{n}"))
    return left.join(right, on, how).drop(*[f"right_{n}" for n in names])
