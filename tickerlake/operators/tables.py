"""Keyed stored tables on Parquet: upsert, keep-existing, earliest copy, append, SQL.

Parquet has no keyed MERGE, so a stored table is a sequence of snapshots.  A
snapshot ``<root>/<table>/snap-<seq>/`` is a short list that names, for each
part of the table, the folder with its rows; the newest one with a ``_SUCCESS``
marker is the table.  Files are never changed or written over, so a failed
write leaves the table as it was, and a frame read before a write goes on
showing the state before it.  One writer per table is assumed.

Tables of daily rows are cut into parts by market and year (``PARTS`` in
``tickerlake.schemas``).  A write reads the parts its keys fall into and writes
anew only those in which a row really changes: loading one day leaves the files
of all other years alone, and loading the same rows again writes nothing.

Write modes:

* ``insert_or_replace``: incoming rows replace whole stored rows with the same
  key (NULLs included); nothing is deleted.
* ``keep_existing``: like the above, but an incoming NULL keeps the stored
  value column by column.
* ``insert_earlier``: an incoming row is stored if its key is new, or if it is
  an earlier copy than the stored row by the table's ``COPY_ORDER`` columns.
* ``append``: plain insert, refused as a whole if any incoming key exists,
  repeats, or has a NULL part.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.schemas import COPY_ORDER, PARTS, STORED, stored_keys, stored_schema

WRITE_MODES = ("insert_or_replace", "keep_existing", "insert_earlier", "append")


class KeyConflictError(ValueError):
    """An append (or an unordered upsert) would repeat or null a key."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def dedupe_latest(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep the last row per key by ``order_by`` (greatest wins)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _takes_effect(columns: list[str], keys: list[str], order: list[str], mode: str) -> Column:
    """Whether incoming row ``n`` changes the table, given the stored row ``o`` of its key, if any."""
    differs = [~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in columns if c not in keys]
    if mode == "keep_existing":
        differs = [F.col(f"n.{c}").isNotNull() & d for c, d in zip([c for c in columns if c not in keys], differs)]
    if mode == "insert_earlier":
        place = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in order])
        differs = [place("n") < place("o")]
    return F.col("o.stored").isNull() | reduce(or_, differs, F.lit(False))


def upsert_frames(stored: DataFrame, incoming: DataFrame, keys: list[str], mode: str = "insert_or_replace",
                  order: list[str] | None = None) -> DataFrame:
    """The merged table as a DataFrame (no I/O)."""
    cols = stored.columns
    o, n = stored.withColumn("stored", F.lit(True)).alias("o"), incoming.select(*cols, F.lit(True).alias("new")).alias("n")
    both = o.join(n, reduce(and_, [F.col(f"o.{k}") == F.col(f"n.{k}") for k in keys]), "full")
    if mode == "keep_existing":
        # Keys come from whichever side has the row; other columns take the
        # incoming value unless it is NULL.
        return both.select(*[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in cols])
    taken = F.col("n.new").isNotNull()
    if mode == "insert_earlier":
        taken = taken & _takes_effect(cols, keys, order or [], mode)
    return both.select(*[F.when(taken, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in cols])


def key_problems(incoming: DataFrame, keys: list[str]) -> list[str]:
    """Reasons why rows cannot be stored under their keys (empty when they can)."""
    problems = []
    if not incoming.where(reduce(or_, [F.col(k).isNull() for k in keys])).isEmpty():
        problems.append("an incoming key has a NULL part")
    if not incoming.groupBy(*keys).count().where(F.col("count") > 1).isEmpty():
        problems.append("a key repeats within the incoming rows")
    return problems


@dataclass
class Staged:
    """Rows written below a table's folder that no snapshot names yet."""

    table: str
    parts: dict[str, str]
    rows: DataFrame


class TableStore:
    """Stored tables below ``root`` (a shared folder), one folder per table."""

    def __init__(self, spark: SparkSession, root: str,
                 schemas: dict[str, tuple[str, list[str]]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(STORED if schemas is None else schemas)

    # --- layout -----------------------------------------------------------
    def schema(self, name: str) -> StructType:
        """The columns that a table shows."""
        if name in STORED and name in self.tables and self.tables[name] == STORED[name]:
            return stored_schema(name)
        return StructType.fromDDL(self.tables[name][0])

    def keys(self, name: str) -> list[str]:
        return list(self.tables[name][1]) if name in self.tables else stored_keys(name)

    def _full_schema(self, name: str) -> StructType:
        """Those and the columns that tell which copy of a row came first."""
        return StructType(self.schema(name).fields + StructType.fromDDL(COPY_ORDER.get(name, "")).fields)

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_snapshots(self, name: str) -> list[str]:
        fs, p = _hadoop_fs(self.spark, self._table_dir(name))
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(p):
            child = st.getPath()
            if st.isDirectory() and child.getName().startswith("snap-") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append(child.getName())
        return sorted(out)

    def parts(self, name: str) -> dict[str, str]:
        """The folder of each part of the current table, below the table's own."""
        snaps = self.committed_snapshots(name)
        if not snaps:
            return {}
        return {r["part"]: r["folder"] for r in self.spark.read.schema("part string, folder string").parquet(
            f"{self._table_dir(name)}/{snaps[-1]}").collect()}

    def _rows(self, name: str, folders: list[str]) -> DataFrame:
        schema = self._full_schema(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._table_dir(name)}/{f}" for f in folders])

    def read(self, name: str, with_order: bool = False) -> DataFrame:
        """The current table, or an empty one of the fixed schema."""
        rows = self._rows(name, list(self.parts(name).values()))
        return rows if with_order else rows.select(*self.schema(name).fieldNames())

    # --- writes -----------------------------------------------------------
    def _fresh_folder(self, name: str, folder: str) -> str:
        """``folder``, or a numbered one beside what a failed attempt left there."""
        fs, _ = _hadoop_fs(self.spark, self.root)
        path, attempt = folder, 0
        while fs.exists(_hadoop_fs(self.spark, f"{self._table_dir(name)}/{path}")[1]):
            attempt += 1
            path = f"{folder}-a{attempt}"
        return path

    def _write_parts(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder and return where each part lies."""
        folder = f"data-{uuid.uuid4().hex}"
        path = f"{self._table_dir(name)}/{folder}"
        # Rebalancing gives small parts one file and splits large ones.  Rows are
        # sorted by key inside each file, so statistics let reads skip row groups.
        (rows.withColumn("part", F.expr(PARTS.get(name, "'all'"))).hint("rebalance", F.col("part"))
         .sortWithinPartitions("part", *self.keys(name)).write.partitionBy("part").parquet(path))
        fs, p = _hadoop_fs(self.spark, path)
        found = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
        return {f.removeprefix("part="): f"{folder}/{f}" for f in sorted(found)}

    def stage(self, name: str, incoming: DataFrame, order_by: list[str] | None = None) -> Staged:
        """Write incoming rows once, where :meth:`write` can take them over.

        ``order_by`` resolves duplicate incoming keys (the greatest wins).
        """
        cols = self._full_schema(name).fieldNames()
        rows = incoming.select(*cols, *[c for c in (order_by or []) if c not in cols])
        if order_by:
            rows = dedupe_latest(rows, self.keys(name), order_by).select(*cols)
        parts = self._write_parts(name, rows)
        return Staged(name, parts, self._rows(name, list(parts.values())).select(*self.schema(name).fieldNames()))

    def _changed_parts(self, name: str, stored: DataFrame, incoming: DataFrame, mode: str) -> list[str]:
        keys, order = self.keys(name), StructType.fromDDL(COPY_ORDER.get(name, "")).fieldNames()
        o, n = stored.withColumn("stored", F.lit(True)).alias("o"), incoming.alias("n")
        changing = (n.join(o, reduce(and_, [F.col(f"o.{k}") == F.col(f"n.{k}") for k in keys]), "left")
                    .where(_takes_effect(self.schema(name).fieldNames(), keys, order, mode)).select("n.*"))
        return [r[0] for r in changing.select(F.expr(PARTS.get(name, "'all'"))).distinct().collect()]

    def write(self, name: str, incoming: DataFrame | Staged, mode: str = "insert_or_replace",
              order_by: list[str] | None = None, write_id: str | None = None) -> DataFrame:
        """Apply ``incoming`` to table ``name`` and return the new table.

        ``order_by`` resolves duplicate incoming keys (the greatest wins);
        without it duplicates are an error.  ``write_id`` (letters, digits,
        dots; for example a stream's name and batch number) is kept with the
        snapshot, which makes a retried write of the same id harmless.  Incoming
        rows are written once; parts that the table lacks take them over as they
        are.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
        snaps = self.committed_snapshots(name)
        if write_id is not None and any(s.split("-")[2:3] == [f"w{write_id}"] for s in snaps):
            return self.read(name)
        new = incoming if isinstance(incoming, Staged) else self.stage(name, incoming, None if mode == "append" else order_by)
        if not new.parts:
            return self.read(name)
        keys, parts = self.keys(name), self.parts(name)
        problems = key_problems(new.rows, keys) if mode == "append" or not order_by else []
        shared = [p for p in new.parts if p in parts]
        rows_of = lambda chosen, names: self._rows(name, [chosen[p] for p in names])
        if mode == "append" and shared and not problems and not rows_of(new.parts, shared).join(
                rows_of(parts, shared), keys, "left_semi").isEmpty():
            problems.append("an incoming key already exists in the table")
        if problems:
            raise KeyConflictError(f"refused write to {name}: " + "; ".join(problems))
        changed = self._changed_parts(name, rows_of(parts, shared), rows_of(new.parts, shared), mode) if shared else []
        merged = {}
        if changed:
            order = StructType.fromDDL(COPY_ORDER.get(name, "")).fieldNames()
            merged = self._write_parts(name, upsert_frames(rows_of(parts, changed), rows_of(new.parts, changed), keys, mode, order))
        added = {p: f for p, f in new.parts.items() if p not in parts}
        if added or merged:
            seq = int(snaps[-1].split("-")[1]) + 1 if snaps else 1
            snapshot = self._fresh_folder(name, f"snap-{seq:012d}" + (f"-w{write_id}" if write_id else ""))
            self.spark.createDataFrame(sorted((parts | added | merged).items()), "part string, folder string").coalesce(
                1).write.parquet(f"{self._table_dir(name)}/{snapshot}")
        return self.read(name)

    # --- SQL --------------------------------------------------------------
    def register_views(self) -> list[str]:
        """Expose every table as a temporary view under its own name."""
        names = []
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)
            names.append(name)
        return names

    def sql(self, query: str) -> DataFrame:
        self.register_views()
        return self.spark.sql(query)
