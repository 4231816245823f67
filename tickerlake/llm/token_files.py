"""Token ids of a collection in compressed files, in order of document.

Training reads documents in any order, so each is compressed by itself.  Short
texts compress badly alone; a dictionary trained on id arrays of the collection
makes up for that.  A folder of token files holds

* ``dictionary``: the dictionary, its SHA-256 and how many bytes an id takes,
* ``blocks``: runs of documents, each with its documents' ids, the compressed id
  arrays one after the other (``frames``), an index of where each ends
  (``ends``), how many tokens each has, and the SHA-256 of the dictionary,
* ``files``: which stretch of all tokens each part of the sorted order covers.

Everything is Parquet, so any storage that Spark writes to can hold it, and a
reader that wants one document skips the blocks whose range of ids excludes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.token_ids import TokenIds

END_OF_DOCUMENT = 0
# The dictionary, and the texts that it is trained on: about so many, none of
# them longer than this, because long ones compress well by themselves.
DICTIONARY_BYTES = 32 * 1024
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 1000, 10_000
# A block is closed at this size; one document is never split.
BLOCK_BYTES = 1 << 20
LEVEL = 1


class Coder:
    """Compresses id arrays with a shared dictionary, and reads them back."""

    def __init__(self, dictionary: bytes, id_bytes: int) -> None:
        self.dictionary, self.id_bytes = dictionary, id_bytes
        self.sha256 = sha256(dictionary).hexdigest()
        shared = {}
        if dictionary:
            shared["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
            shared["dict_data"].precompute_compress(level=LEVEL)
        self._packer = zstandard.ZstdCompressor(write_checksum=True, **shared) if dictionary else zstandard.ZstdCompressor(LEVEL)
        self._reader = zstandard.ZstdDecompressor(**shared)

    def serialized(self, ids: bytes) -> bytes:
        return np.frombuffer(ids, "<u4").astype(f"<u{self.id_bytes}").tobytes()

    def pack(self, ids: bytes) -> bytes:
        """One document's 32-bit ids as a frame of its own."""
        return self._packer.compress(self.serialized(ids))

    def unpack(self, frame: bytes) -> bytes:
        return np.frombuffer(self._reader.decompress(frame), f"<u{self.id_bytes}").astype("<u4").tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for serialized id arrays; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _trained_coder(texts: DataFrame, vocabulary: bytes) -> Coder:
    tokens = TokenIds(vocabulary)
    coder = Coder(b"", 2 if tokens.tokenizer.get_vocab_size() <= 1 << 16 else 4)
    short = texts.where(F.char_length("text").between(1, SAMPLE_CHARACTERS))
    # An even draw by the texts' hashes; copies of one text count once.
    share = min(1.0, SAMPLE_TEXTS / max(1, short.count()))
    drawn = short.where(F.xxhash64("text").bitwiseAND(F.lit((1 << 40) - 1)) < int(share * (1 << 40)))
    rows = drawn.select("text").distinct().limit(2 * SAMPLE_TEXTS).collect()
    return Coder(train_dictionary([coder.serialized(tokens.encode(r["text"])) for r in rows]), coder.id_bytes)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_OF_DOCUMENT) -> None:
    """Write the ids of all whole texts below the new folder ``path``, by ascending document id.

    Each document's ids are followed by ``end_id``; a NULL or empty text has only
    that one.  Documents without an id come first.  Repeated rows are written as
    often as they occur, side by side.  An empty table gives an empty collection.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        vocabulary = f.read()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    coder = _trained_coder(texts, vocabulary)
    spark.createDataFrame([(bytearray(coder.dictionary), coder.sha256, coder.id_bytes)],
                          "dictionary binary, sha256 string, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((vocabulary, coder.dictionary, coder.id_bytes))
    end = np.array([end_id], "<u4").tobytes()
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, coder = TokenIds.shared(shared.value[0]), Coder(*shared.value[1:])
        file, start, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, frames, counts, arrow_type = [], [], [], None

        def block() -> pa.RecordBatch:
            known = [i for i in doc_ids if i is not None]
            columns = {
                "file": pa.array([file]), "start": pa.array([start]), "tokens": pa.array([sum(counts)]),
                "first_id": pa.array(known[:1] or [None], arrow_type), "last_id": pa.array(known[-1:] or [None], arrow_type),
                "doc_ids": pa.array([doc_ids], pa.list_(arrow_type)), "counts": pa.array([counts], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum([len(f) for f in frames])], pa.list_(pa.int64())),
                "frames": pa.array([b"".join(frames)], pa.binary()), "dictionary": pa.array([coder.sha256])}
            return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        for batch in batches:
            arrow_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.encode(text) + end
                doc_ids.append(doc_id), frames.append(coder.pack(ids)), counts.append(len(ids) // 4)
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    start, size = start + sum(counts), 0
                    doc_ids, frames, counts = [], [], []
        if doc_ids:
            yield block()

    schema = (f"file long, start long, tokens long, first_id {id_type}, last_id {id_type}, doc_ids array<{id_type}>, "
              "counts array<long>, ends array<long>, frames binary, dictionary string")
    # The text settles the order of rows that share an id.
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(blocks, schema)
     .write.parquet(f"{path}/blocks"))
    # One row for each file: small enough to be summed up in one task.
    files = spark.read.parquet(f"{path}/blocks").groupBy("file").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files.select("file", F.coalesce(before, F.lit(0)).alias("file_start"), "tokens").write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` of every document.

    ``ids`` holds little-endian 32-bit integers.  With a short list of
    ``doc_ids`` only blocks that may hold one of them are read, and only those
    documents are decompressed.
    """
    dictionary, digest, id_bytes = spark.read.parquet(f"{path}/dictionary").select("dictionary", "sha256", "id_bytes").first()
    coder_of = (bytes(dictionary), id_bytes)
    if sha256(coder_of[0]).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} is damaged")
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        blocks = blocks.where(reduce(or_, [F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in doc_ids], F.lit(False)))
    # One row a file, so always small enough to broadcast.
    files = F.broadcast(spark.read.parquet(f"{path}/files").select("file", "file_start"))
    rows = blocks.join(files, "file").select("doc_ids", "counts", "ends", "frames", "dictionary",
                                             (F.col("file_start") + F.col("start")).alias("start"))
    id_type = blocks.schema["first_id"].dataType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*coder_of)
        for batch in batches:
            arrow_type = batch.schema.field("doc_ids").type.value_type
            for block in map(lambda i: batch.slice(i, 1).to_pylist()[0], range(len(batch))):
                if block["dictionary"] != digest:
                    raise ValueError("a block was written with another dictionary")
                ends = [0, *block["ends"]]
                starts = np.cumsum([block["start"], *block["counts"]])
                chosen = [i for i, d in enumerate(block["doc_ids"]) if doc_ids is None or d in doc_ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["doc_ids"][i] for i in chosen], arrow_type), pa.array(starts[chosen].astype(np.int64)),
                     pa.array([coder.unpack(block["frames"][ends[i]:ends[i + 1]]) for i in chosen], pa.binary())],
                    ["doc_id", "start", "ids"])

    return rows.mapInArrow(documents, f"doc_id {id_type}, start long, ids binary")
