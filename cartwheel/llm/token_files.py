"""Token ids of a corpus in binary files: fixed-width packing with block offsets.

Every id takes the least number of bits that holds the whole vocabulary. A file is, in
little-endian order:

- ``CWTF``, the bits of an id (uint32), the file's number, and its numbers of documents, ids and
  blocks (uint64 each)
- the documents' ids (int64; the least one stands for null), and the place of each one's first token
- the byte at which each block starts, counted from the first block
- the blocks, each with ``BLOCK`` packed ids but the last, and a line feed after them

Documents follow each other by id through all files, in the order of the files' numbers. A reader
finds any token by division, and unpacks only the blocks that it needs, all ids of a block at once.

Spark's text writer puts the files into storage, one row each. It writes the bytes as they are, works
on any store that Spark knows, and commits a file only when its task has succeeded.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import map_batches, slices, stored, table, texts_by_id
from cartwheel.llm.vocabulary import vocabulary
from cartwheel.session import scratch_path

MAGIC = b"CWTF"
HEADER = struct.Struct("<4sIQQQQ")
#: Ids in a block; a multiple of 8, so that a block ends with a whole byte.
BLOCK = 1 << 16
#: A file is closed after the document that brings it to so many ids. A document is never split.
FILE_IDS = 1 << 23
NO_ID = -(1 << 63)


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of each id, one after the other, as bytes."""
    every = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(every.ravel(), bitorder="little")


def unpack(packed: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of packed ones."""
    every = np.unpackbits(packed, count=n * bits, bitorder="little").reshape(n, bits)
    wide = np.zeros((n, 4), np.uint8)
    wide[:, :-(-bits // 8)] = np.packbits(every, axis=1, bitorder="little")
    return wide.view("<u4").ravel()


def file_content(number: int, doc_ids: list[int], documents: list[np.ndarray], bits: int) -> bytes:
    """A file of some documents' ids, without the line feed at its end."""
    ids = np.concatenate(documents)
    starts = np.cumsum([0, *map(len, documents)][:-1], dtype="<u8")
    blocks = [pack(ids[at:at + BLOCK], bits) for at in range(0, len(ids), BLOCK)]
    offsets = np.cumsum([0, *map(len, blocks)][:-1], dtype="<u8")
    return b"".join([HEADER.pack(MAGIC, bits, number, len(doc_ids), len(ids), len(blocks)),
                     np.array(doc_ids, "<i8").tobytes(), starts.tobytes(), offsets.tobytes(), *(b.tobytes() for b in blocks)])


class TokenFile:
    """Random access to a file of tokens, given as bytes or as a memory map."""

    def __init__(self, content):
        magic, self.bits, self.number, n_docs, self.n_ids, n_blocks = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a file of tokens")
        at = HEADER.size
        self.doc_ids = np.frombuffer(content, "<i8", n_docs, at)
        self.starts = np.append(np.frombuffer(content, "<u8", n_docs, at + 8 * n_docs), np.uint64(self.n_ids)).astype(np.int64)
        self.offsets = np.frombuffer(content, "<u8", n_blocks, at + 16 * n_docs).astype(np.int64)
        self.packed = np.frombuffer(content, np.uint8, offset=at + 16 * n_docs + 8 * n_blocks)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Tokens from ``start`` up to ``end``."""
        if start >= end:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (end - 1) // BLOCK
        n = min(self.n_ids, (last + 1) * BLOCK) - first * BLOCK
        return unpack(self.packed[self.offsets[first]:], n, self.bits)[start - first * BLOCK:end - first * BLOCK]

    def document(self, i: int) -> np.ndarray:
        return self.ids(int(self.starts[i]), int(self.starts[i + 1]))


def _range_starts(docs: DataFrame, parts: int) -> list[int]:
    """The least id of each of ``parts`` ranges with about as many documents, but for the first one's."""
    ranges = docs.select("doc_id").where("doc_id IS NOT NULL").repartitionByRange(parts, "doc_id")
    firsts = ranges.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first")).collect()
    return sorted(row.first for row in firsts)[1:]


def write_tokens(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int) -> None:
    """Write the tokens of every whole text to files in a new ``folder``, in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` (a long) and ``text``; other columns are ignored. Every document ends with
    ``end_id``; a null or empty text has only that. Rows without an id come first. Repeated rows are
    written once each, and rows that share an id by their tokens. An empty table gives no files.
    """
    spark, docs = docs.sparkSession, texts_by_id(docs)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast((tokenizer_json, _range_starts(docs, parts)))
    bits = max(vocabulary(tokenizer_json).bits, end_id.bit_length())
    packed_type = "<u2" if bits <= 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of_tokenizer, starts = shared.value
        ids_of = vocabulary(text_of_tokenizer).ids
        for batch in slices(batches):
            doc_ids = batch.column(0).to_pylist()
            ids = [np.append(ids_of(text), end_id).astype(packed_type).tobytes() for text in batch.column(1).to_pylist()]
            part = [0 if doc_id is None else bisect_right(starts, doc_id) for doc_id in doc_ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(part, pa.int32()), pa.array(ids, pa.binary())],
                                             names=["doc_id", "part", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def content() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file_content(number, *zip(*held), bits)], pa.binary())], names=["content"])

        for batch in slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.append((NO_ID if doc_id is None else doc_id, np.frombuffer(ids, packed_type)))
                size += len(held[-1][1])
                if size >= FILE_IDS:
                    yield content()
                    number, held, size = number + 1, [], 0
        if held:
            yield content()

    encoded = map_batches(docs, encode, "doc_id long, part int, ids binary")
    in_order = encoded.repartitionById(parts, "part").sortWithinPartitions("doc_id", "ids").select("doc_id", "ids")
    (map_batches(in_order, fill, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: file (its number), doc_id, place (of its first token in that file)
    and ids, as little-endian unsigned 32-bit numbers."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                for first in range(0, len(file.doc_ids), 1024):
                    rows = range(first, min(first + 1024, len(file.doc_ids)))
                    ids = file.ids(int(file.starts[rows[0]]), int(file.starts[rows[-1] + 1])).tobytes()
                    ends = 4 * (file.starts[rows[0]:rows[-1] + 2] - file.starts[rows[0]])
                    doc_ids = file.doc_ids[rows[0]:rows[-1] + 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.number] * len(rows), pa.int64()), pa.array(doc_ids, mask=doc_ids == NO_ID),
                         pa.array(file.starts[rows[0]:rows[-1] + 1]), pa.array([ids[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                        names=["file", "doc_id", "place", "ids"])

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return map_batches(files, unpacked, "file long, doc_id long, place long, ids binary")


def token_ranges(tokens: DataFrame) -> DataFrame:
    """Where each document of ``read_tokens`` lies among the tokens of all files.

    Returns doc_id, start (tokens of all documents before it), n_tokens and ids_crc32 (of its bytes).
    """
    found = stored(tokens.select("file", "doc_id", "place", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                 F.crc32("ids").alias("ids_crc32")), "token-ranges")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each file
    files = (found.groupBy("file").agg(F.sum("n_tokens").alias("size"))
             .select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return found.join(files, "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of all documents, each ended by id 2, to files, and say what the files hold."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    target = scratch_path(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), tokenizer_json, target, end_id=2)
    return token_ranges(read_tokens(spark, target))
