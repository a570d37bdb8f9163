"""Packing tokenized documents into training sequences by harmonic classes.

A piece of length n belongs to class k when k pieces like it fill a sequence
(k = capacity // n). Every worker fills the sequences of a class with k pieces each,
without looking at other workers. Documents are cut so that nearly all pieces have a
length just below capacity / k, which leaves little padding. What a worker has left
over at its end is packed together with the leftovers of a few other workers.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import map_batches, slices, stored, table, texts_by_id
from cartwheel.llm.vocabulary import encoder

#: Pieces shorter than capacity / WHOLE_CLASS are never cut.
WHOLE_CLASS = 64
#: A piece stays whole if its class leaves at most this share of its place empty; otherwise it is cut.
TOLERANCE = 1 / 64
#: So many neighbouring tasks pack their leftovers together: under capacity * ln(capacity) pieces from each.
TASKS_TOGETHER = 16

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long, task long")


def cut(length: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: whole sequences first, then lengths close to capacity / k."""
    pieces, rest = [capacity] * (length // capacity), length % capacity
    while rest:
        k = capacity // rest
        place = capacity // k
        if k >= WHOLE_CLASS or place - rest <= TOLERANCE * place:
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


class Bins:
    """The open sequence of each class: a class closes its sequence after a fixed number of pieces."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.open = capacity, first_id, {}

    def add(self, row: list) -> list[list]:
        """Put a piece in place; returns the pieces of its sequence once that is full."""
        k = self.capacity // row[2]
        held = self.open.setdefault(k, [])
        held.append(row)
        return self.close(self.open.pop(k)) if len(held) == k else []

    def close(self, held: list[list]) -> list[list]:
        offset = 0
        for row in held:
            row[5], row[6] = self.next_id, offset
            offset += row[2]
        self.next_id += 1
        return held


def _pack_rest(capacity: int, first_id: int, pdf: pd.DataFrame) -> pd.DataFrame:
    """Pack the leftovers of a few tasks: by class as long as sequences fill up, then first fit, longest first."""
    bins, done = Bins(capacity, first_id), []
    for row in pdf.sort_values(["length", "doc_id", "start"], ascending=False).to_numpy().tolist():
        done += bins.add(row)
    rest = sorted((row for held in bins.open.values() for row in held), key=lambda row: -row[2])
    room: list[int] = []
    mixed: list[list] = []
    for row in rest:
        at = next((i for i, free in enumerate(room) if free >= row[2]), len(room))
        if at == len(room):
            room.append(capacity)
            mixed.append([])
        room[at] -= row[2]
        mixed[at].append(row)
    for held in mixed:
        done += bins.close(held)
    return pd.DataFrame(done, columns=pdf.columns)


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Every document ends with
    ``end_id``. A null or empty text is a document of that one token. Repeated rows are packed
    once each. An empty table gives no rows.

    Returns one row per piece: doc_id, start (the document's tokens before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id
    and offset (its place there). Pieces of a sequence follow each other without gaps.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        task = TaskContext.get().partitionId()
        bins = Bins(capacity, task << 32)
        cuts: dict[int, list[int]] = {}

        def batch_of(rows: list[list]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
        for batch in slices(batches):
            done: list[list] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text).tobytes() + end
                total, start = len(ids) // 4, 0
                whole, rest = divmod(total, capacity)
                if rest not in cuts:
                    cuts[rest] = cut(rest, capacity)
                for length in [capacity] * whole + cuts[rest]:
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    done += bins.add([doc_id, start, length, crc, total, None, None, task])
                    start += length
            yield batch_of(done)
        yield batch_of([row for held in bins.open.values() for row in held])

    pieces = stored(map_batches(texts_by_id(docs), fill, PIECE_SCHEMA), "packed-pieces")
    rest = (pieces.where("sequence_id IS NULL")
            .groupBy(F.expr(f"task DIV {TASKS_TOGETHER}").alias("together"))
            .applyInPandas(lambda key, pdf: _pack_rest(capacity, 1 << 62 | key[0] << 32, pdf), PIECE_SCHEMA))
    return pieces.where("sequence_id IS NOT NULL").unionByName(rest).drop("task")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the byte-level vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return pack(table(spark, folder, "documents"), file.read())
