"""Repeated byte strings across a corpus, by rolling hashes at sampled positions.

Two places have the same rank if the strings of one length that start there are equal. Ranks
are hashes from running sums, which give the rank at any length at once, so no rounds of
pairing shorter ranks are needed, each of which would shuffle every position. Two things keep
this small enough for a corpus:

- Spark groups places by their rank at half the threshold first, and only those that are not
  alone there at full length.
- Of every threshold-long string only one place is ranked: the one whose half-length hash is
  smallest. Equal strings choose the same place, so none is missed, and about one place in
  fifty remains.

A place stands for the run of neighbouring strings that chose it. If the whole stretch they
cover occurs again, all of them do. Only runs at the edges of a repeat differ in part from
their likes elsewhere; their strings are ranked at full length, each by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import discard, map_batches, slices, stored, table, texts_by_id

#: Bytes of a text that are ranked at once; the place of a string must fit into ``_PLACE_BITS``.
SEGMENT = 1 << 20
_PLACE_BITS = np.uint64(21)


class Ranks:
    """Hashes of all strings of some lengths in a text, in constant time each."""

    def __init__(self, length: int):
        rng = np.random.default_rng(77)
        size = SEGMENT + 2 * length
        base = int(rng.integers(1 << 62)) * 2 + 1
        self.length, self.half = length, length // 2
        self.bytes = rng.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = np.cumprod(np.full(size, base, np.uint64))
        self.inverse = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))

    def load(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.bytes[data] * self.powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Ranks of the strings between places, mixed so that any bits of them are usable."""
        rank = (self.sums[end] - self.sums[start]) * self.inverse[start]
        rank ^= rank >> np.uint64(32)
        rank *= np.uint64(0xD6E8FEB86659FD93)
        return rank ^ (rank >> np.uint64(32))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last string of each run that chose the same place, and that place."""
        half, choice = self.half, self.length - self.half + 1
        count = n - half + 1
        keys = np.full(-(-count // choice) * choice, np.iinfo(np.uint64).max, np.uint64)
        keys[:count] = (self.of(slice(0, count), slice(half, n + 1)) >> _PLACE_BITS << _PLACE_BITS) \
            | np.arange(count, dtype=np.uint64)
        blocks = keys.reshape(-1, choice)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        strings = n - self.length + 1
        least = np.minimum(after[:strings], before[choice - 1:choice - 1 + strings])
        first = np.concatenate([[0], np.nonzero(least[1:] != least[:-1])[0] + 1])
        place = (least[first] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        return first, np.append(first[1:] - 1, strings - 1), place


def _segments(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold each of its strings of this length once."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - length + 1, SEGMENT):
        yield start, data[start:start + SEGMENT + length - 1]


def _columns(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=names)


def _ranked_runs(docs: DataFrame, length: int) -> DataFrame:
    names = ["doc_id", "rank", "stretch", "first", "last"]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Ranks(length)
        for batch in slices(batches):
            parts = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for start, data in _segments(text.encode(), length):
                    ranks.load(data)
                    first, last, place = ranks.runs(len(data))
                    parts.append((np.full(len(first), doc_id), ranks.of(place, place + ranks.half),
                                  ranks.of(first, last + length) + (last - first).astype(np.uint64), first + start, last + start))
            yield _columns(parts, names)

    return map_batches(docs, rank, ", ".join(f"{name} long" for name in names))


def _ranked_strings(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The full-length rank of every string in some runs: doc_id, rank, first."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Ranks(length)
        for batch in slices(batches):
            parts = []
            for doc_id, text, own in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                wanted = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in own]))
                for start, data in _segments(text.encode(), length):
                    ranks.load(data)
                    at = wanted[(wanted >= start) & (wanted <= start + len(data) - length)]
                    parts.append((np.full(len(at), doc_id), ranks.of(at - start, at - start + length), at))
            yield _columns(parts, ["doc_id", "rank", "first"])

    by_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return map_batches(docs.join(by_doc, "doc_id").select("doc_id", "text", "runs"), rank,
                       "doc_id long, rank long, first long")


def repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Where strings of ``length`` bytes stand that occur more than once: doc_id, first and last start of such strings.

    Overlaps count, as do repeats within one document. ``docs`` has ``doc_id`` (a long) and ``text``.
    """
    runs = stored(_ranked_runs(docs, length), "ranked-runs")
    shared = runs.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    open_runs = stored(runs.join(shared, "rank"), "shared-ranks")
    discard(runs)
    stretches = stored(open_runs.groupBy("rank", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one")), "stretches")
    whole = stored(open_runs.join(stretches.where("n > 1").select("rank", "stretch"), ["rank", "stretch"])
                   .select("doc_id", "first", "last"), "repeated-stretches")
    discard(open_runs)
    edges = stretches.where("n = 1").select("rank").distinct()
    single = stored(stretches.join(edges, "rank").select("one.*"), "edge-runs")
    discard(stretches)
    strings = stored(_ranked_strings(docs, single, length), "ranked-strings")
    discard(single)
    again = strings.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    at_edges = stored(strings.join(again, "rank").select("doc_id", "first", F.col("first").alias("last")), "repeated-strings")
    discard(strings)
    return whole.unionByName(at_edges)


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` (a long, one row each) and ``text``; other columns are ignored. A null
    text is empty. Shorter texts stay as they are. An empty table gives no rows. Strings are judged
    on the input, so all copies go. What is left need not be valid text, so it is binary.

    Returns doc_id, n_bytes, spans (start and end of each removed run) and kept.
    """
    docs = texts_by_id(docs)
    found = repeats(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.encode() for text in batch.column(1).to_pylist()]
            spans, kept = [], []
            for text, own in zip(texts, batch.column(2).to_pylist(), strict=True):
                merged: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"] + length) for r in own or ()):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last)
                    else:
                        merged.append([first, last])
                starts = [0, *(end for _, end in merged)]
                kept.append(b"".join(text[a:b] for a, b in zip(starts, [*(s for s, _ in merged), len(text)], strict=True)))
                spans.append([{"start": s, "end": e} for s, e in merged])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return map_batches(docs.join(found, "doc_id", "left").select("doc_id", "text", "found"), remove,
                       "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of every document."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
