"""Exact copies of documents, found by composable polynomial fingerprints.

A text is hashed in chunks, each on its own. The hash of two texts put together is
``left * base ** len(right) + right``, so chunk hashes combine in any grouping, and a
document of any length needs the memory of one chunk. Documents with equal fingerprints
are then compared chunk by chunk, so that a chance collision never removes a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import map_batches, only_ids, slices, stored, table, texts_by_id

CHUNK_BYTES = 1 << 16
#: Characters of a text that are compared in one row.
CHUNK_CHARS = 1 << 16
#: Two primes below 2 ** 31, so that products fit a long, each with its base.
MODULI = ((2_147_483_647, 911_382_323), (2_147_483_629, 972_663_749))


def normalised(text: Column) -> Column:
    """White space of ASCII, however long, counts as one space."""
    return F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " ")


def chunk_hashes(data: np.ndarray, powers: list[np.ndarray], moduli=MODULI) -> list[dict]:
    """For each chunk its two hashes and the two factors that shift what stands before it."""
    found = []
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start:start + CHUNK_BYTES].astype(np.uint64) + np.uint64(1)
        n = len(chunk)
        row = {}
        for i, (modulus, base) in enumerate(moduli, 1):
            row[f"hash{i}"] = int(np.dot(chunk, powers[i - 1][CHUNK_BYTES - n:]) % np.uint64(modulus))
            row[f"shift{i}"] = pow(base, n, modulus)
        found.append(row)
    return found


def base_powers(moduli=MODULI) -> list[np.ndarray]:
    """For each modulus the powers of its base, highest first."""
    tables = []
    for modulus, base in moduli:
        powers = [1]
        for _ in range(CHUNK_BYTES - 1):
            powers.append(powers[-1] * base % modulus)
        tables.append(np.array(powers[::-1], dtype=np.uint64))
    return tables


def fingerprints(docs: DataFrame, moduli=MODULI) -> DataFrame:
    """One row per document: doc_id, text_sha256, n_bytes and the fingerprint (print1, print2) of its normalised text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = base_powers(moduli)
        for batch in slices(batches):
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            chunks = [chunk_hashes(np.frombuffer(t, np.uint8), powers, moduli) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_sha256"), pa.array(map(len, texts), pa.int64()),
                 pa.array(chunks, pa.list_(pa.struct([(f"{part}{i}", pa.int64()) for i in (1, 2)
                                                      for part in ("hash", "shift")])))],
                names=["doc_id", "text_sha256", "n_bytes", "chunks"])

    def combined(i: int) -> Column:
        modulus = moduli[i - 1][0]
        return F.aggregate("chunks", F.lit(0).cast("long"),
                           lambda before, c: (before * c[f"shift{i}"] + c[f"hash{i}"]) % modulus)

    chunk = "struct<hash1:long,shift1:long,hash2:long,shift2:long>"
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    hashed = map_batches(texts.withColumn("text_sha256", F.sha2("text", 256)), hash_texts,
                         f"doc_id {kind}, text_sha256 string, n_bytes long, chunks array<{chunk}>")
    return (hashed.select("doc_id", "text_sha256", "n_bytes", combined(1).alias("print1"), combined(2).alias("print2")))


def _equal_to_keeper(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each member's text with its keeper's, chunk by chunk: doc_id, keep_id, equal."""
    text = normalised(F.col("text"))
    chunks = (docs.join(members, "doc_id").select("doc_id", "keep_id", text.alias("text"))
              .select("doc_id", "keep_id", F.posexplode(F.transform(
                  F.sequence(F.lit(0), F.floor(F.length("text") / CHUNK_CHARS).cast("int")),
                  lambda i: F.substring("text", i * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))).alias("at", "chunk")))
    keepers = (chunks.where("doc_id = keep_id").select("keep_id", "at", F.col("chunk").alias("kept_chunk")))
    return (chunks.where("doc_id <> keep_id").join(keepers, ["keep_id", "at"], "left")
            .groupBy("doc_id", "keep_id").agg(F.min(F.coalesce(F.col("chunk") == F.col("kept_chunk"), F.lit(False)))
                                              .alias("equal")))


def copies(docs: DataFrame, moduli=MODULI) -> DataFrame:
    """Find documents whose texts are equal up to the length of white space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text equals an empty
    one. A repeated row is a copy of itself: it counts in ``group_size``, and all rows of an id
    share its fate. If an id has several texts, another document is its copy only if it equals
    all of them. An empty table gives no rows.

    Returns one row per row of ``docs``: doc_id, keep_id (the smallest id with this text),
    group_size, kept, text_sha256 (of the normalised text).
    """
    docs = texts_by_id(docs)
    prints = stored(fingerprints(docs, moduli), "text-fingerprints")
    by_print = ["print1", "print2", "n_bytes"]
    open_rows, found = prints, None
    while True:
        groups = (open_rows.groupBy(*by_print).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("size"))
                  .where("size > 1").drop("size"))
        members = open_rows.join(groups, by_print).select("doc_id", "keep_id").distinct()
        members = stored(members, "equal-fingerprints")
        checked = stored(_equal_to_keeper(docs, members), "compared-texts")
        same = checked.where("equal").select("doc_id", "keep_id")
        found = same if found is None else found.unionByName(same)
        different = checked.where("NOT equal")
        if different.isEmpty():
            break
        open_rows = only_ids(open_rows, different)
    copy_of = prints.join(found, "doc_id", "left").withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
    sizes = copy_of.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return copy_of.join(sizes, "keep_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: which row stays, and how many share its text."""
    return copies(table(spark, folder, "documents"))
