"""Near copies of documents: an inverted join on signature coordinates, then exact counts.

1. Documents with equal shingle sets become one, so that plain copies cost nothing further.
2. Every remaining document is posted under each (coordinate, value) pair of its MinHash
   signature. A posting list ties its documents to its smallest one; what hangs together
   this way is a family. All possible links lie within families.
3. In each family the shingles that two documents share are counted on the full sets, block by
   block, and pairs above the threshold are linked (see ``similar``).
4. Documents that reach each other through links form a component; its smallest id stays.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.shingles import Shingler, Signer
from cartwheel.llm.similar import in_blocks, similar
from cartwheel.llm.tables import map_batches, slices, stored, table, texts_by_id

#: Minima in each coordinate of a signature.
ROWS = 6
#: How often two documents of just the least similarity agree in none of the coordinates.
MISSED = 1 / 500_000


def coordinates(percent: int) -> int:
    """How many coordinates find all but ``MISSED`` of the pairs with a similarity of ``percent`` / 100."""
    agree = (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


def signatures(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set (null if empty) and signature."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, signer = Shingler(), Signer(coordinates(percent), ROWS)
        for batch in slices(batches):
            sets = [shingler(text) for text in batch.column(1).to_pylist()]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([signer(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "signature"])

    return map_batches(docs, sign, f"doc_id {kind}, n_shingles long, digest binary, signature array<long>")


def _families(signed: DataFrame) -> DataFrame:
    """All documents that share a posting list with another one, and their family: member, list."""
    postings = signed.select("doc_id", F.explode("signature").alias("posted"))
    heads = postings.groupBy("posted").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    ties = postings.join(heads, "posted").where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    found = components(ties)
    return (found.select(F.col("id").alias("member"), F.col("component").alias("list"))
            .unionByName(found.select(F.col("component").alias("member"), F.col("component").alias("list")).distinct()))


def _sets(docs: DataFrame) -> DataFrame:
    """The whole shingle set of each document: member, shingles."""
    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingler(text).tobytes() for text in batch.column(1).to_pylist()], pa.binary())],
                names=["member", "shingles"])

    return map_batches(docs, to_sets, "member long, shingles binary")


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (a long) and ``text``; other columns are ignored. A text of fewer words is one
    shingle; a null, empty or blank text has none and is linked with nothing. Repeated rows are
    copies of each other. An empty table gives no rows. Links are confirmed on full sets.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest id that
    links reach) and kept (whether that is the document itself).
    """
    docs = texts_by_id(docs)
    signed = stored(signatures(docs, percent), "signatures")
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    heads = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    families = stored(in_blocks(_families(heads)), "families")
    sets = stored(_sets(docs.join(families, docs["doc_id"] == families["member"], "left_semi")), "shingle-sets")
    found = similar([families], sets, percent)
    return (signed.join(classes, "digest", "left")
            .join(found.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
            .withColumn("component_id", F.coalesce("component", "class_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, and which document of each stays."""
    return near_copies(table(spark, folder, "documents"))
