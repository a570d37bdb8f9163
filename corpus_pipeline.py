"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. Its result is written as Parquet and read
again, so that a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import exact_copies, near_copies, packing, passages, quality
from cartwheel.llm.tables import only_ids, stored, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents graded as junk or toxic, by a model fitted on the labelled ones."""
    model = quality.train(docs, quality.ratings_of(table(spark, folder, "labels")), grades=3)
    return only_ids(docs, quality.grade(docs, model, wanted=2).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, in one row. An id with several texts is an error: no row is its copy."""
    kept = exact_copies.copies(docs).where("kept").groupBy("doc_id").agg(
        F.min("text_sha256").alias("one"), F.max("text_sha256").alias("other"))
    several = F.raise_error(F.concat(F.lit("several texts have the doc_id "), F.col("doc_id").cast("string")))
    ids = kept.select(F.when(F.col("one") == F.col("other"), F.col("doc_id")).otherwise(several).alias("doc_id"))
    return only_ids(docs, ids).dropDuplicates(["doc_id"])


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, those with a similarity of 0.8 or more."""
    return only_ids(docs, near_copies.near_copies(docs, percent=80).where("kept"))


def fresh_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document already has; documents of nothing else go."""
    left = passages.without_repeated_paragraphs(docs).where("n_removed = 0 OR trim(text) <> ''")
    others = docs.drop("text", "n_chars")
    return (others.join(left.select("doc_id", "text"), "doc_id")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack(docs, file.read())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near-duplicate dedup", dissimilar_documents),
    ("passage dedup", fresh_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
