"""Reading the input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import scratch_path

#: Text handled at once inside a task; larger record batches are taken in slices.
SLICE_BYTES = 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: the work is done once and survives lost executors."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    # Spark deletes the shuffle files of finished work when the driver collects its garbage, which may be hours away.
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    _paths[id(table)] = path
    return table


_paths: dict[int, str] = {}


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` made, once nothing reads them any more."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(_paths.pop(id(table)))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def texts_by_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES``, so that memory doesn't follow the length of texts."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)


def with_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where the caller did.

    On a cluster the package is installed on the executors or given to ``spark-submit --py-files``.
    """
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).resolve().parents[2])


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand in the workers."""
    with_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def only_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows and columns of ``docs`` whose id is in the ``doc_id`` column of ``ids``."""
    wanted = ids.select(F.col("doc_id").alias("__wanted_id"))
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["__wanted_id"]), "left_semi")
