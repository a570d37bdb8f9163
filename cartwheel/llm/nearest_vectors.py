"""Exact top-k search by inner product with a vector-approximation file.

Every distinct vector is stored twice: its whole-number components, and one signed byte per
component that names the cell it lies in. A first scan over the cells gives each query a
score that its k best results surely reach, a second one the candidates whose upper bound
reaches it. Exact vectors are then read in the order of those bounds: first as many as are
asked for, then only those whose bound still reaches the k-th exact score.

Equal vectors are searched once. Of a group of equal vectors at most k + 1 ids can matter,
the smallest ones, so a vector with millions of copies costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import map_batches, slices, stored, table

#: Vectors of the file, and queries, that meet in one task.
FILE_BLOCK, QUERY_BLOCK = 8192, 1024
#: A cell spans so many whole numbers at least; more if a vector's range doesn't fit a byte otherwise.
CELL = 2
SCALE = 64
#: Up to this squared length, scores and their bounds are exact in doubles.
LONGEST = 2.0 ** 51


def _whole_numbers(vector: list | None) -> np.ndarray | None:
    """floor(64 * x) of each component, or None if the vector takes no part."""
    if not vector or None in vector:
        return None
    scaled = np.floor(SCALE * np.array(vector, dtype=np.float64))
    if not np.isfinite(vector).all():
        return None
    if not scaled @ scaled < LONGEST:
        raise ValueError(f"a vector is too long for exact scores; its largest component is {max(map(abs, vector))}")
    return scaled.astype("<i4")


def _matrix(packed: pd.Series, kind: str, size: int) -> np.ndarray:
    """Rows of packed numbers; a shorter vector is filled up with zeros."""
    width = size * np.dtype(kind).itemsize
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in packed), dtype=kind).reshape(-1, size)


def _distinct(vectors: DataFrame, keep: int, query_step: int) -> DataFrame:
    """One row per distinct vector: vector, ids (its smallest ones) and asked (whether a query has it)."""
    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of: dict[bytes, list[int]] = {}
        asked: set[bytes] = set()
        for batch in slices(batches):
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if (numbers := _whole_numbers(vector)) is not None:
                    key = numbers.tobytes()
                    ids = ids_of.setdefault(key, [])
                    ids.append(vec_id)
                    if len(ids) > 4 * keep:
                        ids_of[key] = sorted(set(ids))[:keep]
                    if vec_id % query_step == 0:
                        asked.add(key)
        keys = list(ids_of)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array([sorted(set(ids_of[k]))[:keep] for k in keys], pa.list_(pa.int64())),
             pa.array([k in asked for k in keys], pa.bool_())], names=["vector", "ids", "asked"])

    return (map_batches(vectors, by_task, "vector binary, ids array<long>, asked boolean")
            .groupBy("vector").agg(F.flatten(F.collect_list("ids")).alias("ids"), F.max("asked").alias("asked"))
            .withColumn("ids", F.slice(F.array_sort(F.array_distinct("ids")), 1, keep))
            .withColumn("rep", F.col("ids")[0]))


def _with_cells(distinct: DataFrame) -> DataFrame:
    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            cells, steps = [], []
            for packed in batch.column("vector").to_pylist():
                numbers = np.frombuffer(packed, "<i4").astype(np.int64)
                step = max(CELL, -(-int(np.abs(numbers).max()) // 127))
                steps.append(step)
                cells.append((numbers // step).astype(np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("rep"), pa.array(steps, pa.int64()),
                                              pa.array(cells, pa.binary())], names=["rep", "step", "cells"])

    return map_batches(distinct.select("rep", "vector"), approximate, "rep long, step long, cells binary")


def _bounds(queries: pd.DataFrame, file: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of all queries with a block of the file."""
    size = max(queries["vector"].map(len).max() // 4, file["cells"].map(len).max())
    asked = _matrix(queries["vector"], "<i4", size).astype(np.float64)
    step = file["step"].to_numpy(np.float64)
    low = asked @ (_matrix(file["cells"], "i1", size).astype(np.float64) * step[:, None]).T
    below, above = np.minimum(asked, 0).sum(axis=1), np.maximum(asked, 0).sum(axis=1)
    return low + np.outer(below, step - 1), low + np.outer(above, step - 1)


def _scores(pairs: DataFrame, queries: DataFrame, distinct: DataFrame) -> DataFrame:
    """Read the exact vectors of (query, rep) pairs and score them."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            asked, found = (batch.column(i).to_pandas() for i in (2, 3))
            size = max(asked.map(len).max(), found.map(len).max()) // 4
            a, b = (_matrix(x, "<i4", size).astype(np.int64) for x in (asked, found))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.einsum("ij,ij->i", a, b))],
                                             names=["query", "rep", "score"])

    both = (pairs.join(queries.select("query", F.col("vector").alias("asked_vector")), "query")
            .join(distinct.select("rep", "vector"), "rep").select("query", "rep", "asked_vector", "vector"))
    return map_batches(both, score, "query long, rep long, score long")


def search(vectors: DataFrame, k: int = 20, query_step: int = 20) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Components count as
    floor(64 * x). Queries are the rows whose id is a multiple of ``query_step``. Vectors that are
    null, empty, or hold a null or non-finite component take no part. One that is too long to be scored
    exactly (some 740,000 before scaling) is an error. A shorter vector counts as filled up with zeros. Rows that repeat an id with the same
    vector count once. Ties go to the smaller id. An empty table gives no rows.

    Returns query_id, rank (from 1), vec_id, score.
    """
    vectors = vectors.where("vec_id IS NOT NULL").select("vec_id", "embedding")
    distinct = stored(_distinct(vectors, k + 1, query_step), "distinct-vectors")
    queries = distinct.where("asked").select(F.col("rep").alias("query"), "vector")
    n_file, n_queries = -(-distinct.count() // FILE_BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    file = stored(_with_cells(distinct), "vector-cells")

    def in_blocks(df: DataFrame, column: str, own: str, n: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(column), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    blocks = in_blocks(file, "rep", "f", n_file, "q", n_queries).groupBy("q", "f")

    def sure_scores(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or found.empty:
            return pd.DataFrame({"query": [], "sure": []})
        low = _bounds(asked, found)[0]
        n = min(k + 1, low.shape[1])
        return pd.DataFrame({"query": asked["query"], "sure": list(np.partition(low, -n, axis=1)[:, -n:])})

    def reaching(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or found.empty:
            return pd.DataFrame({"query": [], "rep": [], "bound": []})
        high = _bounds(asked, found)[1]
        i, j = np.nonzero(high >= asked["sure"].to_numpy()[:, None])
        return pd.DataFrame({"query": asked["query"].to_numpy()[i], "rep": found["rep"].to_numpy()[j], "bound": high[i, j]})

    sure = (in_blocks(queries, "query", "q", n_queries, "f", n_file).groupBy("q", "f").cogroup(blocks)
            .applyInPandas(sure_scores, "query long, sure array<double>")
            .groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("sure")), asc=False).alias("sure"))
            .select("query", F.coalesce(F.get("sure", F.lit(k)), F.lit(float("-inf"))).alias("sure")))
    candidates = stored(
        in_blocks(queries.join(sure, "query"), "query", "q", n_queries, "f", n_file).groupBy("q", "f").cogroup(blocks)
        .applyInPandas(reaching, "query long, rep long, bound double"), "vector-candidates")

    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"), "rep")
    ranked = candidates.withColumn("at", F.row_number().over(by_bound))
    first = stored(_scores(ranked.where(F.col("at") <= k + 1), queries, distinct), "first-scores")
    reached = first.groupBy("query").agg(F.min("score").alias("reached"))
    later = ranked.where(F.col("at") > k + 1).join(reached, "query").where("bound >= reached")
    scores = first.unionByName(_scores(later, queries, distinct))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    results = (scores.join(distinct.select("rep", "ids"), "rep")
               .select("query", "score", F.explode("ids").alias("vec_id"))
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
               .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))
    return (_query_ids(vectors, query_step).join(distinct.select("vector", F.col("rep").alias("query")), "vector")
            .join(results, "query")
            .select("query_id", F.posexplode(F.slice(F.filter("found", lambda r: r.vec_id != F.col("query_id")), 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))


def _query_ids(vectors: DataFrame, query_step: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(i, n.tobytes()) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    if (n := _whole_numbers(v)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], names=["query_id", "vector"])

    asked = vectors.where(F.col("vec_id") % query_step == 0)
    return map_batches(asked, pack, "query_id long, vector binary").distinct()


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return search(table(spark, folder, "embeddings"))
