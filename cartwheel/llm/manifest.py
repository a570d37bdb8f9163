"""Merkle manifest of a table: a digest of each row, one root for all, and a proof for every row.

The rows of each part (a source) form a tree in ascending order of their ids, and the parts' roots
form one more. Whoever knows the root can check a single row with its proof: the digests beside its
path to the root.

Proofs are found by pointer jumping. At first every node holds the digests beside it, the segment of
the proof that leads to its parent. A self-join then gives each node the segment of the ancestor it
has reached, which doubles the distance. So a tree of a million levels would take twenty joins.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import discard, stored, table

#: Nodes that have one parent.
RUN = 3
#: So few upper nodes, each with many rows below it, are given to all tasks: under 2 kB each, so at most 8 MB.
FEW_NODES = 1 << 12
#: Copies of each source's proof where there are more sources than that, so that the rows of one go to several tasks.
SPREAD = 16

NO_STEPS = "CAST(array() AS array<struct<left:binary,right:binary>>)"


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def written(value: Column) -> Column:
    """A digest as text."""
    return F.lower(F.hex(value))


def leaf(*values: Column) -> Column:
    """The digest of a row: its values one after the other, each as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")))
             for v in values]
    return digest(F.concat(*parts))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (part, order, leaf, row) with their place in their part, and its size n, however large it is."""
    ordered = stored(rows.repartitionByRange("part", "order", "leaf").sortWithinPartitions("part", "order", "leaf")
                     .withColumn("at", F.monotonically_increasing_id()).withColumn("chunk", F.expr("at >> 33")), "ordered-leaves")
    # One row for each part and sorted stretch, so a window over the largest part has as many rows as there are stretches.
    own = Window.partitionBy("part")
    before = own.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (ordered.groupBy("part", "chunk").agg(F.min("at").alias("first"), F.count("*").alias("size"))
              .select(F.col("part").alias("of"), F.col("chunk").alias("in"), F.sum("size").over(own).alias("n"),
                      (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (ordered.join(chunks, ordered["part"].eqNullSafe(chunks["of"]) & (ordered["chunk"] == chunks["in"]))
            .select("part", (F.col("at") + F.col("shift")).alias("place"), "n", F.col("leaf").alias("digest"), "row"))


def _joined(lower: DataFrame, upper: DataFrame, on: Column, copies: int = 1) -> DataFrame:
    """A left join with the nodes above, in which no single node holds up a task."""
    if upper.count() <= FEW_NODES:
        return lower.join(F.broadcast(upper), on, "left")
    return (lower.withColumn("salt", F.pmod(F.xxhash64("place"), F.lit(copies)).cast("int"))
            .join(upper.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))), on & F.expr("salt = copy"), "left")
            .drop("salt", "copy"))


def _height(leaves: DataFrame) -> int:
    """Levels between the leaves of the largest part and its root."""
    n, height = leaves.agg(F.max("n")).first()[0] or 1, 0
    while n > 1:
        n, height = -(-n // RUN), height + 1
    return height


def _tree(leaves: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """The nodes of each part with the first segment of their proof, and the root of each part.

    The nodes are level, part, place, row (null above the leaves) and steps: what stands left and right of the node in its run.
    """
    no_row = F.lit(None).cast(leaves.schema["row"].dataType)

    def together(members: Column) -> Column:
        return F.aggregate(members, F.lit(bytearray()), lambda before, m: F.concat(before, m.digest))

    level, nodes, roots = leaves, [], []
    for depth in range(height + 1):
        runs = stored(level.groupBy("part", "n", F.expr(f"place DIV {RUN}").alias("run")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members")), "runs")
        beside = F.struct(together(F.slice("members", 1, F.col("i"))).alias("left"),
                          together(F.slice("members", F.col("i") + 2, F.lit(RUN))).alias("right"))
        nodes.append(runs.where("n > 1" if depth else "true")
                     .select("part", "members", "n", F.posexplode("members").alias("i", "node"))
                     .select(F.lit(depth).alias("level"), "part", "node.place", "node.row",
                             F.when(F.col("n") > 1, F.array(beside)).otherwise(F.expr(NO_STEPS)).alias("steps")))
        roots.append(runs.where("n = 1").select("part", F.col("members")[0].digest.alias("digest")))
        level = runs.where("n > 1").select("part", F.col("run").alias("place"), F.expr(f"(n + {RUN - 1}) DIV {RUN}").alias("n"),
                                           digest(written(together(F.col("members")))).alias("digest"), no_row.alias("row"))
    return reduce(DataFrame.unionByName, nodes), reduce(DataFrame.unionByName, roots)


def _proofs(nodes: DataFrame, height: int) -> DataFrame:
    """Join the nodes with the ancestors they have reached until every leaf has its steps to its part's root: part, row, steps."""
    nodes, distance = stored(nodes, "segments"), 1
    while distance < height:
        # After this round only levels at multiples of twice the distance are reached again. Where there are more than
        # a few nodes above, each has at most a small share of all rows below it.
        upper = nodes.where(F.col("level") % (2 * distance) == distance).select(
            F.col("level").alias("of_level"), F.col("part").alias("of_part"), F.col("place").alias("of_place"),
            F.col("steps").alias("further"))
        ancestor = (F.col("part").eqNullSafe(F.col("of_part")) & (F.col("of_level") == F.col("level") + distance)
                    & (F.col("of_place") == F.expr(f"place DIV {RUN ** distance}")))
        lower = nodes.where(F.col("level") % (2 * distance) == 0)
        reached = stored(_joined(lower, upper, ancestor).select(
            "level", "part", "place", "row", F.concat("steps", F.coalesce("further", F.expr(NO_STEPS))).alias("steps")), "segments")
        discard(nodes)
        nodes, distance = reached, 2 * distance
    return nodes.where("level = 0").select("part", "place", "row", "steps")


def manifest(leaves: DataFrame) -> DataFrame:
    """Prove that every row belongs to the table.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf``, the digest of the row as binary; other columns
    are carried along and must be sortable. Sources, and the rows of each by id, stand in ascending
    order, null first; rows that share an id stand by their digests. An empty table gives no rows.

    Adds subroot (the root of the row's source), root (of all sources) and path: for each run on the
    way from the row to the root, the digests left and right of it.
    """
    rows = stored(leaves.select(F.col("source").alias("part"), F.col("doc_id").alias("order"), "leaf", F.struct("*").alias("row")), "leaves")
    numbered = stored(_numbered(rows), "numbered-leaves")
    height = _height(numbered)
    nodes, subroots = _tree(numbered, height)
    proven = _proofs(nodes, height)

    sources = stored(_numbered(subroots.select(F.lit(0).alias("part"), F.col("part").alias("order"), F.col("digest").alias("leaf"),
                                               F.struct("part", "digest").alias("row"))), "numbered-sources")
    height = _height(sources)
    nodes, root = _tree(sources, height)
    top = root.first()
    above = stored(_proofs(nodes, height).select(F.col("row.part").alias("of_part"), F.col("row.digest").alias("subroot"),
                                                 F.col("steps").alias("further")), "source-proofs")
    joined = _joined(proven, above, F.col("part").eqNullSafe(F.col("of_part")), SPREAD)
    carried = [F.col("row")[name].alias(name) for name in leaves.columns if name not in ("subroot", "root", "path")]
    return joined.select(*carried, "subroot", F.lit(top and top.digest).cast("binary").alias("root"),
                         F.concat("steps", "further").alias("path"))


def folded(digest_of_row: Column, path: Column) -> Column:
    """The root that a row's digest leads to by its path: the table's root if the row is unchanged."""
    return F.aggregate(path, digest_of_row, lambda own, step: digest(written(F.concat(step.left, own, step.right))))


def path_digest(path: Column) -> Column:
    """One digest for all digests of a path, in order."""
    return digest(F.array_join(F.transform(path, lambda step: written(F.concat(step.left, step.right))), ""))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document, tried on a copy of the table in which about half of the documents have lost their line feeds."""
    docs = table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(altered, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    proofs = manifest(docs.select("doc_id", "source", leaf(*fields, F.col("text")).alias("leaf"), leaf(*fields, received).alias("received")))
    root = folded(F.col("received"), F.col("path"))
    return proofs.select("doc_id", *(written(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")),
                         written(path_digest(F.col("path"))).alias("proof_sha256"), written(root).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
