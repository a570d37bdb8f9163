"""Links between similar sets that share a list, with work in proportion to a group of copies.

A list holds members that may be similar. It is cut into blocks. First each block is compared with
itself and with the list's first block, which connects a group of copies, however large. Members of
long lists that are still apart are then looked up by their rarest shingles: two similar sets always
have one of those in common, so no pair is lost, and strangers never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.tables import discard, map_batches, slices, stored

#: Members in a block.
BLOCK = 96
#: Groups of up to so many sets are compared pair by pair, many groups at once.
FEW = 5


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among some sets that connect all that is connected, as pairs of their places in the list."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    root = np.arange(len(sets))
    in_set = np.zeros(len(values), np.int64)
    links = []
    for i in range(len(sets) - 1):
        if np.all(root[i + 1:] == root[i]):
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        in_set[own] = 1
        shared = np.add.reduceat(in_set[flat[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        in_set[own] = 0
        for j in i + 1 + np.nonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared))[0]:
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                links.append((i, j))
    return links


def _similar_pairs(values: np.ndarray, ends: np.ndarray, pairs: np.ndarray, percent: int) -> np.ndarray:
    """Those of the pairs (two columns of places) whose sets are similar; set i is ``values`` up to ``ends[i]``, sorted."""
    sizes = np.diff(ends, prepend=0)
    both = sizes[pairs]
    pairs = pairs[100 * both.min(axis=1) >= percent * both.max(axis=1)]
    if not len(pairs):
        return pairs
    names, flat = np.unique(values, return_inverse=True)

    def keys(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = sizes[places]
        pair = np.repeat(np.arange(len(places)), own)
        return pair, pair * len(names) + flat[np.arange(len(pair)) + np.repeat(ends[places] - own.cumsum(), own)]

    (pair, ones), (_, others) = keys(pairs[:, 0]), keys(pairs[:, 1])
    found = others[np.minimum(np.searchsorted(others, ones), len(others) - 1)] == ones
    shared = np.bincount(pair[found], minlength=len(pairs))
    return pairs[100 * shared >= percent * (sizes[pairs].sum(axis=1) - shared)]


def _compared(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links that connect the similar ones among the rows (member, shingles) of each group: a, b."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            group = batch.column(0).flatten()
            members, sets = group.field("member").to_numpy(), group.field("shingles").to_pylist()
            values, ends = np.frombuffer(b"".join(sets), np.uint64), np.cumsum([len(own) // 8 for own in sets])
            counts = batch.column(0).value_lengths().to_numpy()
            firsts = counts.cumsum() - counts
            pairs = [(firsts[counts == n][:, None, None] + np.column_stack(np.triu_indices(n, 1))).reshape(-1, 2)
                     for n in range(2, FEW + 1)]
            links = [_similar_pairs(values, ends, np.concatenate(pairs), percent)]
            for first, n in zip(firsts[counts > FEW], counts[counts > FEW]):
                own = [np.frombuffer(one, np.uint64) for one in sets[first:first + n]]
                links.append(first + np.array(spanning_links(own, percent), np.int64).reshape(-1, 2))
            found = members[np.concatenate(links)]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in (0, 1)], names=["a", "b"])

    groups = rows.groupBy(*keys).agg(F.collect_list(F.struct("member", "shingles")).alias("group")).where("size(group) > 1")
    return map_batches(groups.select("group"), compare, "a long, b long")


def in_blocks(members: DataFrame) -> DataFrame:
    """Members (member, list) of the lists that have more than one, with the number of blocks of their list."""
    sizes = members.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(sizes.select("list", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "list")


def _first_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    own = members.join(sets, "member").withColumn("own", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    with_first = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    return _compared(own.select("list", "member", "shingles", F.explode(with_first).alias("block")), ["list", "block"], percent)


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of long lists that aren't connected as a whole, with their components."""
    own = (members.where("blocks > 1").join(found.withColumnRenamed("id", "member"), "member", "left")
           .select("list", "member", F.coalesce("component", "member").alias("component")))
    several = own.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return own.join(several, "list", "left_semi").select("member", "component")


def _size_class(size: Column) -> Column:
    return F.floor(16 * F.log2(size)).cast("int")


def _postings(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Where members (member, component) meet those that may be similar: shingle, class, member, component, early.

    Shingles are ordered from rare to frequent. Two sets that share n shingles share one that has at least n - 1
    others behind it in both. How many they must share follows from their sizes, so they meet under that shingle and
    the size class of the smaller one, which is ``early`` there. Sets that are both not early needn't be compared.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = batch.column(2).to_pylist()
            sizes = np.array([len(one) // 8 for one in own])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(batch.column(i).to_numpy(), sizes)) for i in (0, 1)), pa.array(np.repeat(sizes, sizes)),
                 pa.array(np.frombuffer(b"".join(own), np.int64))], names=["member", "component", "size", "shingle"])

    one_each = members.join(sets, "member").dropDuplicates(["member"]).select("member", "component", "shingles")
    shingles = map_batches(one_each, each, "member long, component long, size long, shingle long")
    behind = F.col("size") + 1 - F.row_number().over(Window.partitionBy("member").orderBy("n", "shingle"))
    least = F.ceil(percent * F.col("size") / 100)
    return (shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
            .withColumn("most", F.floor((100 + percent) * behind / percent) - F.col("size"))  # size of the other set, at most
            .where((F.col("n") > 1) & (F.col("most") >= least))
            .select("shingle", "member", "component", (F.col("most") >= F.col("size")).alias("early"), _size_class(F.col("size")).alias("own"),
                    F.explode(F.sequence(_size_class(least), _size_class(F.least("most", "size")))).alias("class"))
            .select("shingle", "class", "member", "component", (F.col("early") & (F.col("class") == F.col("own"))).alias("early")))


def _further_links(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members (member, component) of different components."""
    place = ["shingle", "class"]
    posted = stored(_postings(apart, sets, percent), "rare-shingles")
    # Most members of a place are often connected already. They are not compared with each other.
    main = (posted.groupBy(*place, "component").agg(F.count("*").alias("n"), F.count_if("early").alias("early"))
            .groupBy(*place).agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n"),
                                 F.sum("early").alias("early")).where("n > 1 AND early > 0").select(*place, "main"))
    listed = posted.join(main, place).withColumn("connected", F.col("component") == F.col("main"))
    node = F.struct("member", "component")
    ones = listed.where("early").select(*place, "connected", node.alias("one"))
    others = listed.select(*place, F.explode(F.when(F.col("connected"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True)))).alias("connected"), node.alias("other"))
    pairs = stored(ones.join(others, [*place, "connected"]).where("one.component <> other.component")
                   .select(F.least("one.member", "other.member").alias("a"), F.greatest("one.member", "other.member").alias("b")).distinct(), "pairs")
    return _compared(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("member")).join(sets, "member"), ["a", "b"], percent)


def similar(lists: list[DataFrame], sets: DataFrame, percent: int) -> DataFrame:
    """The smallest member that each one reaches through links between similar sets: id and component, as ``components`` gives them.

    ``lists`` are stored results of ``in_blocks``; ``sets`` has member and shingles (sorted 64-bit hashes). Members are longs.
    """
    first = [stored(_first_links(members, sets, percent), "similar") for members in lists]
    found = stored(components(reduce(DataFrame.unionByName, first).distinct()), "connected")
    discard(*first)
    apart = stored(reduce(DataFrame.unionByName, [_apart(members, found) for members in lists]).distinct(), "apart")
    if apart.isEmpty():
        return found
    between = stored(_further_links(apart, sets, percent), "similar")
    if between.isEmpty():
        return found
    # Links are between members; what they connect are components.
    of = {name: apart.select(F.col("member").alias(name), F.col("component").alias(f"{name}_component")) for name in ("a", "b")}
    above = stored(components(between.join(of["a"], "a").join(of["b"], "b")
                              .select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))), "connected")
    return (found.join(above.select(F.col("id").alias("component"), F.col("component").alias("top")), "component", "left")
            .select("id", F.coalesce("top", "component").alias("component"))
            .unionByName(above))
