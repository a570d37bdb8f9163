"""Collocations: phrases whose words occur together more often than apart, by set-oriented mining.

Every length has a relation of occurrences, sorted by text and place:

1. The relation of single words is read off the texts.
2. Equal phrases are counted over the whole corpus. Occurrences of rare phrases leave the relation.
3. The relation is merge-joined with itself: two phrases at adjacent places of a piece of text are one
   that is a word longer. Back to 2, up to the longest length.

Relations are kept in parts of some megabytes of text. A part numbers its phrases and counts its own
occurrences, so that a phrase sends one row from each part, however common it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import discard, map_batches, slices, stored, table, with_package

#: Text of a part, in bytes.
PART_BYTES = 16 << 20
#: A phrase is named by its part, times this, plus its number there.
NUMBERS = 1 << 26
#: Words of a part at most, unless a single piece has more.
PART_WORDS = 1 << 24
#: Parts of one task at most.
PARTS = 1 << 14

ENDS = r"[.,;:!?\n-\r]"
OCCURRENCES = "part long, steps binary, phrases binary"


def _numbered(part: int, phrases: np.ndarray) -> np.ndarray:
    if len(phrases) > NUMBERS:
        raise ValueError("a piece of text has too many words")
    return part * NUMBERS + np.arange(len(phrases))


def _relation(part: int, places: np.ndarray, phrases: np.ndarray, columns: dict[str, pa.Array], lang: str | None = None) -> pa.RecordBatch:
    """The occurrences of a part in one row, and then a row for each of its phrases.

    Places are kept as the steps between them; a step of 1 is all that matters, so larger ones count as 2.
    """
    steps = np.minimum(np.diff(places, prepend=-2), 2).astype(np.uint8)
    n = len(next(iter(columns.values())))
    own = {"part": pa.array([part] * (n + 1), pa.int64()), "steps": pa.array([steps.tobytes(), *[None] * n], pa.binary()),
           "phrases": pa.array([phrases.astype("<i4").tobytes(), *[None] * n], pa.binary())}
    if lang is not None:
        own["lang"] = pa.array([lang] * (n + 1))
    for name, values in columns.items():
        own[name] = pa.concat_arrays([pa.nulls(1, values.type), values])
    return pa.RecordBatch.from_pydict(own)


def _words(docs: DataFrame) -> DataFrame:
    """The relation of single words: each part has one language."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        held: dict[str, list[pa.Array]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def relations(lang: str) -> Iterator[pa.RecordBatch]:
            nonlocal made
            texts = pc.ascii_lower(pa.concat_arrays(held.pop(lang)))
            sizes.pop(lang)
            words = pc.split_pattern_regex(pc.list_flatten(pc.split_pattern_regex(texts, ENDS)), "[ \\t]+")
            piece, words = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words)
            real = pc.not_equal(words, "")
            piece, words = piece[real.to_numpy(zero_copy_only=False)], words.filter(real)
            at = 0
            while at < len(words):
                end = len(words)
                if end - at > PART_WORDS:  # the next part starts with a new piece
                    end = int(np.searchsorted(piece, piece[at + PART_WORDS])) if piece[at + PART_WORDS] > piece[at] \
                        else int(np.searchsorted(piece, piece[at], "right"))
                if made == PARTS:
                    raise ValueError("too much text for one task: read the table in smaller splits")
                part, made = task * PARTS + made, made + 1
                coded = words.slice(at, end - at).dictionary_encode()
                phrases = coded.indices.to_numpy()
                yield _relation(part, np.arange(end - at) + piece[at:end] - piece[at], phrases, {
                    "phrase": pa.array(_numbered(part, coded.dictionary)), "word": coded.dictionary,
                    "n": pa.array(np.bincount(phrases, minlength=len(coded.dictionary)))}, lang)
                at = end

        for batch in slices(batches):
            langs = batch.column(0)
            for lang in pc.unique(langs).to_pylist():
                own = batch.column(1).filter(pc.equal(langs, lang))
                held[lang].append(own)
                sizes[lang] += own.nbytes
                if sizes[lang] >= PART_BYTES:
                    yield from relations(lang)
        for lang in list(held):
            yield from relations(lang)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, read, f"{OCCURRENCES}, lang string, phrase long, word string, n long")


def _frequent(relation: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Phrases of every part that occur ``least`` times in all: part, phrase, the keys, id (one name in all parts) and total."""
    own = Window.partitionBy(*keys)  # as many rows as there are parts with the phrase
    return (relation.where("phrase IS NOT NULL").select("part", "phrase", *keys, F.sum("n").over(own).alias("total"),
                                                        F.min("phrase").over(own).alias("id")).where(F.col("total") >= least))


def _longer(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """The relation of phrases one word longer: those of frequent phrases at adjacent places."""
    def join(own: pa.Table, known: pa.Table) -> pa.Table:
        part = known["part"][0].as_py()
        steps, phrases = (np.frombuffer(own[name][0].as_buffer(), kind) for name, kind in (("steps", np.uint8), ("phrases", "<i4")))
        id_of = np.full(int(phrases.max()) + 1, -1)
        id_of[known["phrase"].to_numpy() - part * NUMBERS] = known["id"].to_numpy()
        kept = id_of[phrases] >= 0
        places, phrases = np.cumsum(steps, dtype=np.int64)[kept], phrases[kept]
        first = np.flatnonzero(np.diff(places) == 1)
        pairs, of_pair, n = np.unique(phrases[first].astype(np.int64) << 32 | phrases[first + 1], return_inverse=True, return_counts=True)
        found = _relation(part, places[first], of_pair, {
            "phrase": pa.array(_numbered(part, pairs)), "first": pa.array(id_of[pairs >> 32]),
            "rest": pa.array(id_of[pairs & 0xFFFFFFFF]), "n": pa.array(n)})
        return pa.Table.from_batches([found])

    with_package(relation.sparkSession)
    return (relation.where("steps IS NOT NULL").select("part", "steps", "phrases")
            .join(frequent.select("part").distinct(), "part", "left_semi").groupBy("part")
            .cogroup(frequent.select("part", "phrase", "id").groupBy("part"))
            .applyInArrow(join, f"{OCCURRENCES}, phrase long, first long, rest long, n long"))


def _described(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with their text and, for each way to cut them in two, how often the first part and the rest occur."""
    def part_of(name: str) -> DataFrame:
        return shorter.select(F.col("id").alias(name), F.struct("lang", "text", "last", "total", "firsts", "rests").alias(f"{name}_phrase"))

    a, b = F.col("first_phrase"), F.col("rest_phrase")
    return (found.join(part_of("first"), "first").join(part_of("rest"), "rest")
            .select("id", a.lang.alias("lang"), F.concat_ws(" ", a.text, b.last).alias("text"), b.last.alias("last"), "total",
                    F.concat(a.firsts, F.array(a.total)).alias("firsts"), F.concat(F.array(b.total), b.rests).alias("rests"),
                    "first", "rest"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, k: int = 2000) -> DataFrame:
    """The ``k`` phrases of each language whose words belong together most.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A null language is ``und``, a null
    text is empty, repeated rows count once each, and an empty table gives no rows. A-Z are read as
    a-z; phrases don't cross punctuation or line ends.

    Candidates have 2 to ``longest`` words and occur ``least`` times. A phrase that occurs a times, cut
    into parts that occur l and r times, scores 1,000,000 * a * a / (l * r), rounded down; its weakest
    cut counts, the first one of equals. A candidate is left out if a longer one holds it and occurs at
    least ``share`` percent as often.

    Returns lang, rank (from 1), phrase, a, l, r, n (the language's words) and score.
    """
    relation = stored(_words(docs), "words")
    sizes = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    none = F.expr("CAST(array() AS array<bigint>)")
    keys, phrases = ["lang", "word"], []
    for length in range(1, longest + 1):
        frequent = stored(_frequent(relation, keys, least), "frequent-phrases")
        found = frequent.where("phrase = id")
        if length == 1:
            sizes = stored(sizes, "words-of-languages")
            phrases.append(found.select("id", "lang", F.col("word").alias("text"), F.col("word").alias("last"), "total",
                                        none.alias("firsts"), none.alias("rests")))
        else:
            phrases.append(stored(_described(found.select("id", "total", "first", "rest"), phrases[-1]), "phrases"))
        if length < longest:
            before, relation, keys = relation, stored(_longer(relation, frequent), "longer-phrases"), ["first", "rest"]
            discard(before)

    candidates = []
    for own, longer in zip(phrases[1:], [*phrases[2:], None]):
        if longer is not None:
            # Every phrase inside a longer one is inside one that is a word longer and occurs as often at least.
            holders = (longer.select(F.explode(F.array("first", "rest")).alias("id"), "total")
                       .groupBy("id").agg(F.max("total").alias("held")))
            own = own.join(holders, "id", "left").where(f"held IS NULL OR 100 * held < {share} * total")
        candidates.append(own.select("lang", "text", "total", "firsts", "rests"))

    exact = "decimal(15,0)"
    a = F.col("total").cast(exact)
    cuts = F.zip_with("firsts", "rests", lambda left, right: F.struct(left.alias("l"), right.alias("r")))
    scored = F.transform(cuts, lambda cut, i: F.struct(
        F.call_function("div", a * a * F.lit(1_000_000), cut.l.cast(exact) * cut.r.cast(exact)).alias("score"),
        i.alias("cut"), cut.l.alias("l"), cut.r.alias("r")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (reduce(DataFrame.unionByName, candidates).withColumn("cut", F.array_min(scored))
            .select("lang", F.col("text").alias("phrase"), F.col("total").alias("a"), "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(table(spark, folder, "documents"))
