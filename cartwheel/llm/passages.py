"""Passages that repeat across documents: MinHash banding of paragraphs, checked exactly.

A paragraph is a run of up to 24 words, whatever the lines. Where it ends depends on the words
nearby alone, at the end of a sentence if there is one, so a passage is cut alike wherever it
stands: one of 50 words or more always holds a whole paragraph.

Paragraphs of equal shingles become one. The others are posted under each band of their MinHash
signature, and those of a posting list are compared (see ``similar``). Pairs whose shingle sets
are similar enough are links; of what links connect, the first paragraph stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.shingles import WORDS, Signer, over_slices, rolled
from cartwheel.llm.similar import in_blocks, similar
from cartwheel.llm.tables import discard, map_batches, slices, stored, table, texts_by_id

#: At the least similarity of 0.8, two paragraphs share one of the bands with probability 0.998; equal ones always do.
BANDS, ROWS = 6, 2
BAND_NAMES = [f"band{i}" for i in range(BANDS)]
#: A shorter paragraph is compared together with words beside it: common phrases are nobody's copy.
LEAST_WORDS = 8
#: Among so many words in a row there is always a start of a paragraph.
MOST_WORDS = 24
#: Fewer repeated words in a row stay: they are a part of a sentence rather than a passage.
LEAST_REMOVED = 8
#: Longer words, in bytes, are cut into pieces of up to ``MOST_CHARS`` characters: some scripts have no spaces.
LONG_WORD, MOST_CHARS = 40, 8
#: Texts whose paragraphs are signed in one go, which costs less than text by text.
TOGETHER = 16
#: A paragraph's id is its document's times this, plus its place there.
PLACES = 1 << 24

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_STOP = np.isin(np.arange(256), list(b".!?"))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _least_of_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """Places of the least key, the last one of equals, of each ``width`` keys in a row."""
    if len(keys) < width:
        return np.empty(0, np.int64)
    low = np.uint64(PLACES - 1)
    least, size = (keys & ~low) | (low - np.arange(len(keys), dtype=np.uint64) % np.uint64(PLACES)), 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    places = (low - (least & low)).astype(np.int64)
    return places[np.append(True, places[1:] != places[:-1])]


def _pieces(word: bytes) -> np.ndarray:
    """Where the pieces of a long word start, besides the first."""
    chars = np.frombuffer(word.decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    keys = (chars[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[1:]) * _MIX
    starts = np.flatnonzero((np.frombuffer(word, np.uint8) & 0xC0) != 0x80)
    return starts[1 + _least_of_windows(keys ^ (keys >> np.uint64(33)), MOST_CHARS)]


def _hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, taken eight bytes at a time."""
    eights = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    sizes, at = ends - starts, 0
    found = sizes.astype(np.uint64)
    while len(left := np.flatnonzero(sizes > at)):
        mixed = (found[left] ^ (eights[starts[left] + at] & _FIRST_BYTES[np.minimum(sizes[left] - at, 8)])) * _MIX
        found[left] = mixed ^ (mixed >> np.uint64(32))
        at += 8
    return found


def _cut(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a text's words, the first word of each paragraph, and the byte where each paragraph starts."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    long = np.flatnonzero(ends - starts > LONG_WORD)
    if len(long):
        more = np.concatenate([starts[i] + _pieces(text[starts[i]:ends[i]]) for i in long])
        starts, ends = np.sort(np.append(starts, more)), np.sort(np.append(ends, more))
    hashes = _hashes(text.lower(), starts, ends)
    none = np.zeros(min(1, len(text)), np.int64)
    if len(hashes) <= MOST_WORDS:
        return hashes, none, none
    inside = (~_STOP[data[ends[:-1] - 1]]).astype(np.uint64) << np.uint64(63)
    firsts = 1 + _least_of_windows((rolled(hashes, 2) >> np.uint64(1)) | inside, MOST_WORDS)
    return hashes, np.append(0, firsts), np.append(0, starts[firsts])


def paragraphs(text: str) -> list[tuple[int, int]]:
    """Start and end of each paragraph; together they cover the text."""
    return _spans(text, _cut(text.encode())[2])


def _spans(text: str, cuts: np.ndarray) -> list[tuple[int, int]]:
    data = text.encode()
    if len(data) > len(text):
        cuts = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))[cuts]
    cuts = cuts.tolist()
    return list(zip(cuts, [*cuts[1:], len(text)]))


def _removable(firsts: np.ndarray, n_words: int, places: list[int] | None) -> set[int]:
    """Those of a text's repeated paragraphs that stand in runs of ``LEAST_REMOVED`` words or more."""
    if not places:
        return set()
    own = np.unique(places)
    ends = np.append(firsts[1:], n_words)
    runs = np.split(own, np.flatnonzero(np.diff(own) > 1) + 1)
    return {int(place) for run in runs if ends[run[-1]] - firsts[run[0]] >= LEAST_REMOVED for place in run}


def _shingled(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The shingles of a text, and for each paragraph where its own start and end; None if the text is too short."""
    hashes, firsts, _ = _cut(text.encode())
    if len(hashes) < LEAST_WORDS:
        return None
    ends = np.minimum(np.maximum(np.append(firsts[1:], len(hashes)), firsts + LEAST_WORDS), len(hashes))
    return rolled(hashes, WORDS), np.minimum(firsts, ends - LEAST_WORDS), ends - WORDS + 1


def _signed(docs: DataFrame) -> DataFrame:
    """Each paragraph with a digest of its shingles in two halves, and its bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(BANDS, ROWS)
        for batch in slices(batches):
            ids, ones, others = ([np.empty(0, np.int64)] for _ in range(3))
            bands = [np.empty((0, BANDS), np.int32)]
            found = [(doc_id, *own) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                     if (own := _shingled(text))]
            for first in range(0, len(found), TOGETHER):
                _, each, starts, ends = zip(*found[first:first + TOGETHER])
                before = np.repeat(np.cumsum([0, *map(len, each[:-1])]), [len(own) for own in starts])
                shingles, starts, ends = np.concatenate(each), np.concatenate(starts) + before, np.concatenate(ends) + before
                ids += [doc_id * PLACES + np.arange(len(own)) for doc_id, _, own, _ in found[first:first + TOGETHER]]
                ones.append(over_slices(np.add, shingles, starts, ends).view(np.int64))
                mixed = (shingles ^ (shingles >> np.uint64(29))) * _MIX
                others.append(over_slices(np.add, mixed ^ (mixed >> np.uint64(32)), starts, ends).view(np.int64))
                bands.append(signer.of_slices(shingles, starts, ends).astype(np.int32))
            columns = [np.concatenate(part) for part in (ids, ones, others)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (*columns, *np.concatenate(bands).T.copy())],
                                             names=["paragraph", "one", "other", *BAND_NAMES])

    return map_batches(docs, sign, ", ".join(["paragraph long, one long, other long", *[f"{band} int" for band in BAND_NAMES]]))


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of some paragraphs: member, shingles."""
    places = (wanted.groupBy(F.expr(f"member DIV {PLACES}").alias("doc_id"))
              .agg(F.collect_set(F.expr(f"CAST(member % {PLACES} AS int)")).alias("places")))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, own in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                shingles, starts, ends = _shingled(text)
                rows += [(doc_id * PLACES + i, np.unique(shingles[starts[i]:ends[i]]).tobytes()) for i in own]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], names=["member", "shingles"])

    return map_batches(docs.join(places, "doc_id").select("doc_id", "text", "places"), shingle,
                       "member long, shingles binary")


def repeated_paragraphs(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Paragraphs that repeat an earlier one, in the order of document and place: doc_id, place."""
    signed = stored(_signed(docs), "signed-paragraphs")
    classes = stored(signed.groupBy("one", "other").agg(F.min("paragraph").alias("head"), F.count("*").alias("n"),
                                                        *[F.first(band).alias(band) for band in BAND_NAMES]), "paragraph-classes")
    equal = stored(signed.join(classes.where("n > 1").select("one", "other", "head"), ["one", "other"])
                   .where("paragraph <> head").select("paragraph"), "equal-paragraphs")
    discard(signed)
    # One band after the other, so that the disk holds the shuffled postings of one band only.
    lists = [stored(in_blocks(classes.select(F.col("head").alias("member"), F.col(band).alias("list"))), "paragraph-lists")
             for band in BAND_NAMES]
    discard(classes)
    sets = stored(_sets(docs, reduce(DataFrame.unionByName, lists)), "paragraph-sets")
    # The head of equal paragraphs is the first of them, so the others go in any case, and only heads need components.
    return (equal.unionByName(similar(lists, sets, percent).select(F.col("id").alias("paragraph")))
            .selectExpr(f"paragraph DIV {PLACES} AS doc_id", f"CAST(paragraph % {PLACES} AS int) AS place"))


def without_repeated_paragraphs(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep only the first of all paragraphs whose 5-word shingle sets have a similarity of ``percent`` / 100.

    ``docs`` has ``doc_id`` (a long from 0 to 2 ** 39, one row each) and ``text``; other columns
    are ignored. A null text is empty. A document of repeats alone becomes empty. Fewer than
    ``LEAST_REMOVED`` repeated words in a row stay. An empty table gives no rows.

    Returns doc_id, text (what is left), n_paragraphs and n_removed.
    """
    docs = texts_by_id(docs)
    found = repeated_paragraphs(docs, percent).groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def remove(pdf: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(pdf):
            left, counts, removed = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                hashes, firsts, cuts = _cut(text.encode())
                own = _spans(text, cuts)
                gone = _removable(firsts, len(hashes), places)
                left.append("".join(text[s:e] for i, (s, e) in enumerate(own) if i not in gone) if gone else text)
                counts.append(len(own))
                removed.append(len(gone))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(left, pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64())], names=["doc_id", "text", "n_paragraphs", "n_removed"])

    return map_batches(docs.join(found, "doc_id", "left").select("doc_id", "text", "places"), remove,
                       "doc_id long, text string, n_paragraphs long, n_removed long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the paragraphs that an earlier document or place already has."""
    return without_repeated_paragraphs(table(spark, folder, "documents"))
