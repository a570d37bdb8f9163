"""Byte-level BPE as column expressions: encoding folds ranked merges over the bytes of words.

Words and tokens are written in hexadecimal, two characters a byte, so that any bytes are
valid strings. The vocabulary is a literal map from a token's bytes to its rank, dealt into
buckets because a lookup in a Spark map reads its keys in turn.

The corpus' frequent words are encoded this way, once each, and given to every worker. Words
outside that table are encoded where they occur, by the same ranks, and remembered there.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.pieces import TextEncoder
from cartwheel.llm.tables import map_batches, slices, table, texts_by_id

#: How this vocabulary splits a text into words, with Unicode's classes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BUCKETS = 1 << 15
#: Frequent words that are encoded once for the whole corpus, the counters that find them, and the longest
#: word that counts as one: the table takes a few MB at most.
FREQUENT_WORDS, TRACKED_WORDS, LONGEST_FREQUENT = 1 << 15, 1 << 16, 40


def read_ranks(path: str) -> dict[bytes, int]:
    """A file of lines that hold a token in base 64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def _bucket(key: Column) -> Column:
    return F.pmod(F.crc32(key), F.lit(BUCKETS)).cast("int")


def rank_lookup(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """An expression that gives the rank of a token in hexadecimal, or null."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        key = token.hex().upper()
        buckets[zlib.crc32(key.encode()) % BUCKETS][key] = rank
    literal = F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string,int>>")
    return lambda key: F.try_element_at(F.get(literal, _bucket(key)), key)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(word: Column, rank: Callable[[Column], Column]) -> Column:
    """Ranks of the tokens of a word in hexadecimal: the pair of lowest rank merges, until none is known.

    ``cuts`` are the places between tokens; ``pairs`` has the rank of the two tokens around each inner cut, null if they don't merge.
    """
    def between(start: Column, end: Column) -> Column:
        return rank(F.substring(word, start * 2 + 1, (end - start) * 2))

    def merge(state: Column, _: Column) -> Column:
        cuts, pairs = state.cuts, state.pairs
        no_pair, rest = F.array().cast("array<int>"), F.lit(1 << 30)

        def at_cut(at: Column) -> Column:
            before = F.when(at > 1, F.array(between(F.get(cuts, at - 2), F.get(cuts, at + 1)))).otherwise(no_pair)
            after = F.when(at < F.size(pairs), F.array(between(F.get(cuts, at - 1), F.get(cuts, at + 2)))).otherwise(no_pair)
            return F.when(at.isNull(), state).otherwise(F.struct(
                F.concat(F.slice(cuts, 1, at), F.slice(cuts, at + 2, rest)).alias("cuts"),
                F.concat(F.slice(pairs, 1, F.greatest(at - 2, F.lit(0))), before, after,
                         F.slice(pairs, at + 2, rest)).alias("pairs")))

        return _with(F.array_position(pairs, F.array_min(pairs)).cast("int"), at_cut)

    n_bytes = (F.length(word) / 2).cast("int")
    every = F.sequence(F.lit(0), n_bytes)
    inner = F.slice(every, 2, n_bytes - 1)
    start = F.struct(every.alias("cuts"), F.transform(inner, lambda i: between(i - 1, i + 1)).alias("pairs"))
    return F.aggregate(inner, start, merge, lambda state: F.transform(
        F.slice(state.cuts, 2, n_bytes), lambda end, i: between(F.get(state.cuts, i), end)))


def encoded(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a text, by column functions alone: exact for any text, meant for short ones."""
    rank = rank_lookup(ranks)
    words = F.regexp_extract_all(text, F.lit("(?U)" + PATTERN), F.lit(0))
    return F.flatten(F.transform(words, lambda word: merged(F.hex(word), rank)))


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for: their binary pieces, one after the other."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    literal = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(literal, i)), ""))


def _frequent_words(docs: DataFrame, ranks: dict[bytes, int]) -> dict[str, bytes]:
    """What follows a space most often, up to the next one, and its ids with that space."""
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.length("word").between(1, LONGEST_FREQUENT))
    top = words.agg(F.expr(f"approx_top_k(word, {FREQUENT_WORDS}, {TRACKED_WORDS})").alias("top"))
    found = top.select(F.explode("top.item").alias("word")).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    rows = found.select("word", encoded(F.concat(F.lit(" "), "word"), ranks).alias("ids")).collect()
    return {row.word: np.array(row.ids, "<i4").tobytes() for row in rows}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text: doc_id and ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no
    ids. Repeated rows are encoded once each; an empty table gives no rows.
    """
    texts = texts_by_id(docs)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, _frequent_words(texts, ranks)))

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_ranks, frequent = shared.value
        library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known_ranks, special_tokens={})
        encode_text = TextEncoder(lambda piece: np.array(library.encode_ordinary(piece), "<i4").tobytes())
        encode_text.after_space.update(frequent)
        for batch in slices(batches):
            ids = [encode_text(text) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(texts, encode_texts, f"doc_id {kind}, ids array<int>")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode(table(spark, folder, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
