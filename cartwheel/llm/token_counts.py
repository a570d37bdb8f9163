"""Token counts of whole documents by a two-tier lookup of pre-token lengths, without shuffling pre-tokens.

Tier one is a table of the corpus' most frequent words and their token counts, small
enough to broadcast. Tier two is a cache in every worker for the words it meets besides.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.pieces import PieceCache
from cartwheel.llm.tables import map_batches, slices, table, texts_by_id

#: Words in the broadcast table, and the longest word it takes: at most about 2 MB.
FREQUENT_WORDS = 1 << 15
LONGEST_FREQUENT = 64
#: Counters of each task's frequency sketch.
TRACKED_WORDS = 1 << 16


def frequent_words(docs: DataFrame) -> list[str]:
    """The words that occur most often over all documents, by a mergeable sketch of bounded size."""
    words = texts_by_id(docs).select(F.explode(F.split("text", "[ \\n]")).alias("word"))
    top = words.where(F.length("word").between(1, LONGEST_FREQUENT)).agg(
        F.expr(f"approx_top_k(word, {FREQUENT_WORDS}, {TRACKED_WORDS})").alias("top"))
    return [item.word for item in top.select(F.explode("top.item").alias("word")).collect()]


_caches: dict[int, PieceCache] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text by a vocabulary that drops white space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text has
    0 bytes and 0 tokens. Repeated rows are counted once each; an empty table gives no rows.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_str(tokenizer_json)
    frequent = frequent_words(docs)
    encoded = tokenizer.encode_batch(frequent, add_special_tokens=False)
    lengths = {word: len(e.ids) for word, e in zip(frequent, encoded, strict=True)}
    shared = spark.sparkContext.broadcast((tokenizer_json, lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of_tokenizer, known = shared.value
        key = hash(text_of_tokenizer)
        if key not in _caches:
            own = Tokenizer.from_str(text_of_tokenizer)
            _caches[key] = PieceCache(lambda word: len(own.encode(word, add_special_tokens=False).ids))
        other = _caches[key]

        def tokens(text: str) -> int:
            words = text.replace("\n", " ").split(" ")  # this vocabulary drops white space
            found = list(map(known.get, words))
            if None not in found:
                return sum(found)
            return sum(other[w] if n is None else n for w, n in zip(words, found, strict=True))

        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            n_tokens = [tokens(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(texts_by_id(docs), count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by the lower-casing word vocabulary, flagging those over 2048."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(table(spark, folder, "documents"), file.read())
