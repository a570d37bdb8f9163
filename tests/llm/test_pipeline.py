"""Stages of the corpus pipeline. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from cartwheel.llm import near_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts: list[str]):
    return spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in enumerate(texts)], SCHEMA)


def numbered(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


def test_repeated_rows_are_packed_once(spark):
    docs = table(spark, [" ".join(numbered(seed, 60)) for seed in range(5)])

    def packed(left):
        for _, stage in corpus_pipeline.STAGES[1:]:
            left = stage(spark, left, "")
        return sorted((r.doc_id, r.start, r.length) for r in left.collect())

    assert packed(docs.unionByName(docs)) == packed(docs)


def test_near_copies_from_a_similarity_of_80_percent(spark):
    base = numbered(1, 104)
    # 100 shingles each; the second text shares 90 of them: 90 / 110 is 0.82. The third shares 85: 85 / 115 is 0.74.
    texts = [base, [*base[10:], *numbered(2, 10)], [*numbered(3, 15), *base[:89]]]
    left = corpus_pipeline.dissimilar_documents(spark, table(spark, [" ".join(text) for text in texts]), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_lower_thresholds_take_more_coordinates():
    assert near_copies.coordinates(85) == 28
    for percent in (50, 80, 85, 99):
        assert (1 - (percent / 100) ** near_copies.ROWS) ** near_copies.coordinates(percent) <= near_copies.MISSED
