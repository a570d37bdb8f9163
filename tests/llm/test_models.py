"""Models by held-out accuracy, vector search against a full scan. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cartwheel.llm import language, nearest_vectors, quality

SOUNDS = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["stra", "gne", "ift", "urk"], "cc": ["xe", "qui", "zo", "vy"]}


def sentence(rng: random.Random, sounds: list[str], n: int) -> str:
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(n))


def test_quality_grades_of_held_out_documents(spark):
    rng, rows = random.Random(3), []
    for i in range(3600):
        text = sentence(rng, SOUNDS["aa"] + SOUNDS["bb"], 60)
        grade = i % 3
        if grade == 0:
            text = text.replace(" ", "$$$ ")
        elif grade == 1:
            text = text.replace(" ", " nastyword ", 2)
        rows.append((i, text, grade))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(3600, None), (3601, "")], "doc_id long, text string")
    known = spark.createDataFrame([(r[0], r[2]) for r in rows[:3000]] + [(1, None), (2, 7)], "doc_id long, grade int")
    graded = {r.doc_id: r for r in quality.grade(docs, quality.train(docs, known, grades=3), wanted=2).collect()}
    assert np.mean([graded[i].kept == (g == 2) for i, _, g in rows[3000:]]) > 0.95
    assert len(graded) == 3602 and all(0 <= r.expected_grade <= 2 for r in graded.values())
    no_model = quality.grade(docs, quality.train(docs, known.limit(0), grades=3), wanted=2)
    assert no_model.where("kept AND expected_grade IS NULL").count() == 3602


def test_language_of_pages(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(sentence(rng, s, 80), lang) for lang, s in SOUNDS.items() for _ in range(30)]
                                 + [(None, "aa"), ("x", None)], "text string, lang string")
    pages, truth = [], {}
    for i in range(150):
        truth[i] = lang = rng.choice(list(SOUNDS))
        pages.append((i, f"http://www.{lang}.example.com/{i}", f"<html lang='{lang}'><p>{sentence(rng, SOUNDS[lang], 30)}</p>"))
    pages.append((150, "http://www.bb.example.com/", "<html lang='bb'></html>"))  # no text: the other evidence decides
    pages += [(151, None, None), (152, "", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.language for r in language.detect(table, *language.train(docs)).collect()}
    assert np.mean([found[i] == lang for i, lang in truth.items()]) > 0.97
    assert found[150] == "bb" and found[151] == found[152] is not None
    assert language.detect(table.limit(0), *language.train(docs)).count() == 0
    assert language.detect(table, *language.train(docs.limit(0))).where("language IS NULL").count() == 153


def test_pages_without_evidence_take_no_side(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(sentence(rng, s, 80), lang) for lang, s in SOUNDS.items() for _ in range(30)], "text string, lang string")
    # Most pages without an address are in one language; that says nothing about the next one.
    pages = [(i, None, f"<p>{sentence(rng, SOUNDS['bb'], 30)}</p>") for i in range(40)] + [(40, None, None)]
    pages.append((41, "http://alone.example.org/", f"<html lang='xx'><p>{sentence(rng, SOUNDS['aa'], 1)}</p>"))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    languages, likelihoods = language.train(docs)
    found = {r.page_id: r for r in language.detect(table, languages, likelihoods).collect()}
    assert len(found) == 42 and all(found[i].language == "bb" for i in range(40))
    assert abs(found[40].probability - 1 / 3) < 1e-9
    # The only page of its host, suffix and declaration: nothing but its own text and the overall prior count.
    alone = language.detect(table.where("page_id = 41"), languages, likelihoods).first()
    assert alone.language == found[41].text_language == "aa"


def test_vectors_too_long_for_exact_scores_are_an_error(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1e9, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too long for exact scores"):
        nearest_vectors.search(table).collect()


def test_vector_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (400, 16))
    vectors[50:150] = vectors[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, []), (1040, [None] * 16), (1060, [float("nan")] * 16), (1001, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(64 * vectors).astype(int)
    expected = []
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:7]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = nearest_vectors.search(table, k=7)
    assert sorted(map(tuple, found.select("query_id", "rank", "vec_id", "score").collect())) == expected
    assert nearest_vectors.search(table.limit(0)).count() == 0
