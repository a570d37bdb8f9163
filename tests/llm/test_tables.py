"""Manifest, token files and collocations against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import collocations, manifest, token_files, vocabulary

from .test_documents import TEXTS, read, words

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, part string, place int, id long, root string"


def rows_of_documents() -> list[tuple]:
    """Sources of 1, 2, 9 and many rows, null and empty ones, repeated rows, and columns that clash with inner names."""
    sources = [None, "", "é", "b", "b", *["c"] * 9, *["hot"] * 40]
    rows = [(100 - i, source, "en" if i % 3 else None, i or None, TEXTS[i % len(TEXTS)]) for i, source in enumerate(sources)]
    return [(*row, "clash", 1, 2, "clash") for row in [*rows, rows[-1], (None, "b", None, None, "no\nid")]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_of_documents(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some nodes, and for each of them the digests beside its path."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            beside[i] += [nodes[j] for j in range(at // 3 * 3, min(at // 3 * 3 + 3, len(nodes))) if j != at]
            places[i] = at // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


@pytest.mark.parametrize("few", [manifest.FEW_NODES, 0])
def test_manifest(docs, none, monkeypatch, few):
    monkeypatch.setattr(manifest, "FEW_NODES", few)
    by_source = defaultdict(list)
    for row in rows_of_documents():
        by_source[row[1]].append(((row[0] is not None, row[0]), leaf(row[:5])))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([own for _, own in sorted(by_source[s])]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    expected = [(own, trees[s][0], root, digest(*trees[s][1][i], *above[k]))
                for k, s in enumerate(sources) for i, (_, own) in enumerate(sorted(by_source[s]))]

    own = manifest.leaf(*(F.col(name) for name in docs.columns[:5]))
    proofs = manifest.manifest(docs.withColumn("leaf", own))
    found = proofs.select(*(manifest.written(c) for c in (
        F.col("leaf"), F.col("subroot"), F.col("root"), manifest.path_digest(F.col("path")), manifest.folded(F.col("leaf"), F.col("path")))))
    rows = [tuple(r) for r in found.collect()]
    assert sorted(r[:4] for r in rows) == sorted(expected)
    assert {r[4] for r in rows} == {root}
    wrong = proofs.where(manifest.folded(manifest.digest(F.lit("another row")), F.col("path")) == F.col("root"))
    assert wrong.count() == 0
    assert manifest.manifest(none.withColumn("leaf", own)).count() == 0


def test_token_files(docs, none, spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    monkeypatch.setattr(token_files, "FILE_IDS", 5000)
    text = read("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(text)
    token_files.write_tokens(docs, text, f"{scratch}/tokens", end_id=2)
    expected, at = Counter(), 0
    in_order = sorted(rows_of_documents(), key=lambda row: (row[0] is not None, row[0]))
    for row in in_order:
        ids = np.array([*tokenizer.encode(row[4] or "", add_special_tokens=False).ids, 2], "<u4")
        expected[row[0], at, len(ids), zlib.crc32(ids.tobytes())] += 1
        at += len(ids)
    tokens = token_files.read_tokens(spark, f"{scratch}/tokens")
    assert Counter(map(tuple, token_files.token_ranges(tokens).collect())) == expected
    assert tokens.select("file").distinct().count() > 8  # some tasks wrote several files
    token_files.write_tokens(none, text, f"{scratch}/none", end_id=2)
    assert token_files.token_ranges(token_files.read_tokens(spark, f"{scratch}/none")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_random_access_to_packed_ids(bits, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 16)
    rng = np.random.default_rng(bits)
    documents = [rng.integers(0, 1 << bits, n).astype(np.uint32) for n in (1, 0, 15, 16, 100)]
    file = token_files.TokenFile(token_files.file_content(3, [5, 6, 7, 8, 9], documents, bits) + b"\n")
    assert (file.number, file.n_ids, file.doc_ids.tolist()) == (3, 132, [5, 6, 7, 8, 9])
    assert [file.document(i).tolist() for i in range(5)] == [own.tolist() for own in documents]
    ids = np.concatenate(documents)
    for start, end in ((0, 132), (31, 33), (131, 132), (7, 7)):
        assert file.ids(start, end).tolist() == ids[start:end].tolist()


def test_ids_equal_those_of_the_library():
    texts = [*(t or "" for t in TEXTS), "an <|endoftext|>inside<|endoftext|> it's", " x　 \r\n", " " * 1_100_000 + "a"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer, own = Tokenizer.from_str(read(name)), vocabulary.Vocabulary(read(name))
        assert (own.ranks is not None) == (name == "byte_bpe_50k.json")
        for text in texts:
            assert own.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def strongest(texts: list[tuple], longest: int, least: int, share: int, k: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i:j]) for i in range(len(own)) for j in range(i + 1, min(i + longest, len(own)) + 1))
    rows = []
    for lang, n_of in counts.items():
        own, candidates = [], {p: a for p, a in n_of.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            holders = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not any(100 * b >= share * a for b in holders):
                score, _, left, right = min((1_000_000 * a * a // (n_of[p[:i]] * n_of[p[i:]]), i, n_of[p[:i]], n_of[p[i:]])
                                            for i in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(own)[:k], 1)]
    return rows


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_collocations(spark, none, longest, monkeypatch):
    monkeypatch.setattr(collocations, "PART_BYTES", 2000)
    monkeypatch.setattr(collocations, "PART_WORDS", 100)
    own = words(5, 12)
    texts = [(("en", None, "de")[seed % 3], " ".join(own[i % 12] + ("", ".", "\n", "  ", "\t")[i % 31 % 5 if i % 7 == 0 else 0]
                                                     for i in np.random.default_rng(seed).zipf(1.5, 300).tolist()))
             for seed in range(30)]
    texts += [("en", None), (None, ""), ("en", " \t.,"), ("fr", "One two"), ("en", "A a A a " * 20), texts[0], texts[0]]
    table = spark.createDataFrame([(lang, text, "clash", 1) for lang, text in texts], "lang string, text string, phrase string, n int")
    found = collocations.collocations(table, longest, least=4, share=60, k=25)
    assert sorted(map(tuple, found.collect())) == sorted(strongest(texts, longest, 4, 60, 25))
    assert collocations.collocations(none, longest).count() == 0
