"""Document operators against plain versions of themselves. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import (byte_pairs, exact_copies, near_copies, packing, passages, repeated_spans, shingles,
                           similar, token_counts)

SCHEMA = "doc_id long, text string, keep_id string, length int, family string, tokens string"
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n)]


BASE = words(1, 120)
TEXTS = [None, "", " ", "  two  spaces ", "x\n\n  y \t", "a b c", "a  b\tc", "A B C",
         " ".join(BASE), " ".join(BASE), "  ".join(BASE), " ".join([*BASE[:60], "other", *BASE[61:]]),
         " ".join([*BASE[:20], "one", *BASE[21:90], "two", *BASE[91:]]),
         " ".join(words(2, 40) + BASE[10:80] + words(3, 40)), " ".join(words(4, 30_000)), "ab" * 400, "日本語 ünï 🙂" * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 1, "clash", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text: str | None) -> str:
    return text or ""


def read(name: str) -> str:
    with open(os.path.join(VOCABULARIES, name), encoding="utf-8") as file:
        return file.read()


def test_exact_copies(docs, none):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", plain(text))].append(i)
    expected = {i: (own[0], len(own), i == own[0], hashlib.sha256(text.encode()).hexdigest())
                for text, own in groups.items() for i in own}
    # Moduli this small make most fingerprints of equal length collide, so the comparison has to tell texts apart.
    for moduli in (exact_copies.MODULI, ((2, 1), (3, 1))):
        assert {r[0]: tuple(r[1:]) for r in exact_copies.copies(docs, moduli).collect()} == expected
    assert exact_copies.copies(none).count() == 0


def test_repeated_rows_are_copies(docs):
    twice = docs.where("doc_id = 14").unionByName(docs.where("doc_id = 14"))
    assert [tuple(r)[:4] for r in exact_copies.copies(twice).collect()] == [(14, 14, 2, True)] * 2


def test_near_copies(docs, none):
    sets = []
    for text in TEXTS:
        own = plain(text).encode().lower().split()
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    reach = list(range(len(TEXTS)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((reach[i], reach[j]))
                reach = [low if r == high else r for r in reach]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(docs).collect()}
    assert found == {i: (len(s), reach[i], reach[i] == i) for i, s in enumerate(sets)}
    assert near_copies.near_copies(none).count() == 0


def test_repeated_strings(docs, none):
    length, seen = 40, defaultdict(int)
    texts = [plain(t).encode() for t in TEXTS]
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] += 1
    for row in repeated_spans.without_repeats(docs, length).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert len(row.spans) == np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1)
    assert repeated_spans.without_repeats(none, length).count() == 0


def test_repeated_passages(spark, none):
    passage = ". ".join(" ".join(words(seed, 12)) for seed in range(20, 28)) + ". "
    texts = [f"{' '.join(words(s, 30))}. {passage}{' '.join(words(s + 50, 30))}." for s in (100, 200)] + [None, "", "short"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r for r in passages.without_repeated_paragraphs(table).collect()}
    assert left[0].text == texts[0]
    assert len(left[1].text) < len(texts[1]) - len(passage) // 2
    assert texts[1].endswith(left[1].text[-100:]) and left[1].text.startswith(texts[1][:100])
    assert [left[i].text for i in (2, 3, 4)] == ["", "", "short"]
    assert passages.without_repeated_paragraphs(none).count() == 0


def test_repeated_passages_in_any_layout(spark):
    passage = words(30, 60)
    layouts = {
        "short lines": lambda own: "\n".join(" ".join(own[i:i + 6]) for i in range(0, len(own), 6)),
        "one long line": " ".join,
        "no spaces": "".join,
    }
    for name, layout in layouts.items():
        texts = [layout(words(seed, 90 + seed) + passage + words(seed + 9, 90)) for seed in (40, 41)]
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        left = {r.doc_id: r.text for r in passages.without_repeated_paragraphs(table).collect()}
        assert left[0] == texts[0], name
        assert len(texts[1]) - len(layout(passage)) <= len(left[1]) < len(texts[1]) - 40, name


def test_repeats_behind_unrelated_first_paragraphs(spark):
    # Each of the first documents shares one shingle with the last two, and stands before them in its posting lists.
    own = words(60, 20)
    texts = [" ".join(words(70 + i, 8) + own[i:i + 5] + words(90 + i, 8)) for i in range(16)]
    changed = " ".join([*own, "more"])
    table = spark.createDataFrame(list(enumerate([*texts, " ".join(own), " ".join(own), changed])), "doc_id long, text string")
    left = [r.text for r in passages.without_repeated_paragraphs(table).orderBy("doc_id").collect()]
    assert left == [*texts, " ".join(own), "", ""]


def test_no_short_pieces_are_cut_out_of_sentences(spark):
    # Short sentences that many texts share, among own ones, and one long passage.
    common = [" ".join(words(seed, 4)) + "." for seed in range(300, 306)]
    passage = " ".join(words(310, 70)) + "."
    texts = []
    for i in range(12):
        own = [" ".join(words(400 + 10 * i + j, 15)) + "." for j in range(6)]
        texts.append(" ".join([part for pair in zip(own, common) for part in pair]
                              + ([" ".join(words(600 + i, 15)) + ".", passage] if i % 2 else [])))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.without_repeated_paragraphs(table).collect()}
    for i, text in enumerate(texts):
        if i % 2 == 0 or i == 1:
            assert left[i] == text
        else:
            assert len(text) - len(passage) <= len(left[i]) < len(text) - len(passage) // 3
    assert passages._removable(np.array([0, 3, 9, 20, 24]), 30, [0, 2, 4, 4]) == {2}
    assert passages._removable(np.array([0, 3, 9, 20, 24]), 30, [0, 1]) == {0, 1}


def test_paragraphs_cover_the_text():
    for text in map(plain, TEXTS):
        assert "".join(text[s:e] for s, e in passages.paragraphs(text)) == text


def test_token_counts(docs, none):
    tokenizer = Tokenizer.from_str(read("word_bpe_49k.json"))
    extra = docs.sparkSession.createDataFrame([(99, "an <|endoftext|> inside<|endoftext|>")], "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(extra)
    for row in token_counts.count_tokens(table, read("word_bpe_49k.json")).collect():
        text = "an <|endoftext|> inside<|endoftext|>" if row.doc_id == 99 else plain(TEXTS[row.doc_id])
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 2048)
    assert token_counts.count_tokens(none, read("word_bpe_49k.json")).count() == 0


def test_packing(docs, none):
    tokenizer = Tokenizer.from_str(read("byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, read("byte_bpe_50k.json"), capacity=256).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids, at = [*tokenizer.encode(plain(text), add_special_tokens=False).ids, 0], 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(none, read("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("length", [1, 3, 6, 10, 100])
def test_sequences_of_equal_short_texts_are_full(spark, length):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a" + " a" * (length - 2) if length > 1 else "").alias("text"))
    pieces = packing.pack(table, read("byte_bpe_50k.json")).agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert pieces[0] == 3000 * length
    assert pieces[1] <= 1.05 * 3000 * length / 1024 + 1


def test_byte_pairs(docs, none, spark):
    ranks = byte_pairs.read_ranks(os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.encode(docs, ranks)
    for row in found.select("doc_id", "ids", byte_pairs.decoded(found.ids, ranks).alias("back")).collect():
        assert list(row.ids) == library.encode_ordinary(plain(TEXTS[row.doc_id]))
        assert bytes(row.back).decode() == plain(TEXTS[row.doc_id])
    short = docs.where("doc_id < 9 OR doc_id = 16").select("doc_id", byte_pairs.encoded(docs.text, ranks).alias("ids"))
    for row in short.where("ids IS NOT NULL").collect():
        assert list(row.ids) == library.encode_ordinary(plain(TEXTS[row.doc_id]))
    assert byte_pairs.encode(none, ranks).count() == 0


def test_signatures_of_many_texts_equal_those_of_each():
    texts = [text or "" for text in TEXTS]
    shingler, signer = shingles.Shingler(), shingles.Signer(3, 2)
    together = signer.of_texts(texts, shingler)
    assert [row.tolist() for row in together] == [signer(shingler(text)).tolist() for text in texts]


def test_large_groups_are_linked_whole_and_linearly(spark, monkeypatch):
    # Lists with one large group of copies, a chain of sets that each resemble the next only, a pair and strangers.
    monkeypatch.setattr(similar, "BLOCK", 8)
    rng = np.random.default_rng(3)
    base = np.sort(rng.choice(10_000, 100, replace=False)).astype(np.uint64)

    def sets_of(size: int) -> list[np.ndarray]:
        copies = [np.unique(np.append(base[1:], 20_000 + i)).astype(np.uint64) for i in range(size)]
        chain = [np.arange(30_000 + 8 * i, 30_100 + 8 * i, dtype=np.uint64) for i in range(20)]
        pair = [np.arange(50_000, 50_100, dtype=np.uint64)] * 2
        return [*copies, *chain, *pair, *(np.arange(60_000 + 200 * i, 60_100 + 200 * i, dtype=np.uint64) for i in range(10))]

    links = []
    for size in (100, 200):
        own = sets_of(size)
        order = rng.permutation(len(own)).tolist()
        sets = spark.createDataFrame([(i, bytearray(own[k].tobytes())) for i, k in enumerate(order)], "member long, shingles binary")
        members = similar.in_blocks(sets.select("member", F.lit(7).cast("long").alias("list")))
        found = {r.id: r.component for r in similar.similar([members], sets, 80).collect()}
        reach = list(range(len(own)))
        for i, j in similar.spanning_links([own[k] for k in order], 80):
            low, high = sorted((reach[i], reach[j]))
            reach = [low if r == high else r for r in reach]
        assert [found.get(i, i) for i in range(len(own))] == reach
        links.append(similar._first_links(members, sets, 80).count())
    assert links[1] < 2.5 * links[0]

def test_strangers_in_a_long_list_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 8)
    compared, rows = similar._compared, []

    def counted(df, *args):
        rows[-1] += df.count()
        return compared(df, *args)

    monkeypatch.setattr(similar, "_compared", counted)
    for size in (200, 400):
        # All share the first two shingles, and nothing else.
        own = [np.append([1, 2], np.arange(10) + 100 * (i + 1)).astype(np.uint64) for i in range(size)]
        sets = spark.createDataFrame([(i, bytearray(one.tobytes())) for i, one in enumerate(own)], "member long, shingles binary")
        rows.append(0)
        assert similar.similar([similar.in_blocks(sets.select("member", F.lit(7).alias("list")))], sets, 80).isEmpty()
    assert rows[1] < 2.5 * rows[0]


@pytest.mark.parametrize("percent", [80, 85])
def test_long_lists_lose_no_link_of_unequal_sizes(spark, monkeypatch, percent):
    monkeypatch.setattr(similar, "BLOCK", 4)
    rng = np.random.default_rng(percent)
    own = []
    for family in range(12):
        base = rng.choice(1000, rng.integers(4, 60), replace=False) + 500 * family
        own += [np.unique(np.append(rng.choice(base, len(base) - rng.integers(0, 1 + len(base) // 6), replace=False),
                                    rng.integers(10_000, 10_050, rng.integers(0, 1 + len(base) // 9)))).astype(np.uint64) for _ in range(12)]
    # Sets may come more than once.
    sets = spark.createDataFrame([(i, bytearray(one.tobytes())) for i, one in enumerate(own)] * 2, "member long, shingles binary")
    members = similar.in_blocks(sets.distinct().select("member", F.lit(7).alias("list")))
    reach = list(range(len(own)))
    for i, j in similar.spanning_links(own, percent):
        low, high = sorted((reach[i], reach[j]))
        reach = [low if r == high else r for r in reach]
    found = {r.id: r.component for r in similar.similar([members], sets, percent).collect()}
    assert [found.get(i, i) for i in range(len(own))] == reach
    assert 12 < len(set(reach)) < len(own)
