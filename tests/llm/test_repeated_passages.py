"""Suffix arrays and the removal of repeated passages against brute force, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripmart import session
from tripmart.llm import numbering, repeated_passages, suffix_array


def made_up_bytes(rng: random.Random) -> bytes:
    """A short text of few letters in which passages and runs of one letter recur."""
    letters = rng.choice([b"ab", b"abc", b"\x00a\xfe", b"abcdefgh "])
    base = bytes(rng.choices(letters, k=rng.randint(1, 60)))
    parts = [base, base[: rng.randint(1, 60)], bytes(rng.choices(letters, k=10)), b"a" * rng.randint(0, 40)]
    return b"".join(rng.choices(parts, k=rng.randint(1, 6))) + b"a"


@pytest.mark.parametrize("depth", [1, 4, 9, 16, 1000])
def test_suffixes_are_sorted_and_share_what_they_share(depth):
    rng = random.Random(depth)
    for _ in range(60):
        whole = made_up_bytes(rng)
        text = np.frombuffer(whole, np.uint8)
        array = suffix_array.suffix_array(text, depth)
        begins = [whole[i : i + depth] for i in array]
        assert begins == sorted(begins) and sorted(array) == list(range(len(whole)))
        shared = suffix_array.common_prefixes(text, array, depth, suffix_array.words_at(text))
        for i, before in zip(array[1:], array):
            same = next((k for k in range(len(whole)) if max(i, before) + k >= len(whole) or whole[i + k] != whole[before + k]), len(whole))
            assert min(shared[i], depth) == min(same, depth)


def brute_force(texts: list[str | None]) -> list[tuple[bytes, int, int, int]]:
    """Bytes left, all bytes, removed bytes and removed runs, by looking at every string."""
    seen, out = set(), []
    for text in texts:
        whole = (text or "").encode()
        gone = [False] * len(whole)
        for i in range(len(whole) - repeated_passages.LENGTH + 1):
            string = whole[i : i + repeated_passages.LENGTH]
            if string in seen:
                gone[i : i + repeated_passages.LENGTH] = [True] * repeated_passages.LENGTH
            seen.add(string)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((bytes(c for c, g in zip(whole, gone) if not g), len(whole), sum(gone), spans))
    return out


@pytest.mark.parametrize("crowded, shard", [(4096, 2_000_000), (3, 2_000_000), (4096, 5_000)])
def test_repeated_passages_against_brute_force(spark, monkeypatch, crowded, shard):
    session.prepare(spark)
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard)
    rng = random.Random(9)
    # Made-up passages that many texts share, with their own words around them.
    words = ["".join(rng.choices("abcdeüñ日", k=rng.randint(1, 8))) for _ in range(2000)]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(5)]
    texts: list[str | None] = [None, "", "short", "a" * 400, "b" + "a" * 99, "b" + "a" * 99]
    texts += [" ".join(rng.choice([rng.choice(passages), rng.choice(passages)[20:150], " ".join(rng.choices(words, k=20))]) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    texts += [texts[10], f"{texts[11]} {texts[12]}", " ".join(rng.choices(words, k=30_000))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id bigint, text string, at string, n int")
    found = sorted(repeated_passages.without_repeated_passages(docs).collect())
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found] == brute_force(texts)


def test_order_of_null_and_repeated_keys(spark):
    session.prepare(spark)
    text, other = "This is said twice. " * 3 + "x" * 80, "Something else stands here, " + "y" * 80
    docs = spark.createDataFrame([(7, text), (7, text), (None, other), (7, f"{other}!")], "doc_id bigint, text string")
    found = {(r.doc_id, r.n_bytes): r.n_removed for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert found == {(7, len(text)): 0, (None, len(other)): 0, (7, len(other) + 1): len(other)}
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_anchors_are_spread_over_the_whole_bitmap():
    text = np.frombuffer(random.Random(3).randbytes(200_000), np.uint8)
    anchors = repeated_passages.pieces_of(text, np.array([len(text)]))[2].view(np.uint64)
    eighths = np.bincount((anchors >> np.uint64(61)).astype(np.int64), minlength=8)
    assert eighths.min() > len(anchors) / 16


def test_unique_keys_number_texts_without_moving_them(spark):
    session.prepare(spark)
    docs = spark.createDataFrame([(-5, "b"), (7, "a"), (7, "a"), (None, "c")], "doc_id bigint, text string")
    numbered = numbering.number_texts(docs, "doc_id", "text")
    assert {(r.doc_id, r["at"]) for r in numbered.collect()} == {(None, 0), (-5, 1), (7, 13)}
    assert "Join" not in numbered._jdf.queryExecution().toString()


@pytest.mark.parametrize("broadcast_rows", [500_000, 1])
def test_texts_of_one_key_get_numbers_of_their_own(spark, monkeypatch, broadcast_rows):
    session.prepare(spark)
    monkeypatch.setattr(numbering, "BROADCAST_ROWS", broadcast_rows)
    docs = spark.createDataFrame([(9, "d"), (7, "a"), (7, "b"), (7, "a"), (None, "c")], "doc_id bigint, text string")
    for limit, rows in ((1 << 62, docs), (2, docs.filter("text <> 'b'"))):
        found = {(r.doc_id, r.text): r["at"] for r in numbering.number_texts(rows, "doc_id", "text", limit=limit).collect()}
        assert sorted(found.values()) == list(range(len(found))) and found[None, "c"] == 0 and found[9, "d"] == len(found) - 1
