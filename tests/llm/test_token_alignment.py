"""Token alignment against a walk over one text at a time, on small made-up texts with odd ones among them."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart import session
from tripmart.llm import token_alignment
from tripmart.llm.vocabulary import byte_encoding

TEXTS = [
    "It's  odd \t\n\n text, isn't it?", "日本語 ünï 123abc ▁ stays out", "日本語 ünï 123abc", "a" * 20_000, " x\ny \nz ", "<|endoftext|> and </s>", "", None,
    "the cat and the dog", "the cat and the dog", "The end.\n" * 3000,
]


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walk(text: str | None, tokenizers: token_alignment.Tokenizers) -> tuple[int, int, str, Counter]:
    """Counts, written groups and links of one text, byte by byte."""
    a, b = tokenizers.encode(text)
    ends = []
    for ids, lengths in zip((a, b), tokenizers.lengths):
        ends.append(np.cumsum([lengths[i] for i in ids]).tolist())
    groups, links, start = [], Counter(), 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        own = [[i for i, e in zip(ids, side) if start < e <= end] for ids, side in zip((a, b), ends)] if len(a) < 2000 else [[], []]
        groups.append("|".join(",".join(map(str, side)) for side in own))
        links[a[ends[0].index(end)], b[ends[1].index(end)]] += 1
        start = end
    return len(a), len(b), ";".join(groups), links


def test_alignment_against_a_plain_walk(spark):
    session.prepare(spark)
    tokenizers = token_alignment.Tokenizers(*paths())
    size = len(tokenizers.second_bytes)
    ids = [*range(9), None, 5]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, TEXTS)], "doc_id bigint, text string, pairs string, __row int")
    rows = token_alignment.with_link_counts(token_alignment.align_documents(docs, *paths()), size).collect()
    want = [walk(t, tokenizers) for t in TEXTS]
    total = sum((w[3] for w in want), Counter())
    highest = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    expected = []
    for i, (n_first, n_second, groups, links) in zip(ids, want):
        best = sum(n for (a, b), n in links.items() if total[a, b] == highest[b])
        expected.append((i, n_first, n_second, sum(links.values()), groups if n_first < 2000 else None, sum(n * total[p] for p, n in links.items()), best))
    found = [(r.doc_id, r.n_first, r.n_second, r.n_links, bytes(r.groups).decode() if r.n_first < 2000 else None, r.count_sum, r.n_best) for r in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert [want[i][0] for i in (1, 6, 7)] == [0, 0, 0] and want[0][0] and want[3][0]


def test_counts_sent_in_blocks_are_the_same(spark, monkeypatch):
    session.prepare(spark)
    size = len(token_alignment.Tokenizers(*paths()).second_bytes)
    aligned = token_alignment.align_documents(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string"), *paths())
    whole = token_alignment.with_link_counts(aligned, size).select("doc_id", "count_sum", "n_best").collect()
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 10)
    assert sorted(token_alignment.with_link_counts(aligned, size).select("doc_id", "count_sum", "n_best").collect()) == sorted(whole)
    assert token_alignment.with_link_counts(aligned.limit(0), size).count() == 0


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_ids_equal_those_of_the_tokenizer_file(text):
    path = paths()[0]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    assert byte_encoding(path).encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids
